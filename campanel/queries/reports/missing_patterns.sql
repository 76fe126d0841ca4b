-- uses: panel_raw
WITH marked AS (
    SELECT prv, subsector, [*COLUMNS('_prop|^(bfoe|ssr|success|attrition)_')] AS measures FROM panel_raw
)
SELECT array_to_string(list_transform(measures, lambda value: if(value IS NULL, '1', '0')), '') AS gap_pattern,
       (17 - list_count(measures))::INTEGER AS n_gaps,
       count(*) AS n_rows, count(*) / (SELECT count(*) FROM marked) AS row_share,
       count(DISTINCT prv) AS n_providers, count(*) FILTER (subsector = 'university') AS n_university
FROM marked GROUP BY 1, 2
