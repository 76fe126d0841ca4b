-- uses: panel_raw
WITH marked AS (
    SELECT *, list_count([*COLUMNS('_prop|^(bfoe|ssr|success|attrition)_')]) = 17 AS complete FROM panel_raw
)
SELECT ref_year, count(*) AS n_rows, count(DISTINCT prv) AS n_providers, count(*) FILTER (complete) AS n_complete,
       coalesce(sum(eftsl_sum), 0) AS total_eftsl
FROM marked GROUP BY ref_year
