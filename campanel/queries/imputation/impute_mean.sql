-- uses: panel_raw
WITH filled AS (
    SELECT code_year, prv, ref_year,
           coalesce(COLUMNS('_prop|^(bfoe|ssr|success|attrition)_'),
                    avg(COLUMNS('_prop|^(bfoe|ssr|success|attrition)_')) OVER ()),
           list_count([*COLUMNS('_prop|^(bfoe|ssr|success|attrition)_')]) AS n_observed
    FROM panel_raw
)
SELECT * EXCLUDE (n_observed),
       (list_count([*COLUMNS('_prop|^(bfoe|ssr|success|attrition)_')]) - n_observed)::INTEGER AS n_filled
FROM filled
