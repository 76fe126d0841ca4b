-- uses: panel_survivors
SELECT subsector, dec_negative, measure,
       count(*) AS n_rows, count(measure_value) AS n_values, avg(measure_value) AS mean_value
FROM panel_survivors
UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (COLUMNS('_prop|^(bfoe|ssr|success|attrition)_')))
GROUP BY ALL
