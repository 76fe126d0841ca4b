-- uses: panel_raw
SELECT code_year, prv, subsector, ref_year, measure, measure_value
FROM panel_raw UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (COLUMNS('_prop|^(bfoe|ssr|success|attrition)_')))
