-- uses: panel_raw
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, [*COLUMNS('_prop|^(bfoe|ssr|success|attrition)_')] AS measures,
           json_keys(to_json(struct_pack(*COLUMNS('_prop|^(bfoe|ssr|success|attrition)_')))) AS names
    -- One blank row, so that every pair appears even if the panel is empty.
    FROM (FROM panel_raw UNION ALL BY NAME SELECT NULL AS code_year)
), cells AS (
    SELECT row_no, unnest(names) AS measure, unnest(measures) AS value, generate_subscripts(names, 1) AS place
    FROM numbered
)
SELECT a.measure AS measure_a, b.measure AS measure_b, count(a.value + b.value) AS n_pairs,
       nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.place < b.place
GROUP BY ALL
