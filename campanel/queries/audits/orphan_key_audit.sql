-- uses: parsed_outcomes
WITH codes AS (
    SELECT 'student_load' AS source_table, provider_code FROM student_load
    UNION ALL SELECT 'success_overall', provider_code FROM success_overall
    UNION ALL SELECT 'academic_staff', provider_code FROM academic_staff
)
SELECT source_table, provider_code::VARCHAR AS key_value, count(*) AS n_rows, false AS matches_if_stripped
FROM codes ANTI JOIN providers USING (provider_code) WHERE provider_code IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'regulator_outcomes', prv, count(*),
       (prv IN (SELECT regexp_replace(prv, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') FROM providers)) IS TRUE
FROM parsed_outcomes ANTI JOIN providers USING (prv) WHERE prv IS NOT NULL GROUP BY prv
