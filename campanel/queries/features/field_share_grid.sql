-- uses: labelled_load, field_labels
WITH sums AS (
    SELECT code_year, bfoe, round(sum(eftsl), 6) AS eftsl
    FROM labelled_load WHERE code_year IS NOT NULL AND primary_bfoe IS NOT NULL GROUP BY code_year, bfoe
), grid AS (
    SELECT code_year, unnest((SELECT list(bfoe) FROM field_labels)) AS bfoe
    FROM (SELECT DISTINCT code_year FROM sums)
), cells AS (
    SELECT code_year, bfoe, coalesce(eftsl, 0) AS eftsl FROM grid LEFT JOIN sums USING (code_year, bfoe)
)
SELECT *, round(sum(eftsl) OVER w, 6) AS eftsl_sum, max(eftsl) OVER w AS bfoe_max,
       nullif(eftsl, 0) / nullif(eftsl_sum, 0) AS eftsl_prop
FROM cells WINDOW w AS (PARTITION BY code_year)
