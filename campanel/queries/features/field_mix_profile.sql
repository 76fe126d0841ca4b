-- uses: labelled_load
WITH sums AS (
    SELECT code_year, bfoe, round(sum(eftsl), 6) AS eftsl
    FROM labelled_load WHERE code_year IS NOT NULL AND bfoe IS NOT NULL GROUP BY code_year, bfoe
), totals AS (
    SELECT *, round(sum(eftsl) OVER w, 6) AS eftsl_sum, max(eftsl) OVER w AS largest
    FROM sums WINDOW w AS (PARTITION BY code_year)
), shares AS (
    SELECT *, eftsl / nullif(eftsl_sum, 0) AS p FROM totals
)
SELECT code_year, bfoe AS primary_bfoe, eftsl_sum, p AS primary_bfoe_prop,
       sum(CASE WHEN p > 0 THEN -p * log2(p) WHEN p <= 0 THEN 0 END) OVER w AS bfoe_entropy,
       sum(p * (1 - p)) OVER w AS bfoe_gini_impurity
FROM shares WINDOW w AS (PARTITION BY code_year)
QUALIFY eftsl = largest AND largest > 0
