-- uses: provider_field_load
WITH shares AS (
    SELECT *, amount / sum(amount) OVER (PARTITION BY ref_year, bfoe) AS p FROM provider_field_load
)
SELECT ref_year, bfoe, provider_code AS top_provider_code, count(*) OVER w AS n_providers,
       sum(amount) OVER w AS eftsl_sum, p AS top_share,
       sum(-p * log2(p)) OVER w AS entropy, sum(p * (1 - p)) OVER w AS gini_impurity
FROM shares WINDOW w AS (PARTITION BY ref_year, bfoe)
QUALIFY amount = max(amount) OVER w
