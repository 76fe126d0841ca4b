-- uses: provider_field_load
WITH shares AS (
    SELECT *, round(sum(amount) OVER w, 6) AS eftsl_sum, amount / eftsl_sum AS p, amount = max(amount) OVER w AS top
    FROM provider_field_load WINDOW w AS (PARTITION BY provider_code, ref_year)
)
SELECT later.provider_code, later.ref_year, later.eftsl_sum, earlier.eftsl_sum AS prev_eftsl_sum,
       later.eftsl_sum / earlier.eftsl_sum - 1 AS growth,
       sum((later.bfoe = earlier.bfoe)::INTEGER * least(later.p, earlier.p)) AS mix_overlap,
       bool_and(later.bfoe != earlier.bfoe) FILTER (later.top AND earlier.top) AS top_field_changed
FROM shares later
LEFT JOIN shares earlier ON earlier.provider_code = later.provider_code AND earlier.ref_year = later.ref_year - 1
GROUP BY later.provider_code, later.ref_year, later.eftsl_sum, earlier.eftsl_sum
