-- uses: performance_rates
WITH families(code_year, provider_code, ref_year, rate_family, rate_all, rate_dom, rate_int) AS (
    SELECT code_year, provider_code, ref_year, 'success', success_all, success_dom, success_int
    FROM performance_rates
    UNION ALL
    SELECT code_year, provider_code, ref_year, 'attrition', attrition_all, attrition_dom, attrition_int
    FROM performance_rates
)
SELECT *,
       (rate_all NOT BETWEEN 0 AND 100 OR rate_dom NOT BETWEEN 0 AND 100 OR rate_int NOT BETWEEN 0 AND 100) IS TRUE
           AS out_of_range,
       (sign(rate_all - rate_dom) * sign(rate_all - rate_int) > 0) IS TRUE AS outside_cohorts
FROM families WHERE out_of_range OR outside_cohorts
