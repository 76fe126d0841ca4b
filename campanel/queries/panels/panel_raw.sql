-- uses: provider_dimension, performance_rates, staffing_features, field_mix_profile
-- uses: postgrad_share, international_share, sector_benchmarks
SELECT code_year, prv, provider_name, ref_year, provider_type, subsector, ownership, profit,
       affiliation, affil_status, eftsl_sum, primary_bfoe,
       all_fte, salaried_fte, senior_fte, senior_headcount, sessional_fte,
       primary_bfoe_prop, bfoe_entropy, bfoe_gini_impurity, postgrad_prop, int_prop, sessional_prop_type_avg,
       if(sessional_prop BETWEEN 0.00001 AND 0.99999, sessional_prop, NULL) AS sessional_prop,
       senior_prop, ssr_all_type_avg, ssr_salaried_type_avg,
       if(ssr_all >= 0.00001, ssr_all, NULL) AS ssr_all,
       success_dom, success_int, success_all, attrition_dom, attrition_int, attrition_all
FROM provider_dimension
JOIN performance_rates USING (provider_code)
LEFT JOIN staffing_features USING (code_year)
LEFT JOIN field_mix_profile USING (code_year)
LEFT JOIN postgrad_share USING (code_year)
LEFT JOIN international_share USING (code_year)
LEFT JOIN sector_benchmarks USING (subsector, ref_year)
WHERE provider_name IS NOT NULL
