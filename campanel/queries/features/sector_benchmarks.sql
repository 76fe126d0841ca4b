WITH published AS (
    SELECT subsector, ref_year,
           if(ssr_all_type_avg::TEXT = 'nan', NULL, ssr_all_type_avg) AS ssr_all_type_avg,
           if(ssr_salaried_type_avg::TEXT = 'nan', NULL, ssr_salaried_type_avg) AS ssr_salaried_type_avg,
           if(sessional_prop_type_avg::TEXT = 'nan', NULL, sessional_prop_type_avg) AS sessional_prop_type_avg
    FROM sector_averages
)
SELECT *,
       ssr_all_type_avg / nullif(1 - sessional_prop_type_avg, 0) AS implied_ssr_salaried,
       abs(implied_ssr_salaried - ssr_salaried_type_avg) <= 0.000001 AS is_consistent
FROM published
