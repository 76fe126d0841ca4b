SELECT 'success_all' AS series, code_year, provider_code, ref_year, provider_name,
       if(success_rate::TEXT = 'nan', NULL, success_rate) AS rate
FROM success_overall
UNION ALL
SELECT 'success_' || left(cohort, 3), code_year, NULL, NULL, NULL, if(success_rate::TEXT = 'nan', NULL, success_rate)
FROM success_cohorts WHERE cohort IN ('domestic', 'international')
UNION ALL
SELECT 'attrition_' || if(cohort = 'overall', 'all', left(cohort, 3)), code_year, NULL, NULL, NULL,
       if(attrition_rate::TEXT = 'nan', NULL, attrition_rate)
FROM attrition_cohorts WHERE cohort IN ('overall', 'domestic', 'international')
