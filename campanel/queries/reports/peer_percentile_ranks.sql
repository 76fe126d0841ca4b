-- uses: panel_raw
SELECT code_year, prv, subsector, ref_year,
       if(subsector IS NULL OR success_all IS NULL, NULL, cume_dist() OVER (
           PARTITION BY subsector, ref_year, success_all IS NULL ORDER BY success_all)) AS success_rank,
       if(subsector IS NULL OR attrition_all IS NULL, NULL, cume_dist() OVER (
           PARTITION BY subsector, ref_year, attrition_all IS NULL ORDER BY attrition_all)) AS attrition_rank,
       if(subsector IS NULL OR eftsl_sum IS NULL, NULL, cume_dist() OVER (
           PARTITION BY subsector, ref_year, eftsl_sum IS NULL ORDER BY eftsl_sum)) AS size_rank
FROM panel_raw
