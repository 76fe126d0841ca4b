-- uses: panel_raw
SELECT affiliation, ref_year, count(*) AS n_rows,
       avg(success_all) AS success_mean, avg(attrition_all) AS attrition_mean,
       sum(success_all * eftsl_sum) FILTER (eftsl_sum > 0)
           / sum(eftsl_sum) FILTER (eftsl_sum > 0 AND success_all IS NOT NULL) AS success_weighted,
       sum(attrition_all * eftsl_sum) FILTER (eftsl_sum > 0)
           / sum(eftsl_sum) FILTER (eftsl_sum > 0 AND attrition_all IS NOT NULL) AS attrition_weighted
FROM panel_raw GROUP BY ALL
