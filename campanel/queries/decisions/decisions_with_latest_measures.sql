-- uses: decision_counts, panel_raw
WITH years AS (
    SELECT prv, ref_year AS measures_year, avg(success_all) AS success_all, avg(attrition_all) AS attrition_all,
           avg(sessional_prop) AS sessional_prop, avg(ssr_all) AS ssr_all
    FROM panel_raw GROUP BY ALL
)
SELECT counts.prv, ref_year, decision_type, dec_any_adverse, dec_formal_adverse, years.* EXCLUDE (prv)
FROM decision_counts counts ASOF LEFT JOIN years ON counts.prv = years.prv AND ref_year >= measures_year
