-- uses: panel_raw, sector_benchmarks
SELECT subsector, ref_year,
       count(panel.ref_year) AS n_rows, count(sessional_prop) AS n_sessional, count(ssr_all) AS n_ssr,
       avg(sessional_prop) AS mean_sessional_prop, avg(ssr_all) AS mean_ssr_all,
       sessional_prop_type_avg, ssr_all_type_avg,
       sessional_prop_type_avg - avg(sessional_prop) AS sessional_diff,
       ssr_all_type_avg - avg(ssr_all) AS ssr_all_diff
FROM (SELECT subsector, ref_year, sessional_prop, ssr_all FROM panel_raw WHERE subsector IS NOT NULL) panel
FULL JOIN sector_benchmarks USING (subsector, ref_year)
GROUP BY subsector, ref_year, sessional_prop_type_avg, ssr_all_type_avg
