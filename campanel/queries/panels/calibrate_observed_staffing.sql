-- uses: panel_raw
SELECT code_year, prv, ref_year, subsector, sessional_prop, ssr_all,
       sessional_prop + if(subsector = 'university', 0, sessional_prop_type_avg - avg(sessional_prop) OVER w)
           AS sessional_prop_adj,
       ssr_all + if(subsector = 'university', 0, ssr_all_type_avg - avg(ssr_all) OVER w) AS ssr_all_adj
FROM panel_raw WINDOW w AS (PARTITION BY subsector, ref_year)
