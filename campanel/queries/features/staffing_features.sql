-- uses: staff_figures, load_totals
SELECT code_year, all_fte, salaried_fte, senior_fte, senior_headcount,
       all_fte - salaried_fte AS sessional_fte,
       sessional_fte / nullif(all_fte, 0) AS sessional_prop,
       senior_fte / nullif(all_fte, 0) AS senior_prop,
       total_eftsl / nullif(all_fte, 0) AS ssr_all
FROM staff_figures JOIN load_totals USING (code_year)
