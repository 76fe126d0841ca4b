-- uses: load_totals, postgrad_share, international_share, staffing_features
SELECT code_year, n_lines, total_eftsl, postgrad_prop, int_prop, ssr_all
FROM load_totals
LEFT JOIN postgrad_share USING (code_year)
LEFT JOIN international_share USING (code_year)
LEFT JOIN staffing_features USING (code_year)
WHERE code_year IS NOT NULL
