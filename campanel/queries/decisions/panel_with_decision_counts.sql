-- uses: panel_raw, decision_counts
SELECT *
FROM panel_raw
LEFT JOIN (SELECT prv, ref_year, sum(COLUMNS('^dec_'))::BIGINT FROM decision_counts GROUP BY ALL) USING (prv, ref_year)
