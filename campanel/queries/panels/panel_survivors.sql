-- uses: panel_raw, listed_decisions
SELECT *
FROM panel_raw LEFT JOIN (SELECT DISTINCT prv, ref_year, dec_negative FROM listed_decisions) USING (prv, ref_year)
WHERE prv IN (SELECT prv FROM panel_raw WHERE ref_year = 2017)
