-- uses: flagged_decisions
SELECT DISTINCT outcome_id, prv, ref_year, stripped_type AS decision_type, dec_rejected, dec_condition,
       provider_code, provider_name, subsector
FROM flagged_decisions LEFT JOIN (SELECT DISTINCT ON (prv) * FROM providers ORDER BY provider_code) USING (prv)
WHERE dec_negative
