-- uses: flagged_decisions
SELECT outcome_id, provider_id, outcome_date, title, outcome_text, course_id, outcome_type,
       stripped_type AS decision_type, year_text, dec_negative
FROM flagged_decisions WHERE ref_year IS NULL
