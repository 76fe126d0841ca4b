-- uses: listed_decisions
SELECT outcome_id, prv, year_text, decision_type, dec_negative, dec_rejected, dec_condition,
       dec_staff_ratio, dec_sessional, dec_attrition, dec_progress
FROM listed_decisions
