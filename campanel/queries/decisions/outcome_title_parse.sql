-- uses: parsed_outcomes
SELECT outcome_id, prv, description, year_text, ref_year FROM parsed_outcomes
