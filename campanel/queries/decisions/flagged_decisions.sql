-- uses: parsed_outcomes
SELECT *,
       regexp_matches(description, '[rR]eject|[nN]ot|[cC]ancel [ra]')
           OR regexp_matches(coalesce(course_id, ''), '[rR]eject') AS dec_rejected,
       outcome_text IS NOT NULL
           AND (contains(outcome_text, 'ondition') OR contains(description, 'ondition')) AS dec_condition,
       dec_rejected OR dec_condition AS dec_negative,
       regexp_matches(outcome_text, 'staff ratio|SSR') AS dec_staff_ratio,
       regexp_matches(outcome_text, 'essional|asual') AS dec_sessional,
       contains(outcome_text, 'ttrition') AS dec_attrition,
       regexp_matches(outcome_text, 'uccess|rogress') AS dec_progress
FROM parsed_outcomes
WHERE outcome_type = 'Decision'
  AND stripped_type IN ('Registration', 'Re-registration', 'Accreditation', 'Re-accreditation')
  AND NOT regexp_matches(description, '[eE]xten')
