-- uses: flagged_decisions
WITH flags AS (
    SELECT stripped_type AS decision_type,
           unnest(['dec_rejected', 'dec_condition', 'dec_staff_ratio', 'dec_sessional', 'dec_attrition',
                   'dec_progress']) AS flag,
           unnest([dec_rejected, dec_condition, dec_staff_ratio, dec_sessional, dec_attrition, dec_progress]) AS holds,
           unnest([concat_ws('/', description, array_to_string(regexp_extract_all(course_id, '\pL*eject\pL*'), '/')),
                   concat_ws('/', outcome_text, description),
                   outcome_text, outcome_text, outcome_text, outcome_text]) AS searched,
           unnest(['[rR]eject|[nN]ot|[cC]ancel [ra]', 'ondition', 'staff ratio|SSR', 'essional|asual', 'ttrition',
                   'uccess|rogress']) AS fragments,
           unnest(['reject(s|ed|ing|ions?)?|(can)?not|cancel|(registr|accredit)ations?', 'condition(s|al|ally)?',
                   'staff|ratios?|ssrs?', 'sessionals?|casual(s|ised|isation)?', 'attrition',
                   'success(es)?|progress(ing|ion)?']) AS intended
    FROM flagged_decisions
), judged AS (
    SELECT *, regexp_matches(array_to_string(list_transform(
        regexp_extract_all(searched, '\pL+|\PL+'),
        lambda piece: if(regexp_full_match(lower(piece), intended || '|[ ]'), piece, '_')
    ), ''), fragments) AS still_holds
    FROM (SELECT * REPLACE (if(holds, searched, NULL) AS searched) FROM flags)
)
SELECT decision_type, flag, count(*) FILTER (holds) AS n_flagged,
       count(*) FILTER (holds AND NOT still_holds) AS n_false, n_false / nullif(n_flagged, 0) AS false_share
FROM judged GROUP BY decision_type, flag
