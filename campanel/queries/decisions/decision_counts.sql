-- uses: listed_decisions
SELECT prv, ref_year, decision_type,
       count(*) FILTER (dec_negative OR dec_staff_ratio OR dec_sessional OR dec_attrition OR dec_progress)
           AS dec_any_adverse,
       count(*) FILTER (dec_negative) AS dec_formal_adverse,
       count(*) FILTER (dec_rejected) AS dec_rejected,
       count(*) FILTER (dec_condition) AS dec_condition,
       count(*) FILTER (dec_staff_ratio) AS dec_staff_ratio,
       count(*) FILTER (dec_sessional) AS dec_sessional,
       count(*) FILTER (dec_attrition) AS dec_attrition,
       count(*) FILTER (dec_progress) AS dec_progress
FROM listed_decisions WHERE prv IS NOT NULL AND ref_year IS NOT NULL GROUP BY ALL
