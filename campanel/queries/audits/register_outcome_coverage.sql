-- uses: parsed_outcomes
WITH ids(prv, provider_name, listed) AS (
    SELECT provider_id, provider_name, true FROM provider_register
    UNION ALL SELECT prv, NULL, false FROM parsed_outcomes
)
SELECT prv, min(provider_name) AS provider_name,
       CASE WHEN bool_and(listed) THEN 'register_only' WHEN bool_or(listed) THEN 'both' ELSE 'outcomes_only' END
           AS match_status,
       count(*) FILTER (listed) AS n_register_rows, count(*) FILTER (NOT listed) AS n_outcomes
FROM ids GROUP BY prv
