-- uses: flagged_decisions
SELECT decision.* REPLACE (stripped_type AS decision_type)
FROM flagged_decisions decision LEFT JOIN provider_register register ON decision.prv = register.provider_id
