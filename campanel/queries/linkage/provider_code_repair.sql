-- uses: provider_names
WITH orphans AS (
    SELECT provider_code AS staff_code, count(*) AS n_returns, list(name_key) AS name_keys
    FROM provider_names ANTI JOIN providers USING (provider_code) WHERE source = 'staff' GROUP BY provider_code
)
SELECT staff_code, n_returns, count(provider_code) AS n_candidates,
       if(n_candidates = 1, min(provider_code), NULL) AS proposed_code,
       if(n_candidates = 1, min(prv), NULL) AS proposed_prv
FROM orphans LEFT JOIN (FROM provider_names WHERE source = 'providers') ON list_contains(name_keys, name_key)
GROUP BY staff_code, n_returns
