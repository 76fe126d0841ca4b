-- uses: rate_series
WITH versions(source_name, key_value, version) AS (
    SELECT series, code_year, to_json(rate_series) FROM rate_series
    UNION ALL SELECT 'providers', prv, to_json(providers) FROM providers
    UNION ALL SELECT 'provider_register', provider_id, to_json(provider_register) FROM provider_register
)
SELECT source_name, key_value, count(*) AS n_rows, count(DISTINCT version) AS n_versions
FROM versions WHERE key_value IS NOT NULL GROUP BY ALL HAVING n_rows > 1
