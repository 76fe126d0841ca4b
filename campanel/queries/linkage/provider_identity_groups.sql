-- uses: provider_names
WITH RECURSIVE mentions AS (
    SELECT 'code:' || provider_code AS code, 'prv:' || nullif(stripped_id, '') AS prv, name_key FROM provider_names
), bearers AS (
    SELECT DISTINCT * FROM (SELECT unnest([code, prv]) AS identifier, name_key FROM mentions)
    WHERE identifier IS NOT NULL
), links(a, b) AS (
    SELECT code, prv FROM mentions
    UNION SELECT prv, code FROM mentions
    UNION SELECT one.identifier, other.identifier FROM bearers one JOIN bearers other USING (name_key)
), reach(identifier, reached) AS (
    SELECT identifier, identifier FROM bearers
    UNION SELECT identifier, b FROM reach JOIN links ON reached = a WHERE b IS NOT NULL
)
SELECT identifier, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY identifier
