WITH mentions AS (
    SELECT 'providers' AS source, provider_code, prv, provider_name FROM providers
    UNION ALL SELECT 'staff', provider_code, NULL, provider_name FROM academic_staff
    UNION ALL SELECT 'register', NULL, provider_id, provider_name FROM provider_register
)
SELECT source, provider_code, prv,
       regexp_replace(prv, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped_id,
       nullif(array_to_string(list_filter(
           regexp_split_to_array(lower(provider_name), '[^\pL\p{Nd}]'),
           lambda word: word NOT IN ('', 'the', 'pty', 'ltd', 'limited')
       ), ' '), '') AS name_key
FROM mentions
