WITH tokenised AS (
    SELECT *,
           regexp_extract_all(title, '[^\t-\r\x85\pZ]+') AS tokens,
           regexp_extract_all(title, '[\t-\r\x85\pZ]*[^\t-\r\x85\pZ]+') AS spaced_tokens
    FROM regulator_outcomes
)
SELECT * EXCLUDE (tokens, spaced_tokens),
       regexp_replace(provider_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS prv,
       regexp_replace(decision_type, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped_type,
       if(len(tokens) > 3, array_to_string(spaced_tokens[:-4], ''), tokens[1]) AS description,
       tokens[-1] AS year_text,
       CASE WHEN regexp_full_match(year_text, '[0-9]{1,9}(\.0*)?')
            THEN split_part(year_text, '.', 1)::INTEGER END AS ref_year
FROM tokenised
