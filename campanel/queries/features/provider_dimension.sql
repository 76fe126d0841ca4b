SELECT provider_code, provider_name, prv,
       coalesce(affiliation, 'NUHEP') AS affiliation,
       coalesce(affil_status, 'current') AS affil_status,
       profit, provider_type, ownership, subsector
FROM providers
