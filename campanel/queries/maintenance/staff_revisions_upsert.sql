WITH versions AS (
    FROM staff_revisions UNION ALL BY NAME FROM academic_staff
)
SELECT code_year, provider_code, ref_year, provider_name,
       if(COLUMNS('^tab.*(_fte|_mod)$')::TEXT = 'nan', NULL, COLUMNS('^tab.*(_fte|_mod)$')),
       tab3_senior_headcount, revision_id
FROM versions
QUALIFY row_number() OVER (PARTITION BY code_year ORDER BY submitted_at DESC NULLS LAST, revision_id DESC) = 1
    AND withdrawn IS NOT TRUE
