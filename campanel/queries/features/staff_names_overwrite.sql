SELECT code_year, provider_code, ref_year, providers.provider_name,
       if(COLUMNS('^tab.*(_fte|_mod)$')::TEXT = 'nan', NULL, COLUMNS('^tab.*(_fte|_mod)$')),
       tab3_senior_headcount
FROM academic_staff LEFT JOIN providers USING (provider_code)
