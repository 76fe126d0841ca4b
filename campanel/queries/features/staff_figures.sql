SELECT code_year, provider_code, ref_year, tab3_senior_headcount,
       if(tab1_academic_fte::TEXT = 'nan', NULL, tab1_academic_fte) AS all_fte,
       if(tab2_academic_fte::TEXT = 'nan', NULL, tab2_academic_fte) AS salaried_fte,
       if(tab3_senior_fte::TEXT = 'nan', NULL, tab3_senior_fte) AS senior_fte,
       if(tab3_senior_headcount_mod::TEXT = 'nan', NULL, tab3_senior_headcount_mod) AS senior_headcount
FROM academic_staff
