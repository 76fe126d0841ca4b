-- uses: panel_raw, staff_revisions_upsert, load_totals
WITH staff AS (
    SELECT *, (tab1_academic_fte - tab2_academic_fte) / nullif(tab1_academic_fte, 0) AS share,
           total_eftsl / nullif(tab1_academic_fte, 0) AS ratio
    FROM staff_revisions_upsert JOIN load_totals USING (code_year)
)
SELECT panel_raw.* REPLACE (
           tab1_academic_fte AS all_fte, tab2_academic_fte AS salaried_fte, tab3_senior_fte AS senior_fte,
           tab3_senior_headcount_mod AS senior_headcount, tab1_academic_fte - tab2_academic_fte AS sessional_fte,
           if(share BETWEEN 0.00001 AND 0.99999, share, NULL) AS sessional_prop,
           tab3_senior_fte / nullif(tab1_academic_fte, 0) AS senior_prop,
           if(ratio >= 0.00001, ratio, NULL) AS ssr_all
       ),
       (code_year IN (SELECT code_year FROM staff_revisions)) IS TRUE AS was_revised
FROM panel_raw LEFT JOIN staff USING (code_year)
