-- uses: staff_figures
WITH checks AS (
    SELECT code_year, provider_code, ref_year,
           list_count([all_fte, salaried_fte, senior_fte, senior_headcount]) < 4 AS missing_figure,
           all_fte < 0 OR salaried_fte < 0 OR senior_fte < 0 OR senior_headcount < 0 AS negative_figure,
           all_fte = 0 AS no_staff,
           salaried_fte > all_fte AS salaried_above_all,
           senior_fte > all_fte AS senior_above_all,
           (all_fte - salaried_fte) / nullif(all_fte, 0) NOT BETWEEN 0.00001 AND 0.99999 AS implausible_share,
           NOT regexp_full_match(tab3_senior_headcount, '[0-9]+') AS count_suppressed,
           NOT EXISTS (FROM student_load WHERE student_load.code_year = staff_figures.code_year) AS no_load
    FROM staff_figures
)
SELECT code_year, check_name, provider_code, ref_year
FROM checks UNPIVOT (failed FOR check_name IN (COLUMNS(* EXCLUDE (code_year, provider_code, ref_year))))
WHERE failed
