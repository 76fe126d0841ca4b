-- uses: labelled_load, flagged_decisions
WITH lines AS (
    SELECT *, EXISTS (
        FROM flagged_decisions decision
        WHERE dec_negative AND decision.course_id = line.course_id AND decision.ref_year <= line.ref_year
    ) AS affected
    FROM labelled_load line WHERE provider_code IS NOT NULL AND ref_year IS NOT NULL
)
SELECT provider_code, ref_year,
       count(DISTINCT course_id) FILTER (affected) AS n_courses,
       round(sum(eftsl) FILTER (affected), 6) AS affected_eftsl,
       round(sum(eftsl), 6) AS total_eftsl,
       affected_eftsl / nullif(total_eftsl, 0) AS affected_share
FROM lines GROUP BY provider_code, ref_year HAVING bool_or(affected)
