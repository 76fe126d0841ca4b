SELECT submitted_at::DATE AS submitted_on, ref_year, count(*) AS n_lines,
       count(*) FILTER (eftsl < 0) AS n_reversals,
       count(*) FILTER (eftsl IS NULL OR eftsl::TEXT = 'nan') AS n_without_load,
       round(coalesce(sum(if(eftsl::TEXT = 'nan', NULL, eftsl)), 0), 6) AS total_eftsl
FROM student_load GROUP BY ALL
