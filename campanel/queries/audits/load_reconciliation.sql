-- uses: labelled_load
SELECT code_year, count(*) AS n_lines,
       round(sum(eftsl), 6) AS total_eftsl,
       round(sum(if(bfoe IS NOT NULL, eftsl, 0)), 6) AS field_eftsl,
       round(sum(if(course_level IN ('Undergrad', 'Postgrad by course'), eftsl, 0)), 6) AS level_eftsl,
       round(sum(if(citizenship IN ('Domestic', 'International'), eftsl, 0)), 6) AS citizenship_eftsl,
       total_eftsl = field_eftsl AND total_eftsl = level_eftsl AND total_eftsl = citizenship_eftsl AS is_reconciled
FROM labelled_load GROUP BY code_year
