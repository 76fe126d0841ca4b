-- uses: labelled_load
SELECT code_year, count(*) AS n_lines, round(sum(eftsl), 6) AS total_eftsl
FROM labelled_load GROUP BY code_year
