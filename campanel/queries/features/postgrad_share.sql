-- uses: labelled_load
WITH sums AS (
    SELECT code_year,
           round(sum(if(course_level = 'Postgrad by course', eftsl, 0)), 6) AS postgrad,
           round(sum(if(course_level = 'Undergrad', eftsl, 0)), 6) AS undergrad
    FROM labelled_load WHERE code_year IS NOT NULL AND course_level IS NOT NULL GROUP BY code_year
)
SELECT code_year, coalesce(postgrad / nullif(postgrad + undergrad, 0), 0) AS postgrad_prop FROM sums
