-- uses: labelled_load
WITH sums AS (
    SELECT code_year,
           round(sum(if(citizenship = 'International', eftsl, 0)), 6) AS international,
           round(sum(if(citizenship = 'Domestic', eftsl, 0)), 6) AS domestic
    FROM labelled_load WHERE code_year IS NOT NULL AND citizenship IS NOT NULL GROUP BY code_year
)
SELECT code_year, coalesce(international / nullif(international + domestic, 0), 0) AS int_prop FROM sums
