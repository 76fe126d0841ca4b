-- uses: labelled_load
WITH sums AS (
    SELECT (3 - bit_count(grouping(ref_year, subsector, bfoe)))::INTEGER AS depth, ref_year, subsector, bfoe,
           count(*) AS n_lines, count(DISTINCT provider_code) AS n_providers,
           round(sum(if(course_level = 'Postgrad by course', eftsl, 0)), 6) AS postgrad,
           round(sum(if(course_level = 'Undergrad', eftsl, 0)), 6) AS undergrad,
           round(sum(if(citizenship = 'International', eftsl, 0)), 6) AS international,
           round(sum(if(citizenship = 'Domestic', eftsl, 0)), 6) AS domestic,
           round(coalesce(sum(eftsl), 0), 6) AS eftsl
    FROM labelled_load LEFT JOIN providers USING (provider_code)
    GROUP BY ROLLUP (ref_year, subsector, bfoe)
)
SELECT depth, ref_year, subsector, bfoe, n_lines, n_providers, eftsl,
       coalesce(postgrad / nullif(postgrad + undergrad, 0), 0) AS postgrad_prop,
       coalesce(international / nullif(international + domestic, 0), 0) AS int_prop
FROM sums
