-- uses: panel_long_form
SELECT subsector, ref_year, measure, count(*) AS n_rows, count(*) FILTER (measure_value IS NULL) AS n_missing,
       avg(measure_value) AS mean_value, stddev_samp(measure_value) AS stddev_value,
       min(measure_value) AS min_value, max(measure_value) AS max_value
FROM panel_long_form GROUP BY ALL
