-- uses: performance_rates, panel_raw, panel_survivors
WITH stages(stage_no, stage, n_rows, n_keys) AS (
    SELECT 1, 'source', count(*), count(DISTINCT code_year) FROM success_overall
    UNION ALL SELECT 2, 'after_2012', count(*), count(DISTINCT code_year) FROM success_overall WHERE ref_year > 2012
    UNION ALL SELECT 3, 'rates', count(*), count(DISTINCT code_year) FROM performance_rates
    UNION ALL SELECT 4, 'named_provider', count(*), count(DISTINCT code_year)
        FROM performance_rates JOIN providers USING (provider_code) WHERE provider_name IS NOT NULL
    UNION ALL SELECT 5, 'panel', count(*), count(DISTINCT code_year) FROM panel_raw
    UNION ALL SELECT 6, 'survivors', count(*), count(DISTINCT code_year)
        FROM panel_raw WHERE prv IN (SELECT prv FROM panel_raw WHERE ref_year = 2017)
    UNION ALL SELECT 7, 'decisions', count(*), count(DISTINCT code_year) FROM panel_survivors
)
SELECT *, n_rows - lag(n_rows) OVER (ORDER BY stage_no) AS row_change FROM stages
