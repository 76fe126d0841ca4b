-- uses: delivered_records, load_totals
WITH restated AS (
    SELECT code_year, file_id AS source_file_id, count(*) AS n_lines, round(coalesce(sum(eftsl), 0), 6) AS total_eftsl
    FROM delivered_records WHERE reason IS NULL AND code_year IS NOT NULL
    GROUP BY code_year, file_id, submitted_at
    QUALIFY row_number() OVER (PARTITION BY code_year ORDER BY submitted_at DESC, file_id DESC) = 1
)
FROM restated UNION ALL BY NAME FROM load_totals ANTI JOIN restated USING (code_year)
