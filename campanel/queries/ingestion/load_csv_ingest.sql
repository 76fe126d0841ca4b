-- uses: delivered_records
SELECT * EXCLUDE (submitted_at, reason) FROM delivered_records WHERE reason IS NULL
