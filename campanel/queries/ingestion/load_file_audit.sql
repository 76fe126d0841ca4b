-- uses: delivered_records
SELECT file.file_id, file_name,
       count(record.file_id) AS n_records,
       count(record.file_id) FILTER (reason IS NULL) AS n_accepted,
       count(*) FILTER (reason = 'header') AS n_bad_header,
       count(*) FILTER (reason = 'shape') AS n_bad_shape,
       count(*) FILTER (reason = 'number') AS n_bad_number,
       round(coalesce(sum(eftsl) FILTER (reason IS NULL), 0), 6) AS accepted_eftsl
FROM load_files file LEFT JOIN delivered_records record ON file.file_id = record.file_id
GROUP BY ALL
