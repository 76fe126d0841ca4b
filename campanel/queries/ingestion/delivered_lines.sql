WITH files AS (
    SELECT file_id, submitted_at,
           list_filter(regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n'),
                       lambda line: line != '') AS lines
    FROM load_files
), lines AS (
    SELECT file_id, submitted_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files
), matched AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw FROM lines
)
SELECT file_id, submitted_at, line_no,
       CASE WHEN array_to_string(raw, ',') = line THEN list_transform(
           raw, lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
       ) END AS fields
FROM matched
