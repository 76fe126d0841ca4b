-- uses: delivered_lines
WITH cells AS (
    SELECT file_id, line_no, len(fields) AS width, unnest(fields) AS cell,
           generate_subscripts(fields, 1)::INTEGER AS column_position
    FROM delivered_lines
), columns AS (
    SELECT file_id, column_position, header.cell AS column_name, record.cell,
           if(record.cell IN ('', 'NA', 'N/A', '#N/A', 'NULL', 'NaN'), NULL, record.cell) AS value
    FROM (FROM cells WHERE line_no = 1) header
    LEFT JOIN (FROM cells WHERE line_no > 1) record USING (file_id, width, column_position)
)
SELECT file_id, column_position, column_name,
       CASE WHEN count(value) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+')) AND count(try_cast(value AS BIGINT)) = count(value)
                THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(value) AS n_values, count(cell) - count(value) AS n_missing
FROM columns GROUP BY file_id, column_position, column_name
