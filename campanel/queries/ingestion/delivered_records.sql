-- uses: delivered_lines
WITH records AS (
    SELECT record.file_id, record.submitted_at, header.fields AS names,
           list_transform(record.fields,
                          lambda field: if(field IN ('', 'NA', 'N/A', '#N/A', 'NULL', 'NaN'), NULL, field)) AS cells,
           ['code_year', 'provider_code', 'ref_year', 'Course_level', 'citizenship', 'primary_BFOE', 'EFTSL'] AS needed
    FROM delivered_lines record JOIN delivered_lines header USING (file_id)
    WHERE header.line_no = 1 AND record.line_no > 1
), picked AS (
    SELECT *, list_transform(needed, lambda name: cells[list_position(names, name)]) AS texts FROM records
)
SELECT file_id, submitted_at, texts[1] AS code_year,
       if(regexp_full_match(texts[2], '-?[0-9]+'), try_cast(texts[2] AS BIGINT), NULL) AS provider_code,
       if(regexp_full_match(texts[3], '-?[0-9]+'), try_cast(texts[3] AS INTEGER), NULL) AS ref_year,
       texts[4] AS course_level, texts[5] AS citizenship, texts[6] AS primary_bfoe,
       if(regexp_full_match(texts[7], '-?[0-9]+(\.[0-9]+)?'), try_cast(texts[7] AS DOUBLE), NULL) AS eftsl,
       CASE WHEN list_sort(list_filter(names, lambda name: name IN needed)) IS DISTINCT FROM list_sort(needed)
                THEN 'header'
            WHEN len(cells) IS DISTINCT FROM len(names) THEN 'shape'
            WHEN list_count([provider_code, ref_year, eftsl]) < list_count([texts[2], texts[3], texts[7]])
                OR isinf(eftsl) THEN 'number'
       END AS reason
FROM picked
