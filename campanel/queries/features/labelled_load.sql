-- uses: field_labels
SELECT line_id, code_year, provider_code, ref_year, course_id, primary_bfoe, bfoe,
       regexp_replace(course_level, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS course_level,
       regexp_replace(citizenship, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS citizenship,
       coalesce(if(eftsl::TEXT = 'nan', NULL, eftsl), 0) AS eftsl
FROM student_load LEFT JOIN field_labels ON primary_bfoe = field_label
