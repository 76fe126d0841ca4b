-- uses: field_labels
SELECT line_id, code_year, provider_code, ref_year, concat_ws(',',
    if(code_year IS NULL OR provider_code IS NULL OR ref_year IS NULL, 'missing_key', NULL),
    if(code_year != provider_code || '-' || ref_year, 'key_mismatch', NULL),
    if(provider_code IS NOT NULL AND provider_code NOT IN (SELECT provider_code FROM providers),
       'unknown_provider', NULL),
    if(eftsl IS NULL OR eftsl::TEXT = 'nan', 'missing_load', NULL),
    if(bfoe IS NULL, 'unlisted_field', NULL)
) AS reasons
FROM student_load LEFT JOIN field_labels ON primary_bfoe = field_label
WHERE reasons != ''
