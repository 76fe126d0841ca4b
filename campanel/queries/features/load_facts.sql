SELECT * REPLACE (if(eftsl::TEXT = 'nan', NULL, eftsl) AS eftsl) FROM student_load
