SELECT file_year, file_semester, class_code, reason, count(*) AS row_count, count(DISTINCT student_id) AS student_count
FROM screened_results
GROUP BY ALL
