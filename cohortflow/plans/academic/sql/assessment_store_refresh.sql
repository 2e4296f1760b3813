SELECT
    file_year, file_semester, class_code,
    count(*) AS row_count, count(DISTINCT student_id) AS student_count, count(result) AS result_count,
    CASE WHEN file_year = 2022 THEN 2 ELSE 1 END AS written_in_run
FROM assessment_results
GROUP BY file_year, file_semester, class_code
