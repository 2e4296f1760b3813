SELECT
    student_id, file_year, file_semester, year_level,
    count(*) AS grade_count, count(DISTINCT class_code) AS class_count,
    CAST(sum(score) * 100 AS BIGINT) / (100 * count(*)) AS average_grade
FROM screened_results
WHERE reason = 'usable' AND category = 'Grade' AND score IS NOT NULL AND heading <> 'exam grade'
GROUP BY ALL
