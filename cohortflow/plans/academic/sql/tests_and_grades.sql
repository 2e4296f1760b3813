-- Doubles are rounded through their shortest decimal form, so that an exact half is recognised as one.
SELECT
    student_id, national_level, progress_level, year_level, composite_z, average_grade,
    round(CAST(CAST(composite_z AS VARCHAR) AS DECIMAL(30, 18)), 2) AS x,
    round(CAST(CAST(average_grade AS VARCHAR) AS DECIMAL(30, 18)), 2) AS y
FROM composite_test_scores
JOIN semester_grades USING (student_id)
WHERE file_year = 2022 AND file_semester = 1
