SELECT
    file_year, file_semester, class_code,
    CASE
        WHEN a.course_id IS NULL THEN 'added'
        WHEN b.course_id IS NULL THEN 'dropped'
        WHEN a.course_id <> b.course_id THEN 'moved'
        ELSE 'term_changed'
    END AS change,
    a.course_id AS old_course_id, b.course_id AS new_course_id,
    a.course_term AS old_course_term, b.course_term AS new_course_term,
    count(DISTINCT student_id) AS students
FROM lms_courses_2020 a
FULL JOIN lms_courses b USING (file_year, file_semester, class_code)
LEFT JOIN student_classes USING (file_year, file_semester, class_code)
WHERE a.course_id IS DISTINCT FROM b.course_id OR a.course_term <> b.course_term
GROUP BY ALL
