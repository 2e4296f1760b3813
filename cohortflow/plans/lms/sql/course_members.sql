-- The enrolment feed for the caller's `courses`, which carry their `as_of` time and their students' `section`.
WITH classes AS (
    SELECT * FROM courses JOIN subject_classes USING (file_year, file_semester, class_code)
), members AS (
    SELECT
        class_seq, student_id AS user_id, 'Student' AS role, CAST(stop_date AS DATE) AS stop_day,
        section AS course_section,
        if(upper(rtrim(status, ' ')) = 'LEF', 'deleted', 'active') AS user_status,
        CASE
            WHEN normal_year_level IN (11, 12) AND month(stop_date) >= 10 AND month(as_of) NOT BETWEEN 2 AND 9
                THEN 'Active'
            WHEN stop_date <= as_of OR user_status = 'deleted' THEN 'Deleted'
            ELSE 'Active'
        END AS enrollment_status
    FROM classes
    JOIN student_classes USING (file_year, file_semester, class_code)
    JOIN student_years USING (student_id, file_year)
    WHERE year_level BETWEEN 3 AND 12 AND class_code NOT ILIKE 'FocStud%'
    UNION ALL
    SELECT class_seq, nullif(unnest([staff_id, second_staff_id]), 0), 'Teacher', NULL, '', 'active', 'Active'
    FROM classes
)
SELECT DISTINCT
    file_year, file_semester, user_id, occup_email AS email, given1, preferred, surname, user_status, role,
    class_code, description, normal_year_level, stop_day AS stop_date, learning_area_code,
    course_id, course_section, course_term, enrollment_status
FROM members
JOIN classes USING (class_seq)
JOIN community ON id = user_id
WHERE rtrim(occup_email, ' ') <> ''
