WITH classes AS (
    SELECT * FROM lms_courses JOIN subject_classes USING (file_year, file_semester, class_code)
    WHERE file_semester IN (1, 2) AND file_year BETWEEN 1 AND 9999
), dated AS (
    SELECT *, make_date(file_year, 6 * file_semester - unnest(range(6)), 1) AS month_start FROM classes
), members AS (
    SELECT
        month_start, 'Student' AS role, student_id AS user_id, course_id,
        (normal_year_level IN (11, 12) AND month(stop_date) >= 10 AND month(month_start) NOT BETWEEN 2 AND 9) IS TRUE
            OR (stop_date <= month_start OR upper(rtrim(status, ' ')) = 'LEF') IS NOT TRUE AS is_active
    FROM dated
    JOIN student_classes USING (file_year, file_semester, class_code)
    JOIN student_years USING (student_id, file_year)
    WHERE year_level BETWEEN 3 AND 12 AND class_code NOT ILIKE 'FocStud%'
    UNION ALL
    SELECT month_start, 'Teacher', nullif(unnest([staff_id, second_staff_id]), 0), course_id, true FROM dated
), users AS (
    SELECT month_start, role, user_id, count(DISTINCT course_id) FILTER (is_active) AS active_courses
    FROM members JOIN community ON id = user_id
    WHERE rtrim(occup_email, ' ') <> ''
    GROUP BY ALL
)
SELECT
    month_start, role,
    count(*) FILTER (active_courses > 0) AS seats, count(*) FILTER (active_courses = 0) AS idle_accounts,
    sum(active_courses)::BIGINT AS course_places, max(active_courses) AS most_courses
FROM users
GROUP BY ALL
