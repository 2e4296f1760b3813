WITH identities AS (
    SELECT * FROM relief_identities
), wanted AS (
    SELECT
        r.file_id, relief_date, year(relief_date) AS file_year, (month(relief_date) + 5) // 6 AS file_semester,
        dayofweek(relief_date) AS day_number,
        CASE
            WHEN upper(period_code) = 'TG' THEN 1
            WHEN regexp_full_match(period_code, '[0-9]{1,2}') THEN CAST(period_code AS INTEGER) + 1
        END AS period_number,
        strip_accents(lower(rtrim(class_code, ' '))) AS plain_code,
        a.staff_id AS absent_teacher_id, b.person_id AS relief_teacher_id
    FROM relief_replacements_load r
    LEFT JOIN identities a ON a.file_id = r.file_id AND a.teacher_code = upper(absent_teacher_code)
    LEFT JOIN identities b ON b.file_id = r.file_id AND b.teacher_code = upper(relief_teacher_code)
    WHERE relief_date > DATE '2021-09-07'
), lessons AS (
    SELECT *, strip_accents(lower(rtrim(class_code, ' '))) AS plain_code FROM timetable
)
SELECT DISTINCT
    file_id, relief_date, period_number, class_code, absent_teacher_id, relief_teacher_id, course_id,
    a.preferred || ' ' || a.surname AS absent_teacher_name, a.occup_email AS absent_teacher_email,
    b.preferred || ' ' || b.surname AS relief_teacher_name, b.occup_email AS relief_teacher_email
FROM (SELECT * FROM wanted SEMI JOIN lessons USING (file_year, file_semester, day_number, period_number, plain_code)) w
JOIN lessons t USING (file_year, file_semester, day_number, period_number)
LEFT JOIN lms_courses USING (file_year, file_semester, class_code)
LEFT JOIN community a ON a.id = absent_teacher_id
JOIN community b ON b.id = relief_teacher_id
WHERE (t.plain_code = w.plain_code OR t.staff_id = nullif(absent_teacher_id, 0))
    AND relief_teacher_name IS NOT NULL AND relief_teacher_email IS NOT NULL
