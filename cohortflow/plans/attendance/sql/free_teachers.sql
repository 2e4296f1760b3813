WITH lessons AS (
    SELECT file_year, file_semester, campus, day_number, period_number, timetable.staff_id
    FROM timetable
    JOIN subject_classes USING (file_year, file_semester, class_code)
), teachers AS (
    SELECT DISTINCT file_year, file_semester, campus, unnest([staff_id, second_staff_id]) AS staff_id
    FROM subject_classes
)
SELECT *
FROM (SELECT DISTINCT * EXCLUDE (staff_id) FROM lessons) s
JOIN teachers USING (file_year, file_semester, campus)
WHERE staff_id <> 0 AND staff_id NOT IN (
    SELECT l.staff_id
    FROM lessons l
    WHERE l.file_year = s.file_year AND l.file_semester = s.file_semester AND l.campus = s.campus
        AND l.day_number = s.day_number AND l.period_number = s.period_number
)
