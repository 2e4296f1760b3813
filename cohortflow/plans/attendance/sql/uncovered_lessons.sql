SELECT a.entry_date AS lesson_date, t.class_code, t.period_number, t.staff_id, count(DISTINCT e.student_id) AS students
FROM diary_entries a
JOIN timetable t ON t.file_year = year(a.entry_date) AND t.file_semester = (month(a.entry_date) + 5) // 6
    AND t.day_number = dayofweek(a.entry_date) AND t.staff_id = a.staff_id AND t.period_number = a.coded_period
LEFT JOIN student_classes e ON e.file_year = t.file_year AND e.file_semester = t.file_semester
    AND e.class_code = t.class_code AND coalesce(CAST(e.stop_date AS DATE), DATE 'infinity') > a.entry_date
WHERE a.kind = 'teacher_absence' AND a.staff_id <> 0 AND NOT EXISTS (
    SELECT 1
    FROM diary_entries c
    WHERE c.entry_date = a.entry_date AND c.class_code = t.class_code AND c.coded_period = t.period_number
        AND (c.kind = 'cancellation' OR c.kind = 'relief' AND rtrim(c.teacher_code, ' ') <> '')
)
GROUP BY ALL
