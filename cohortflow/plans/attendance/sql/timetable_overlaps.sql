SELECT
    file_year, file_semester, day_number, period_number, a.class_code AS class_a, b.class_code AS class_b,
    bool_or((a.room = b.room AND trim(a.room, ' ') <> '') IS TRUE) AS same_room,
    bool_or((a.staff_id = b.staff_id AND a.staff_id <> 0) IS TRUE) AS same_teacher,
    CASE WHEN NOT same_room THEN 'teacher_clash' WHEN same_teacher THEN 'composite' ELSE 'shared_room' END AS overlap
FROM timetable a
JOIN timetable b USING (file_year, file_semester, day_number, period_number)
WHERE a.class_code < b.class_code AND (a.room = b.room OR a.staff_id = b.staff_id)
GROUP BY 1, 2, 3, 4, 5, 6
HAVING same_room OR same_teacher
