SELECT
    c.*, origin, s.time_from, s.time_to,
    min(room) FILTER (trim(room, ' ') <> '') AS room, min(nullif(t.staff_id, 0)) AS staff_id,
    description, normal_year_level
FROM contact_tracing c
LEFT JOIN (
    SELECT
        *, year(session_date) AS file_year, (month(session_date) + 5) // 6 AS file_semester,
        dayofweek(session_date) AS day_number
    FROM exposed_sessions
) s USING (case_id, session_date, class_code, period_number)
LEFT JOIN timetable t USING (file_year, file_semester, day_number, period_number, class_code)
LEFT JOIN subject_classes USING (file_year, file_semester, class_code)
GROUP BY ALL
