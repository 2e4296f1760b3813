WITH today AS (
    SELECT kind, class_code, teacher_code,
        CASE WHEN kind = 'roll' THEN period_number ELSE coded_period END AS period_number
    FROM diary_entries
    WHERE entry_date = DATE '2022-09-07'
), reliefs AS (
    SELECT class_code, period_number, coalesce(min(s.id), min(e.id)) AS relief_teacher_id
    FROM today
    LEFT JOIN community s ON lower(rtrim(s.staff_code, ' ')) = lower(rtrim(teacher_code, ' '))
    LEFT JOIN community e ON lower(rtrim(e.emergency_code, ' ')) = lower(rtrim(teacher_code, ' '))
    WHERE kind = 'relief' AND rtrim(teacher_code, ' ') <> ''
    GROUP BY ALL
), finished AS (
    SELECT class_code, CAST(unnest(generate_series(period_start, period_end)) AS INTEGER) AS period_number
    FROM class_periods_combined
    WHERE lesson_date = DATE '2022-09-07' AND ends_at <= TIMESTAMP '2022-09-07 14:25:00'
)
SELECT
    timetable_seq, day_number, period_number, lesson, class_code, time_from, time_to, description, normal_year_level,
    t.staff_id, relief_teacher_id
FROM timetable t
JOIN finished USING (class_code, period_number)
LEFT JOIN subject_classes USING (file_year, file_semester, class_code)
LEFT JOIN reliefs USING (class_code, period_number)
ANTI JOIN (SELECT * FROM today WHERE kind IN ('roll', 'cancellation')) USING (class_code, period_number)
WHERE file_year = 2022 AND file_semester = 2 AND day_number = 3 AND t.staff_id <> 0
    AND class_code IN (SELECT class_code FROM session_presence WHERE present > 0)
