WITH periods AS (
    SELECT DISTINCT lesson_date, class_code, period_number, t.staff_id, deadline, first_roll_at
    FROM stream_missing_rolls
    JOIN held_periods t USING (lesson_date, class_code, period_number)
    JOIN subject_classes USING (file_year, file_semester, class_code)
    WHERE t.staff_id <> 0 AND normal_year_level BETWEEN 6 AND 12
), attended AS (
    SELECT DISTINCT lesson_date, class_code, deadline
    FROM periods
    JOIN held_periods USING (lesson_date, class_code)
    JOIN student_classes s USING (file_year, file_semester, class_code)
    LEFT JOIN live_movements m ON m.student_id = s.student_id AND event_date = lesson_date
    WHERE (stop_date IS NULL OR stop_date > deadline) AND CASE movement
        WHEN 'all day' THEN true WHEN 'out' THEN event_time <= time_to WHEN 'in' THEN event_time >= time_from
    END IS NOT TRUE
), reliefs AS (
    SELECT entry_date AS lesson_date, class_code, coded_period AS period_number,
        coalesce(min(s.id), min(e.id)) AS relief_teacher_id
    FROM diary_entries
    LEFT JOIN community s ON lower(rtrim(s.staff_code, ' ')) = lower(rtrim(teacher_code, ' '))
    LEFT JOIN community e ON lower(rtrim(e.emergency_code, ' ')) = lower(rtrim(teacher_code, ' '))
    WHERE kind = 'relief' AND rtrim(teacher_code, ' ') <> ''
    GROUP BY ALL
), chased AS (
    SELECT p.*, relief_teacher_id, coalesce(relief_teacher_id, p.staff_id) AS recipient_id,
        (
            SELECT min(recorded_at) FROM school_diary d
            WHERE kind = 'reminder' AND entry_date = p.lesson_date AND d.class_code = p.class_code
                AND d.period_number = p.period_number AND d.staff_id IN (p.staff_id, relief_teacher_id)
        ) AS reminded_at,
        EXISTS (
            FROM diary_entries d
            WHERE kind = 'teacher_absence' AND entry_date = p.lesson_date AND coded_period = p.period_number
                AND d.staff_id = p.staff_id
        ) AS is_absent
    FROM periods p
    JOIN attended USING (lesson_date, class_code, deadline)
    LEFT JOIN reliefs USING (lesson_date, class_code, period_number)
)
SELECT
    lesson_date, class_code, period_number, staff_id, deadline, relief_teacher_id, recipient_id,
    occup_email AS recipient_email,
    CASE
        WHEN reminded_at IS NOT NULL THEN 'reminded'
        WHEN relief_teacher_id IS NULL AND is_absent THEN 'excused'
        WHEN first_roll_at IS NOT NULL THEN 'marked'
        ELSE 'open'
    END AS status,
    reminded_at, first_roll_at
FROM chased LEFT JOIN community ON id = recipient_id
