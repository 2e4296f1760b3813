WITH today AS (
    SELECT * FROM diary_entries WHERE entry_date = DATE '2022-09-07'
)
SELECT DISTINCT
    day_number, period_number, class_code, lesson, time_from, time_to, description, normal_year_level,
    staff_id, relief_teacher_id, id AS roll_staff_id, occup_email AS roll_staff_email
FROM class_rolls_missing m
LEFT JOIN community ON id = coalesce(relief_teacher_id, staff_id)
WHERE normal_year_level BETWEEN 6 AND 12
    AND NOT EXISTS (
        SELECT 1 FROM today d
        WHERE d.kind = 'reminder' AND d.class_code = m.class_code AND d.period_number = m.period_number
            AND d.staff_id IN (m.staff_id, m.relief_teacher_id)
    )
    AND (relief_teacher_id IS NOT NULL OR NOT EXISTS (
        SELECT 1 FROM today d
        WHERE d.kind = 'teacher_absence' AND d.staff_id = m.staff_id AND d.coded_period = m.period_number
    ))
