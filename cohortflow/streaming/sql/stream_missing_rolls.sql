WITH due AS (
    SELECT DISTINCT lesson_date, class_code, period_number, ends_at + INTERVAL 15 MINUTE AS deadline
    FROM held_periods t
    JOIN class_periods_combined USING (lesson_date, class_code)
    JOIN subject_classes c USING (file_year, file_semester, class_code)
    SEMI JOIN school_diary d ON d.kind = 'roll' AND d.campus = c.campus AND d.entry_date = lesson_date
    WHERE t.staff_id <> 0 AND period_number BETWEEN period_start AND period_end
), rolls AS (
    SELECT entry_date AS lesson_date, class_code, period_number, min(recorded_at) AS first_roll_at
    FROM school_diary
    WHERE kind = 'roll'
    GROUP BY ALL
), cancellations AS (
    SELECT entry_date AS lesson_date, class_code, coded_period AS period_number
    FROM diary_entries WHERE kind = 'cancellation'
)
SELECT due.*, if(first_roll_at IS NULL, 'missing', 'late') AS status, first_roll_at
FROM due
LEFT JOIN rolls USING (lesson_date, class_code, period_number)
ANTI JOIN cancellations USING (lesson_date, class_code, period_number)
WHERE deadline <= TIMESTAMP '2022-09-07 14:40:00' AND (first_roll_at IS NULL OR first_roll_at > deadline)
