WITH switches AS (
    SELECT campus, entry_date, arg_max(NOT contains(lower(calendar_type), '_d0'), entry_seq) AS in_session
    FROM school_diary
    WHERE kind = 'calendar' AND contains(lower(calendar_type), '_d')
    GROUP BY ALL
), placed AS (
    SELECT *
    FROM all_lessons
    LEFT JOIN (
        SELECT file_year, file_semester, class_code, arg_min(campus, class_seq) AS campus
        FROM subject_classes GROUP BY ALL
    ) USING (file_year, file_semester, class_code)
), judged AS (
    SELECT l.*,
        CASE
            WHEN (l.campus IN (SELECT campus FROM school_diary)) IS NOT TRUE THEN 'unknown'
            WHEN dayofweek(lesson_date) IN (0, 6) THEN 'closed'
            WHEN (s.entry_date >= make_date(file_year, 6 * file_semester - 5, 1) - INTERVAL 6 MONTH) IS NOT TRUE
                THEN 'unknown'
            WHEN NOT in_session THEN 'closed'
            WHEN period_end - period_start + 1 = (
                SELECT count(DISTINCT coded_period) FROM diary_entries d
                WHERE kind = 'cancellation' AND d.entry_date = lesson_date AND d.class_code = l.class_code
                    AND coded_period BETWEEN period_start AND period_end
            ) THEN 'cancelled'
            WHEN lesson_date <= DATE '2022-09-07' THEN 'held'
            ELSE 'planned'
        END AS status
    FROM placed l ASOF LEFT JOIN switches s ON s.campus = l.campus AND lesson_date >= s.entry_date
)
SELECT
    file_year, file_semester, class_code, status, count(*) AS lessons,
    sum(greatest(date_diff('minute', starts_at, ends_at), 0))::BIGINT AS minutes,
    min(lesson_date) AS first_date, max(lesson_date) AS last_date
FROM judged
GROUP BY ALL
