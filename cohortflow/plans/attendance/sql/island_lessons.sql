-- One lesson per `island` of the caller's `islands`, which are held periods.
WITH spans AS (
    SELECT *, min(period_number) OVER run AS period_start, max(period_number) OVER run AS period_end
    FROM islands
    WINDOW run AS (PARTITION BY lesson_date, class_code, island)
)
SELECT
    lesson_date, class_code, period_start, period_end,
    min(lesson) FILTER (attendance_enabled AND period_number = period_start) AS lesson_start,
    max(lesson) FILTER (attendance_enabled AND period_number = period_end) AS lesson_end,
    min(lesson_date + to_minutes(time_from // 60)) FILTER (attendance_enabled AND period_number = period_start)
        AS starts_at,
    max(lesson_date + to_minutes(time_to // 60)) FILTER (attendance_enabled AND period_number = period_end) AS ends_at
FROM spans
GROUP BY ALL
