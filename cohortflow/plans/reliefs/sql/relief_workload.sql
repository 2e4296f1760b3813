SELECT
    relief_teacher_id, CAST(date_trunc('month', relief_date) AS DATE) AS month_start,
    count(DISTINCT relief_date) AS days, count(DISTINCT (relief_date, period_number)) AS periods,
    count(DISTINCT class_code) AS classes, count(DISTINCT absent_teacher_id) AS teachers_covered,
    count(DISTINCT (relief_date, period_number)) FILTER (covering > 1) AS double_booked
FROM (
    SELECT *, count(DISTINCT absent_teacher_id) OVER (PARTITION BY relief_teacher_id, relief_date, period_number)
        AS covering
    FROM daily_reliefs
)
GROUP BY 1, 2
