WITH islands AS (
    SELECT *, period_number - dense_rank() OVER (PARTITION BY lesson_date, class_code ORDER BY period_number) AS island
    FROM held_periods
)
SELECT * FROM island_lessons
