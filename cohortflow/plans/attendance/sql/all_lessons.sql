-- The lessons of every date of the timetable's years.
WITH days AS (
    SELECT unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY))::DATE AS lesson_date
    FROM (SELECT DISTINCT file_year AS y FROM timetable)
), islands AS (
    SELECT *, period_number - dense_rank() OVER (PARTITION BY lesson_date, class_code ORDER BY period_number) AS island
    FROM days
    JOIN timetable ON file_year = year(lesson_date) AND file_semester = (month(lesson_date) + 5) // 6
        AND day_number = dayofweek(lesson_date)
)
SELECT *, year(lesson_date)::INTEGER AS file_year, ((month(lesson_date) + 5) // 6)::INTEGER AS file_semester
FROM island_lessons
