-- The timetable on every date since rolls were first kept.
SELECT lesson_date, timetable.*
FROM (SELECT CAST(unnest(generate_series(DATE '2022-06-20', DATE '2022-09-07', INTERVAL 1 DAY)) AS DATE) AS lesson_date)
JOIN timetable ON file_year = year(lesson_date) AND file_semester = (month(lesson_date) + 5) // 6
    AND day_number = dayofweek(lesson_date)
