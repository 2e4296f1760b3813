-- Every weekday up to the present whose campus was last switched into session.
WITH switches AS (
    SELECT campus, entry_date, arg_max(NOT contains(lower(calendar_type), '_d0'), entry_seq) AS in_session
    FROM school_diary
    WHERE kind = 'calendar' AND contains(lower(calendar_type), '_d')
    GROUP BY ALL
), days AS (
    SELECT campus, CAST(unnest(generate_series(min(entry_date), DATE '2022-09-07', INTERVAL 1 DAY)) AS DATE) AS day_date
    FROM switches
    GROUP BY campus
)
SELECT d.campus, day_date
FROM days d
ASOF JOIN switches s ON s.campus = d.campus AND day_date >= entry_date
WHERE in_session AND dayofweek(day_date) BETWEEN 1 AND 5
