WITH entries AS (
    SELECT campus, entry_date AS day_date, entry_seq, calendar_type, description
    FROM school_diary
    WHERE kind = 'calendar' AND entry_date >= DATE '2021-09-07'
), days AS (
    SELECT campus, CAST(unnest(generate_series(DATE '2022-03-07', DATE '2023-03-07', INTERVAL 1 DAY)) AS DATE)
        AS day_date
    FROM (SELECT DISTINCT campus FROM school_diary)
), dated AS (
    SELECT * FROM days LEFT JOIN entries USING (campus, day_date)
)
SELECT
    campus, day_date, entry_seq, CAST(dayofweek(day_date) AS INTEGER) AS day_number, calendar_type, description,
    CASE WHEN dayofweek(day_date) IN (0, 6) THEN false ELSE (
        SELECT last(NOT contains(upper(e.calendar_type), '_D0') ORDER BY e.day_date, e.entry_seq)
        FROM entries e
        WHERE e.campus = d.campus AND contains(upper(e.calendar_type), '_D')
            AND (e.day_date < d.day_date OR e.day_date = d.day_date AND e.entry_seq <= d.entry_seq)
    ) END AS attendance
FROM dated d
