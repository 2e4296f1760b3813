-- The exact counts that approx_absent_students estimates.
SELECT
    CASE
        WHEN campus IS NULL AND week_start IS NULL THEN 'all'
        WHEN campus IS NULL THEN 'week'
        WHEN week_start IS NULL THEN 'campus'
        ELSE 'campus_week'
    END AS level,
    campus, week_start, count(*) AS events, count(DISTINCT student_id) AS students
FROM (
    SELECT *, year(event_date) AS file_year, CAST(date_trunc('week', event_date) AS DATE) AS week_start
    FROM absence_events
)
JOIN student_years USING (student_id, file_year)
WHERE superseded_by_seq IS NULL AND lower(rtrim(event_type, ' ')) = 'alldayabsence'
GROUP BY CUBE (campus, week_start)
