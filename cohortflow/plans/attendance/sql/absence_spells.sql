WITH absent AS (
    SELECT DISTINCT e.student_id, campus, event_date AS day_date, true AS away
    FROM absence_events e
    JOIN student_years y ON y.student_id = e.student_id AND file_year = year(event_date)
    WHERE superseded_by_seq IS NULL AND lower(rtrim(event_type, ' ')) = 'alldayabsence'
), days AS (
    SELECT
        *, max(day_date) OVER (PARTITION BY campus) AS latest_day,
        count(*) FILTER (away IS NULL) OVER (PARTITION BY student_id, campus ORDER BY day_date) AS days_present
    FROM (SELECT DISTINCT student_id, campus FROM absent)
    JOIN all_school_days USING (campus)
    LEFT JOIN absent USING (student_id, campus, day_date)
)
SELECT
    student_id, campus, min(day_date) AS first_day, max(day_date) AS last_day, count(*) AS school_days,
    bool_or(day_date = latest_day) AS ongoing
FROM days
WHERE away
GROUP BY student_id, campus, days_present
HAVING count(*) >= 3
