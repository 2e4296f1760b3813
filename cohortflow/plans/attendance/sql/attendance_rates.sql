WITH event_days AS (
    SELECT student_id, event_date, bool_or(lower(rtrim(event_type, ' ')) = 'alldayabsence') AS all_day
    FROM absence_events
    WHERE superseded_by_seq IS NULL AND lower(rtrim(event_type, ' ')) IN ('alldayabsence', 'signin', 'signout')
    GROUP BY ALL
)
SELECT
    y.student_id, y.campus, count(day_date) AS school_days,
    count(*) FILTER (all_day) AS absent_days, count(*) FILTER (NOT all_day) AS interrupted_days,
    (school_days - absent_days) / nullif(school_days, 0) AS attendance_rate
FROM student_years y
LEFT JOIN campus_school_days d ON d.campus = y.campus AND day_date <= coalesce(leaving_date, DATE 'infinity')
LEFT JOIN event_days e ON e.student_id = y.student_id AND event_date = day_date
WHERE file_year = 2022
GROUP BY 1, 2
