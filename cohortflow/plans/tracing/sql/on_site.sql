-- The caller's `attendances` for which the student has no deciding event that day, or one that admits them.
SELECT DISTINCT a.*
FROM attendances a
LEFT JOIN (
    SELECT student_id, event_date, event_time // 60 AS event_minute, lower(rtrim(event_type, ' ')) AS event
    FROM absence_events
    WHERE superseded_by_seq IS NULL AND event IN ('alldayabsence', 'signin', 'signout')
) e ON e.student_id = a.student_id AND e.event_date = a.session_date
WHERE CASE event
    WHEN 'signin' THEN year_level <= 6 OR event_minute <= time_to // 60
    WHEN 'signout' THEN year_level <= 6 OR event_minute >= time_from // 60
    ELSE event IS NULL
END
