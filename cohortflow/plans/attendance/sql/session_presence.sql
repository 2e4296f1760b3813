WITH events AS (
    SELECT
        student_id, event_seq, event_time,
        CASE lower(rtrim(event_type, ' '))
            WHEN 'alldayabsence' THEN 'all day'
            WHEN 'expectedout' THEN 'out' WHEN 'signout' THEN 'out'
            WHEN 'expectedin' THEN 'in' WHEN 'signin' THEN 'in'
            WHEN 'excursionoutin' THEN nullif(lower(rtrim(in_out_status, ' ')), 'all day')
        END AS movement
    FROM absence_events
    WHERE superseded_by_seq IS NULL AND event_date = DATE '2022-09-07'
), enrolments AS (
    SELECT * FROM student_classes WHERE stop_date IS NULL OR stop_date > TIMESTAMP '2022-09-07 14:40:00'
)
SELECT
    timetable_seq, class_code, period_number, count(DISTINCT student_id) AS enrolled,
    count(DISTINCT student_id) FILTER (
        CASE movement
            WHEN 'all day' THEN true WHEN 'out' THEN event_time <= time_to WHEN 'in' THEN event_time >= time_from
        END IS NOT TRUE
    ) AS present
FROM timetable
LEFT JOIN enrolments USING (file_year, file_semester, class_code)
LEFT JOIN events USING (student_id)
WHERE file_year = 2022 AND file_semester = 2 AND day_number = 3
GROUP BY ALL
