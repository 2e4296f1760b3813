-- The live absence events, each as 'all day', 'out', 'in' or something else.
SELECT
    student_id, event_date, event_seq, event_time,
    CASE lower(rtrim(event_type, ' '))
        WHEN 'alldayabsence' THEN 'all day'
        WHEN 'expectedout' THEN 'out' WHEN 'signout' THEN 'out'
        WHEN 'expectedin' THEN 'in' WHEN 'signin' THEN 'in'
        WHEN 'excursionoutin' THEN nullif(lower(rtrim(in_out_status, ' ')), 'all day')
    END AS movement
FROM absence_events
WHERE superseded_by_seq IS NULL
