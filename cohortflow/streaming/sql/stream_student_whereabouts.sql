WITH states AS (
    SELECT
        *,
        CASE lower(rtrim(event_type, ' '))
            WHEN 'alldayabsence' THEN 'absent'
            WHEN 'signin' THEN 'in'
            WHEN 'signout' THEN 'out'
            WHEN 'excursionoutin' THEN nullif(regexp_extract(lower(in_out_status), '^(in|out) *$', 1), '')
        END AS whereabouts
    FROM absence_events
)
SELECT
    student_id, event_date, whereabouts, event_seq AS last_event_seq, event_time AS since_time,
    count(*) OVER (PARTITION BY student_id, event_date) AS events
FROM states
WHERE superseded_by_seq IS NULL AND whereabouts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY student_id, event_date ORDER BY event_time DESC NULLS LAST, event_seq DESC) = 1
