WITH events AS (
    SELECT
        student_id, event_date AS day_date, event_time,
        CASE lower(rtrim(event_type, ' '))
            WHEN 'alldayabsence' THEN 'all day'
            WHEN 'expectedout' THEN 'out' WHEN 'signout' THEN 'out'
            WHEN 'expectedin' THEN 'in' WHEN 'signin' THEN 'in'
            WHEN 'excursionoutin' THEN nullif(lower(rtrim(in_out_status, ' ')), 'all day')
        END AS movement
    FROM absence_events
    WHERE superseded_by_seq IS NULL
), dated AS (
    SELECT *, year(day_date) AS day_year, (month(day_date) + 5) // 6 AS day_semester, dayofweek(day_date) AS weekday
    FROM all_school_days
    WHERE day_date < DATE '2022-09-07'
), periods AS (
    SELECT
        student_id, file_year, file_semester, class_code, day_date, period_number,
        bool_and(
            CASE movement
                WHEN 'all day' THEN true WHEN 'out' THEN event_time <= time_to WHEN 'in' THEN event_time >= time_from
            END IS TRUE
        ) AS lost
    FROM student_classes
    JOIN student_years y USING (student_id, file_year)
    JOIN timetable USING (file_year, file_semester, class_code)
    JOIN dated d ON d.campus = y.campus AND day_year = file_year AND day_semester = file_semester AND weekday = day_number
    LEFT JOIN events USING (student_id, day_date)
    WHERE attendance_enabled
        AND (day_date > leaving_date OR day_date < start_date::DATE OR day_date >= stop_date::DATE) IS NOT TRUE
    GROUP BY ALL
)
SELECT
    student_id, file_year, file_semester, class_code, count(*) AS due, count(*) FILTER (lost) AS missed,
    missed / due AS missed_rate, max(day_date) FILTER (lost) AS last_missed
FROM periods
GROUP BY student_id, file_year, file_semester, class_code
