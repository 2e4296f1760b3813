-- Each case's own, shared and hand-listed sessions, with those struck out by hand marked as removed.
WITH own AS (
    SELECT * FROM case_sessions
), collected AS (
    SELECT case_id, session_date, class_code, period_number, time_from, time_to, 1 AS precedence
    FROM own
    UNION ALL
    SELECT case_id, session_date, other.class_code, other.period_number, other.time_from, other.time_to, 2
    FROM (SELECT case_id, session_date, timetable_seq FROM own)
    JOIN timetable seed USING (timetable_seq)
    JOIN timetable other USING (file_year, file_semester, day_number, period_number, room)
    WHERE trim(room, ' ') <> '' AND other.class_code <> seed.class_code
    UNION ALL
    SELECT case_id, s.session_date, s.class_code, s.period_number, s.time_from, s.time_to, 3
    FROM (SELECT case_id, unnest(extra_sessions) AS s FROM positive_cases)
    WHERE s.session_date IS NOT NULL AND s.class_code IS NOT NULL AND s.period_number IS NOT NULL
        AND case_id IN (SELECT case_id FROM case_dates WHERE problem IS NULL)
), removals AS (
    SELECT case_id, r.session_date, r.period_number, true AS struck
    FROM (SELECT case_id, unnest(removed_periods) AS r FROM positive_cases)
)
SELECT
    case_id, session_date, class_code, period_number, ['own', 'shared_room', 'manual'][min(precedence)] AS origin,
    min(time_from) AS time_from, max(time_to) AS time_to, count(struck) > 0 AS removed
FROM collected
LEFT JOIN removals USING (case_id, session_date, period_number)
GROUP BY 1, 2, 3, 4
