-- The exact counts that approx_contact_reach estimates.
WITH visits AS (
    SELECT DISTINCT student_id, file_year, file_semester, day_number, period_number, room
    FROM student_classes
    JOIN timetable USING (file_year, file_semester, class_code)
    WHERE trim(room, ' ') <> ''
)
SELECT
    own.student_id, file_year, file_semester,
    count(*) FILTER (other.student_id = own.student_id) AS places, count(DISTINCT other.student_id) - 1 AS reach
FROM visits own
JOIN visits other USING (file_year, file_semester, day_number, period_number, room)
GROUP BY ALL
