WITH switches AS (
    SELECT campus, entry_date, arg_max(NOT contains(lower(calendar_type), '_d0'), entry_seq) AS in_session
    FROM school_diary
    WHERE kind = 'calendar' AND contains(lower(calendar_type), '_d')
    GROUP BY ALL
), turns AS (
    SELECT * FROM switches
    QUALIFY in_session IS DISTINCT FROM lag(in_session) OVER (PARTITION BY campus ORDER BY entry_date)
), closures AS (
    SELECT campus, entry_date AS closed_from,
        lead(entry_date) OVER (PARTITION BY campus ORDER BY entry_date) AS reopens_on
    FROM turns
    QUALIFY NOT in_session AND (reopens_on - closed_from < 7) IS NOT TRUE
)
SELECT
    episode_seq, student_id, concern, campus, closed_from, reopens_on,
    (least(closed_on + 1, reopens_on, DATE '2022-09-08') - greatest(opened_on, closed_from))::INTEGER AS days_open
FROM wellbeing_episodes
JOIN student_years USING (student_id)
JOIN closures USING (campus)
WHERE file_year = year(opened_on) AND days_open > 0
