WITH absences AS (
    SELECT student_id, count(DISTINCT event_date) AS days
    FROM absence_events
    WHERE superseded_by_seq IS NULL AND lower(rtrim(event_type, ' ')) = 'alldayabsence'
        AND event_date BETWEEN DATE '2022-01-01' AND DATE '2022-09-07'
    GROUP BY student_id
), overall AS (
    SELECT * FROM academic_trend_flags WHERE category = 'Overall'
)
SELECT *
FROM (
    SELECT
        student_id, campus, year_level,
        student_id IN (SELECT student_id FROM overall WHERE margin_flag = 'LOW') AS sudden_drop,
        student_id IN (SELECT student_id FROM overall WHERE trend_flag = 'LOW') AS falling_trend,
        student_id IN (SELECT student_id FROM academic_predictor_flags WHERE margin_flag = 'LOW') AS below_tests,
        coalesce(days, 0) >= 10 AS often_absent,
        coalesce(days, 0) AS absent_days
    FROM student_years
    LEFT JOIN absences USING (student_id)
    WHERE file_year = 2022 AND lower(rtrim(status, ' ')) <> 'lef'
), LATERAL (
    SELECT sudden_drop::INTEGER + falling_trend::INTEGER + below_tests::INTEGER + often_absent::INTEGER AS signals
)
WHERE signals > 0
