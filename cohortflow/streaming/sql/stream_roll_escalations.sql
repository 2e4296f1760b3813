WITH answers AS (
    SELECT entry_date AS lesson_date, class_code,
        if(kind = 'cancellation', coded_period, d.period_number) AS answered_period,
        recorded_at AS answered_at, kind AS answer
    FROM diary_entries d
    WHERE kind IN ('reminder', 'roll', 'cancellation')
    QUALIFY row_number() OVER (PARTITION BY entry_date, class_code, answered_period ORDER BY recorded_at, kind) = 1
)
SELECT
    r.lesson_date, r.class_code, period_number, deadline, deadline + INTERVAL 60 MINUTE AS escalate_at,
    answered_at, answer, if(answer IS NULL, 'unanswered', 'answered') AS status
FROM stream_missing_rolls r
LEFT JOIN answers a ON a.lesson_date = r.lesson_date AND a.class_code = r.class_code AND answered_period = period_number
WHERE escalate_at <= TIMESTAMP '2022-09-07 14:30:00' AND (answered_at <= escalate_at) IS NOT TRUE
