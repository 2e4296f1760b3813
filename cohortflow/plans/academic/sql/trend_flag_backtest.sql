WITH overall AS (
    SELECT student_id, date_rank, average_result FROM term_averages WHERE category = 'Overall'
), line_targets AS (
    SELECT *, {'student_id': student_id, 'date_rank': date_rank} AS model
    FROM overall
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY date_rank) > 6 AND average_result IS NOT NULL
), line_points AS (
    SELECT t.model, o.date_rank AS x, o.average_result AS y
    FROM line_targets t
    JOIN overall o ON o.student_id = t.student_id AND o.date_rank < t.date_rank
    WHERE o.average_result IS NOT NULL
)
SELECT
    student_id, date_rank, average_result, n, beta, predicted, interval_low, interval_high,
    CASE WHEN average_result < interval_low THEN 'LOW' WHEN average_result > interval_high THEN 'HIGH' END
        AS margin_flag
FROM line_intervals
