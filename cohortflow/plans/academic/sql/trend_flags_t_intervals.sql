WITH targets AS (
    SELECT
        *,
        -- The 0.995 quantiles of Student's t distribution for 1 to 23 degrees of freedom.
        CAST([
            63.66, 9.92, 5.84, 4.60, 4.03, 3.71, 3.50, 3.36, 3.25, 3.17, 3.11, 3.05,
            3.01, 2.98, 2.95, 2.92, 2.90, 2.88, 2.86, 2.85, 2.83, 2.82, 2.81
        ][n - 2] AS DECIMAL(16, 2)) AS critical,
        CAST(round(predicted - CAST(critical AS DECIMAL(19, 2)) * se_prediction, 2) AS DECIMAL(16, 2)) AS low,
        CAST(round(predicted + CAST(critical AS DECIMAL(19, 2)) * se_prediction, 2) AS DECIMAL(16, 2)) AS high
    FROM academic_trend_flags
    WHERE date_rank = 26 AND se_prediction IS NOT NULL
)
SELECT
    student_id, category, n, average_result, predicted, critical, low AS interval_low, high AS interval_high,
    CASE WHEN average_result < low THEN 'LOW' WHEN average_result > high THEN 'HIGH' END AS margin_flag,
    targets.margin_flag AS fixed_flag
FROM targets
