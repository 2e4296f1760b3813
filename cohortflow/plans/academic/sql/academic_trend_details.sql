WITH terms AS (
    SELECT * FROM series_intervals
), slopes AS (
    SELECT category, list(beta ORDER BY beta) AS sorted, unnest([0.05, 0.95]) AS share
    FROM terms
    WHERE beta IS NOT NULL
    GROUP BY category
), percentiles AS (
    SELECT
        category, share, share * (len(sorted) - 1) AS place,
        sorted[CAST(floor(place) AS BIGINT) + 1] AS below, sorted[CAST(ceil(place) AS BIGINT) + 1] AS above,
        CAST(round(below + (above - below) * (place - floor(place)), 2) AS DECIMAL(16, 2)) AS slope
    FROM slopes
), bounds AS (
    SELECT category, min(slope) AS beta_low, max(slope) AS beta_high FROM percentiles GROUP BY category
)
SELECT
    student_id, category, date_rank, file_year, term, year_level, average_result,
    n, alpha, beta, rho, predicted, se_prediction, interval_low, interval_high, beta_low, beta_high,
    CASE WHEN beta <= beta_low THEN 'LOW' WHEN beta >= beta_high THEN 'HIGH' END AS trend_flag,
    CASE
        WHEN role = 'target' AND average_result < interval_low THEN 'LOW'
        WHEN role = 'target' AND average_result > interval_high THEN 'HIGH'
    END AS margin_flag,
    mean_x, mean_y, sum_x, sum_y, sum_x2, sum_y2, sum_xy,
    CAST(date_rank - mean_x AS DECIMAL(16, 2)) AS deviation_x,
    CAST(average_result - mean_y AS DECIMAL(16, 2)) AS deviation_y,
    CAST(round(CAST(average_result - predicted AS DECIMAL(19, 2)) * (average_result - predicted), 2) AS DECIMAL(16, 2))
        AS squared_residual,
    se_estimate
FROM terms
LEFT JOIN bounds USING (category)
