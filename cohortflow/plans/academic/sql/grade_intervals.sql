-- Unrounded 95% intervals for the caller's `line_targets`, from the lines through its `line_points`.
WITH squares AS (
    SELECT
        lines.*,
        sum(pow(composite_z - mean_x, 2)) AS ssx, sum(pow(average_grade - alpha - beta * composite_z, 2)) AS ssr
    FROM fitted_lines AS lines
    JOIN line_points USING (model)
    GROUP BY ALL
)
SELECT
    *,
    alpha + beta * composite_z AS predicted,
    CASE WHEN n > 2 THEN sqrt(ssr / (n - 2)) END AS se_estimate,
    se_estimate * sqrt(1 + 1 / n + pow(composite_z - mean_x, 2) / nullif(ssx, 0)) AS se_prediction,
    predicted - 1.96 * se_prediction AS interval_low,
    predicted + 1.96 * se_prediction AS interval_high,
    CASE WHEN average_grade < interval_low THEN 'LOW' WHEN average_grade > interval_high THEN 'HIGH' END AS margin_flag
FROM line_targets
LEFT JOIN squares USING (model)
