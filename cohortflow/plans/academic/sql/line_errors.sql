-- The lines through the caller's `line_points`, with the spread of x and the standard error at two decimals.
WITH squares AS (
    SELECT
        lines.*,
        sum(round(CAST(y - alpha - beta * x AS DECIMAL(19, 2)) * (y - alpha - beta * x), 2)) AS ssr,
        sum(round(CAST(x - mean_x AS DECIMAL(19, 2)) * (x - mean_x), 2)) AS ssx
    FROM fitted_lines AS lines
    JOIN line_points USING (model)
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN n > 2 THEN
        CAST(round(CAST(floor(sqrt(CAST(ssr * 1000000 AS HUGEINT) // (n - 2))) AS BIGINT) * 0.001, 2) AS DECIMAL(16, 2))
    END AS se_estimate
FROM squares
