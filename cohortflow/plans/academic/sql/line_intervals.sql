-- 99% intervals at the caller's `line_targets(model, date_rank, ...)`. Roots are taken of whole numbers to be exact.
WITH deviations AS (
    SELECT
        *,
        CAST(alpha + beta * date_rank AS DECIMAL(16, 2)) AS predicted,
        CAST(100 * round(CAST(date_rank - mean_x AS DECIMAL(19, 2)) * (date_rank - mean_x), 2) AS HUGEINT) AS d,
        CAST(100 * ssx AS HUGEINT) AS s,
        CAST(1000 * se_estimate AS HUGEINT) AS e
    FROM line_targets
    LEFT JOIN line_errors USING (model)
), errors AS (
    SELECT
        *,
        CAST(round(CAST(floor(sqrt(e * e * (n * s + s + n * d) // nullif(n * s, 0))) AS BIGINT) * 0.001, 2)
            AS DECIMAL(16, 2)) AS se_prediction
    FROM deviations
)
SELECT
    *,
    CAST(round(predicted - 2.58 * se_prediction, 2) AS DECIMAL(16, 2)) AS interval_low,
    CAST(round(predicted + 2.58 * se_prediction, 2) AS DECIMAL(16, 2)) AS interval_high
FROM errors
