-- One line per `model` of the caller's `line_points(model, x, y)`. All values are whole hundredths.
WITH sums AS (
    SELECT
        model, count(*) AS n, sum(x) AS sx, sum(y) AS sy,
        sum((x * x + 50) // 100) AS sxx, sum((y * y + 50) // 100) AS syy,
        (sum(x * y) + 50 * sign(sum(x * y))) // 100 AS sxy
    FROM (SELECT model, CAST(x * 100 AS HUGEINT) AS x, CAST(y * 100 AS HUGEINT) AS y FROM line_points)
    GROUP BY model
), spreads AS (
    SELECT
        *,
        100 * (n * sxx - (sx * sx + 50) // 100) AS dx,
        100 * (n * syy - (sy * sy + 50) // 100) AS dy,
        100 * n * sxy - sx * sy AS c
    FROM sums
)
SELECT
    model, n,
    CAST(round(CAST(10 * sx // n AS BIGINT) * 0.001, 2) AS DECIMAL(16, 2)) AS mean_x,
    CAST(round(CAST(10 * sy // n AS BIGINT) * 0.001, 2) AS DECIMAL(16, 2)) AS mean_y,
    CAST(CAST(sx AS BIGINT) * 0.01 AS DECIMAL(16, 2)) AS sum_x,
    CAST(CAST(sy AS BIGINT) * 0.01 AS DECIMAL(16, 2)) AS sum_y,
    CAST(CAST(sxx AS BIGINT) * 0.01 AS DECIMAL(16, 2)) AS sum_x2,
    CAST(CAST(syy AS BIGINT) * 0.01 AS DECIMAL(16, 2)) AS sum_y2,
    CAST(CAST(sxy AS BIGINT) * 0.01 AS DECIMAL(16, 2)) AS sum_xy,
    CAST(round(CAST(1000 * (sy * sxx - sx * sxy) // nullif(dx, 0) AS BIGINT) * 0.001, 2) AS DECIMAL(16, 2)) AS alpha,
    CAST(round(CAST(1000 * c // nullif(dx, 0) AS BIGINT) * 0.001, 2) AS DECIMAL(16, 2)) AS beta,
    CASE WHEN dx * dy > 0 THEN
        CAST(round(sign(c) * CAST(floor(sqrt(1000000 * c * c // (dx * dy))) AS BIGINT) * 0.001, 2) AS DECIMAL(16, 2))
    END AS rho
FROM spreads
