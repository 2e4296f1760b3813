WITH averages AS (
    SELECT * FROM latest_test_averages
), gaps AS (
    SELECT
        student_id, n.level AS national_level, p.level AS progress_level, coalesce(n.level, p.level) AS test_level,
        n.average AS national_score, p.average AS progress_score,
        n.average - avg(n.average) OVER (PARTITION BY n.level) AS national_gap,
        p.average - avg(p.average) OVER (PARTITION BY p.level) AS progress_gap
    FROM (SELECT * FROM averages WHERE test = 'national') n
    FULL JOIN (SELECT * FROM averages WHERE test = 'progress') p USING (student_id)
), standardised AS (
    SELECT
        * EXCLUDE (national_gap, progress_gap),
        CASE WHEN test_level IS NOT NULL
            THEN national_gap / nullif(sqrt(avg(national_gap * national_gap) OVER cohort), 0) END AS national_z,
        CASE WHEN test_level IS NOT NULL
            THEN progress_gap / nullif(sqrt(avg(progress_gap * progress_gap) OVER cohort), 0) END AS progress_z
    FROM gaps
    WINDOW cohort AS (PARTITION BY test_level)
)
SELECT *, coalesce((national_z + progress_z) / 2, national_z, progress_z, 0) AS composite_z
FROM standardised
