WITH pairings(domain, area) AS (
    VALUES ('Numeracy', 'ma'), ('Reading', 'en')
), tests AS (
    SELECT student_id, p.domain, CAST(sum(e.scaled_score) * 100 AS BIGINT) / (100 * count(*)) AS x
    FROM (SELECT student_id, file_year, unnest(national_tests) AS e FROM student_years)
    JOIN pairings p ON lower(p.domain) = lower(rtrim(e.domain, ' '))
    WHERE e.scaled_score IS NOT NULL
    GROUP BY student_id, p.domain, file_year
    QUALIFY file_year = max(file_year) OVER (PARTITION BY student_id, p.domain)
), grades AS (
    SELECT student_id, domain, year_level, CAST(sum(score) * 100 AS BIGINT) / (100 * count(*)) AS y
    FROM screened_results
    JOIN pairings USING (area)
    WHERE reason = 'usable' AND category = 'Grade' AND score IS NOT NULL AND heading <> 'exam grade'
        AND file_year = 2022 AND file_semester = 1 AND year_level IS NOT NULL
    GROUP BY ALL
)
SELECT
    domain, year_level, count(*) AS n,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS alpha,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS beta,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS rho
FROM tests
JOIN grades USING (student_id, domain)
GROUP BY domain, year_level
