WITH sittings AS (
    SELECT student_id, 'national' AS test, e.year_level AS level, file_year AS test_year, e.scaled_score AS score
    FROM (SELECT student_id, file_year, unnest(national_tests) AS e FROM student_years)
    UNION ALL
    SELECT
        student_id, 'progress', TRY_CAST(regexp_extract(e.test_level, '(?:^| )([0-9]{1,2}) *$', 1) AS INTEGER),
        CAST(year(e.date_complete) AS INTEGER), e.percentile
    FROM (SELECT student_id, unnest(progress_tests) AS e FROM student_years)
)
SELECT
    student_id, test, level, test_year, count(*) AS entries,
    CAST(sum(score) * 100 AS BIGINT) / (100 * count(score)) AS average
FROM (SELECT * FROM sittings QUALIFY test_year = max(test_year) OVER (PARTITION BY student_id, test))
GROUP BY ALL
