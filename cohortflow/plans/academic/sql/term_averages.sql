-- Ratios are taken in whole numbers, cut off at three decimals and then rounded, which is exact.
SELECT
    student_id, coalesce(category, 'Overall') AS category, file_year, term,
    4 * (file_year - 2016) + term AS date_rank, year_level, count(*) AS result_count,
    CAST(round((CAST(sum(score) * 1000 AS BIGINT) // nullif(count(score), 0)) * 0.001, 2) AS DECIMAL(16, 2))
        AS average_result
FROM screened_results
WHERE reason = 'usable' AND file_year >= 2016 AND term BETWEEN 1 AND 4
GROUP BY student_id, file_year, term, year_level, ROLLUP (category)
