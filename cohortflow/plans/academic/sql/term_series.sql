WITH history AS (
    SELECT *
    FROM term_averages
    WHERE date_rank <= 26 AND student_id IN (
        SELECT student_id FROM student_years
        WHERE file_year = 2022 AND year_level >= 7 AND lower(rtrim(status, ' ')) <> 'lef'
    )
), spine AS (
    SELECT student_id, category, CAST(unnest(range(1, 27)) AS INTEGER) AS date_rank
    FROM history
    GROUP BY student_id, category
    HAVING count(*) >= 7 AND count(average_result) FILTER (date_rank = 26) = 1
)
SELECT
    student_id, category, date_rank, 2016 + (date_rank - 1) // 4 AS file_year, (date_rank - 1) % 4 + 1 AS term,
    year_level, average_result,
    CASE WHEN date_rank = 26 THEN 'target' WHEN average_result IS NULL THEN 'gap' ELSE 'train' END AS role
FROM spine
LEFT JOIN history USING (student_id, category, date_rank)
