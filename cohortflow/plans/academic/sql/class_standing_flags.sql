WITH means AS (
    SELECT student_id, file_year, file_semester, class_code, category, avg(score) AS mean_score
    FROM screened_results
    WHERE reason = 'usable' AND score IS NOT NULL
    GROUP BY ALL
), classes AS (
    SELECT *, avg(mean_score) OVER (PARTITION BY file_year, file_semester, class_code, category) AS class_mean
    FROM means
), ratios AS (
    SELECT *, mean_score / class_mean AS ratio FROM classes WHERE class_mean <> 0
), cuts AS (
    SELECT category, quantile_cont(ratio, 0.05) AS low_cut, quantile_cont(ratio, 0.95) AS high_cut
    FROM ratios GROUP BY ALL
)
SELECT ratios.*, low_cut, high_cut, if(ratio <= low_cut + 1e-9, 'LOW', 'HIGH') AS flag
FROM ratios JOIN cuts USING (category)
WHERE ratio <= low_cut + 1e-9 OR ratio >= high_cut - 1e-9
