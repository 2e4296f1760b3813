WITH line_targets AS (
    SELECT *, year_level AS model FROM tests_and_grades
), line_points AS (
    SELECT * FROM line_targets
)
SELECT
    student_id, national_level, progress_level, year_level, composite_z, average_grade,
    n, mean_x, alpha, beta, rho, predicted, interval_low, interval_high, margin_flag,
    mean_y, sum_x, sum_y, sum_x2, sum_y2, sum_xy, average_grade - predicted AS residual, se_estimate, se_prediction,
    preferred, surname
FROM grade_intervals
JOIN community ON id = student_id
