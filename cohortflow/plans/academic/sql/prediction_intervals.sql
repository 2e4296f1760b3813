SELECT
    student_id, category, date_rank, file_year, term, year_level, average_result, role,
    n, mean_x, alpha, beta, rho, predicted, se_estimate, se_prediction, interval_low, interval_high
FROM series_intervals
