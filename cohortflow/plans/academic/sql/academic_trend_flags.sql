SELECT
    student_id, category, date_rank, file_year, term, year_level, average_result, n, alpha, beta, rho,
    predicted, se_prediction, interval_low, interval_high, beta_low, beta_high, trend_flag, margin_flag
FROM academic_trend_details
