SELECT
    student_id, national_level, progress_level, year_level, composite_z, average_grade,
    n, mean_x, alpha, beta, rho, predicted, interval_low, interval_high, margin_flag
FROM academic_predictor_details
