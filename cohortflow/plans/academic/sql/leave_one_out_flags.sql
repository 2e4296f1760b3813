-- Refits the line once per student, which the Spark job avoids.
WITH line_targets AS (
    SELECT *, student_id AS model FROM tests_and_grades
), line_points AS (
    SELECT own.model, other.* EXCLUDE (model)
    FROM (SELECT DISTINCT model, year_level FROM line_targets) own
    JOIN line_targets other ON other.year_level = own.year_level AND other.model <> own.model
)
SELECT
    student_id, national_level, progress_level, year_level, composite_z, average_grade,
    n, alpha, beta, predicted, interval_low, interval_high, margin_flag
FROM grade_intervals
