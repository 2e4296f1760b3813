WITH line_points AS (
    SELECT {'student_id': student_id, 'category': category} AS model, date_rank AS x, average_result AS y
    FROM term_averages
    WHERE average_result IS NOT NULL
)
SELECT model.student_id AS student_id, model.category AS category, * EXCLUDE (model)
FROM fitted_lines
