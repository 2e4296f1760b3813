-- Every term of the modelled series with all of its line's statistics.
WITH line_targets AS (
    SELECT *, {'student_id': student_id, 'category': category} AS model FROM term_series
), line_points AS (
    SELECT model, date_rank AS x, average_result AS y FROM line_targets WHERE role = 'train'
)
SELECT * FROM line_intervals
