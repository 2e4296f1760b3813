SELECT student_id, category, file_year, term, result_count, average_result FROM term_averages
