SELECT case_id, source, session_date, class_code, period_number, student_id, dayname(session_date) AS day_name
FROM contact_candidates
WHERE NOT isolating
