SELECT
    coalesce(student_id, staff_id) AS person_id, test_date,
    last(test_comment ORDER BY reported_at, case_id) AS comment,
    first(case_id ORDER BY reported_at, case_id) AS first_case_id,
    last(case_id ORDER BY reported_at, case_id) AS last_case_id
FROM positive_cases
WHERE person_id IS NOT NULL AND test_date IS NOT NULL
GROUP BY 1, 2
