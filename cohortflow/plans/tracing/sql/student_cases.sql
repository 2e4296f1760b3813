-- The cases that name a student and a test date.
SELECT case_id, student_id, test_date FROM positive_cases WHERE student_id IS NOT NULL AND test_date IS NOT NULL
