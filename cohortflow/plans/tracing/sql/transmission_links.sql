-- From a student case to each later one that it met shortly before that one's test.
SELECT DISTINCT a.case_id AS src, b.case_id AS dst
FROM (
    SELECT case_id, student_id, session_date FROM classroom_contacts
    UNION
    SELECT case_id, student_id, session_date FROM bus_contacts
) met
JOIN student_cases a ON a.case_id = met.case_id
JOIN student_cases b ON b.student_id = met.student_id
WHERE a.test_date < b.test_date AND b.test_date - session_date BETWEEN 1 AND 10
