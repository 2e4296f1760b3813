SELECT
    c.case_id, source, count(DISTINCT student_id) AS contacts,
    count(DISTINCT student_id) FILTER (test_date - session_date BETWEEN 1 AND 10) AS positives,
    positives / contacts AS attack_rate
FROM contact_tracing c
LEFT JOIN positive_cases USING (student_id)
WHERE source <> 'manual'
GROUP BY 1, 2
