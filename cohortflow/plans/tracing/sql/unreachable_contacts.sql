SELECT
    c.case_id, student_id, count(guardian_id) AS guardians,
    CASE
        WHEN guardians = 0 THEN 'no_guardian'
        WHEN bool_and(overseas) THEN 'overseas'
        WHEN bool_and(overseas OR coalesce(trim(email, ' '), '') = '') THEN 'no_email'
        ELSE 'no_name'
    END AS reason
FROM (SELECT DISTINCT case_id, student_id FROM contact_tracing) c
LEFT JOIN student_guardians USING (student_id)
LEFT JOIN contact_mail_merge m
    ON m.case_id = c.case_id AND contact_email = CASE WHEN NOT overseas THEN lower(rtrim(email, ' ')) END
GROUP BY 1, 2
HAVING count(contact_email) = 0
