WITH links AS (
    SELECT student_id, status, contact_type, linked_id
    FROM student_years
    JOIN student_contacts USING (student_id)
    WHERE file_year = 2022 AND year_level >= 7 AND upper(rtrim(contact_type, ' ')) <> 'SCT' AND normal_mail_flag
), candidates AS (
    SELECT student_id, status, contact_type, linked_id AS contact_id FROM links
    UNION
    SELECT student_id, status, contact_type, spouse_id FROM links JOIN community ON id = linked_id WHERE spouse_id <> 0
)
SELECT DISTINCT
    c.student_id, s.preferred AS student_preferred, s.surname AS student_surname, status AS student_status,
    c.contact_type, contact_id, p.title AS contact_title, p.preferred AS contact_preferred,
    p.surname AS contact_surname,
    relationship, if(upper(rtrim(p.default_email_code, ' ')) = 'O', p.occup_email, p.email) AS contact_email,
    if(upper(rtrim(status, ' ')) = 'LEF', 'deleted', 'active') AS observer_status
FROM candidates c
JOIN community p ON p.id = contact_id AND NOT p.deceased_flag
JOIN student_contacts r ON r.student_id = c.student_id AND r.linked_id = contact_id
LEFT JOIN community s ON s.id = c.student_id
WHERE upper(rtrim(portal_approval, ' ')) = 'Y'
