WITH links AS (
    SELECT student_id, p.id, p.spouse_id
    FROM student_contacts
    JOIN community p ON p.id = linked_id
    WHERE upper(rtrim(contact_type, ' ')) <> 'SCT' AND normal_mail_flag AND (lives_with_flag OR parent_flag)
), guardians AS (
    SELECT student_id, id FROM links
    UNION
    SELECT student_id, s.id FROM links JOIN community s ON s.id = nullif(links.spouse_id, 0) WHERE NOT s.deceased_flag
), countries AS (
    SELECT id, address.country_code AS code FROM community WHERE address.valid_flag
)
SELECT
    student_id, g.id AS guardian_id, preferred AS guardian_name,
    CASE WHEN upper(rtrim(default_email_code, ' ')) = 'O' OR rtrim(email, ' ') = '' THEN occup_email ELSE email END
        AS email,
    coalesce(filed.code, own.code, spouse.code) AS country_code,
    coalesce(upper(rtrim(country_code, ' ')), '') NOT IN ('', 'AUST') AS overseas
FROM guardians
JOIN community g USING (id)
LEFT JOIN countries filed ON filed.id = nullif(g.address_id, 0)
LEFT JOIN countries own ON own.id = g.id
LEFT JOIN countries spouse ON spouse.id = nullif(g.spouse_id, 0)
