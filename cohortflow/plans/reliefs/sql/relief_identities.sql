-- SQL cannot parse the XML: the caller supplies `relief_replacements_load` and `emergency_teachers_load`.
WITH codes AS (
    SELECT DISTINCT file_id, upper(unnest([absent_teacher_code, relief_teacher_code])) AS teacher_code
    FROM relief_replacements_load
)
SELECT
    c.file_id, teacher_code, min(s.id) AS staff_id, min(p.id) AS emergency_id,
    coalesce(staff_id, emergency_id) AS person_id,
    CASE WHEN staff_id IS NOT NULL THEN 'staff' WHEN emergency_id IS NOT NULL THEN 'emergency' ELSE 'none' END
        AS matched_by,
    len(list_distinct(list(s.id) || list(p.id))) AS candidates
FROM codes c
LEFT JOIN community s ON s.staff_active AND upper(rtrim(s.staff_code, ' ')) = teacher_code
LEFT JOIN emergency_teachers_load e ON e.file_id = c.file_id AND upper(e.code) = teacher_code AND e.school_email
LEFT JOIN community p ON lower(rtrim(p.occup_email, ' ')) = lower(e.email)
WHERE teacher_code <> ''
GROUP BY 1, 2
