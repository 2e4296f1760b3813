WITH living AS (
    SELECT * FROM community WHERE NOT deceased_flag
), phones AS (
    SELECT * FROM call_priorities_load WHERE priority = 1
)
SELECT DISTINCT
    i.file_year, cycle_code, session_date, description, time_start,
    staff_id, t.preferred AS staff_preferred, t.surname AS staff_surname, available_flag,
    i.student_id, k.given1 AS student_given1, k.surname AS student_surname,
    regexp_extract(tutor, '^[^_]*') AS tutor_group,
    i.contact_id, c.preferred AS contact_preferred, c.surname AS contact_surname,
    CASE WHEN i.contact_id IS NOT NULL THEN coalesce(cr.relationship, 'No relationship') END AS contact_relationship,
    s.id AS spouse_id, s.preferred AS spouse_preferred, s.surname AS spouse_surname,
    CASE WHEN s.id IS NOT NULL THEN coalesce(sr.relationship, 'No relationship') END AS spouse_relationship,
    coalesce(cp.phone_number, sp.phone_number) AS phone_number
FROM interview_slots i
LEFT JOIN community t ON t.id = i.staff_id
LEFT JOIN community k ON k.id = i.student_id
LEFT JOIN student_years y ON y.student_id = i.student_id AND y.file_year = i.file_year
LEFT JOIN living c ON c.id = i.contact_id
LEFT JOIN living s ON s.id = nullif(c.spouse_id, 0)
LEFT JOIN student_contacts cr ON cr.student_id = i.student_id AND cr.linked_id = i.contact_id
LEFT JOIN student_contacts sr ON sr.student_id = i.student_id AND sr.linked_id = s.id
LEFT JOIN phones cp ON cp.student_id = i.student_id AND cp.contact_id = c.id
LEFT JOIN phones sp ON sp.student_id = i.student_id AND sp.contact_id = s.id
