SELECT DISTINCT
    case_id, c.student_id, preferred, surname, year_level, house, regexp_extract(tutor, '^[^_]*') AS tutor_group
FROM contact_tracing c
JOIN traced_cases USING (case_id)
LEFT JOIN community ON id = c.student_id
LEFT JOIN student_years y ON y.student_id = c.student_id AND file_year = year(reported_at)
