SELECT
    r.*, p.given1, y.campus, y.leaving_date, c.file_type, t.title AS staff_title, t.preferred AS staff_preferred,
    myp_heading, ib_heading, criteria_text
FROM assessment_results r
JOIN student_years y USING (student_id, file_year)
JOIN (
    SELECT
        *,
        CASE WHEN assessment_code ILIKE '$MYP%' THEN faculty_heading END AS myp_heading,
        CASE WHEN assessment_code ILIKE '$DP%' THEN faculty_heading END AS ib_heading
    FROM subject_classes
) c USING (file_year, file_semester, class_code)
LEFT JOIN (SELECT * EXCLUDE (myp_heading, ib_heading) FROM assessment_criteria)
    USING (file_year, file_semester, class_code, area_seq)
JOIN community p ON p.id = r.student_id
LEFT JOIN community t ON t.id = nullif(r.staff_id, 0)
