SELECT DISTINCT
    file_year, file_semester, class_code, area_seq,
    CASE WHEN code LIKE '$myp%' THEN faculty_heading END AS myp_heading,
    CASE WHEN code LIKE '$dp%' THEN faculty_heading END AS ib_heading,
    CASE
        WHEN code = '$myp' AND area_seq > 5 THEN criteria[area_seq - 5]
        WHEN code = '$mypcriteria' AND area_seq > 0 THEN criteria[area_seq]
    END AS criteria_text
FROM student_results
JOIN (SELECT *, lower(rtrim(assessment_code, ' ')) AS code FROM subject_classes)
    USING (file_year, file_semester, class_code)
WHERE code <> ''
