-- Every assessed enrolment with each of its marks, or once without any.
SELECT
    e.student_id, p.preferred, p.surname, e.file_year, e.file_semester, y.year_level,
    CASE
        WHEN y.year_level >= 10 THEN 'Senior'
        WHEN y.year_level >= 6 THEN 'Middle'
        WHEN y.year_level >= 1 THEN 'Junior'
        WHEN y.year_level = 0 THEN 'Reception'
    END AS school_level,
    y.status, y.house, y.tutor,
    e.class_code, c.description, c.assessment_code, c.learning_area_code, c.normal_year_level, c.summary,
    c.staff_id, t.surname AS staff_surname, e.start_date, e.stop_date,
    CASE
        WHEN lower(r.result_group) LIKE '$t_w%' THEN TRY_CAST(regexp_extract(r.result_group[3], '[0-9]') AS INTEGER)
        ELSE CAST(quarter(e.start_date) AS INTEGER)
    END AS term,
    r.area_seq, r.heading, r.result_group, r.result_type, r.result,
    CASE
        WHEN lower(rtrim(c.learning_area_code, ' ')) = 'tg' AND y.year_level BETWEEN 7 AND 12
            THEN list_aggregate(y.activities, 'string_agg', ', ') || '.'
        ELSE e.report_comment
    END AS assessment_comment
FROM student_classes e
JOIN subject_classes c USING (file_year, file_semester, class_code)
JOIN student_years y USING (student_id, file_year)
LEFT JOIN student_results r USING (student_id, file_year, file_semester, class_code)
JOIN community p ON p.id = e.student_id
LEFT JOIN community t ON t.id = nullif(c.staff_id, 0)
WHERE rtrim(c.assessment_code, ' ') <> ''
