SELECT
    student_id, file_year, file_semester, class_code, area_seq, result_type, result,
    CASE lower(rtrim(result_type, ' '))
        WHEN '$attribute' THEN 'Attribute' WHEN '$mypcriteria' THEN 'MypCriteria' ELSE 'Grade'
    END AS category,
    score
FROM student_results
LEFT JOIN scale_scores ON scale = lower(rtrim(result_type, ' ')) AND mark = lower(rtrim(result, ' '))
