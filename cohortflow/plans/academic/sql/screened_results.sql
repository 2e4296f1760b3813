-- Each row of the results fact with its score and its reason. The lists are the codes of marks that don't count.
WITH coded AS (
    SELECT
        student_id, file_year, file_semester, class_code, year_level, term,
        lower(rtrim(result, ' ')) AS mark,
        lower(rtrim(result_type, ' ')) AS scale,
        lower(rtrim(heading, ' ')) AS heading,
        lower(rtrim(learning_area_code, ' ')) AS area,
        lower(assessment_code) AS assessment
    FROM assessment_results
)
SELECT
    coded.*,
    score,
    CASE scale WHEN '$attribute' THEN 'Attribute' WHEN '$mypcriteria' THEN 'MypCriteria' ELSE 'Grade' END AS category,
    CASE
        WHEN coalesce(mark, '') IN ('', 'na', 'abs', 'not relevant') THEN 'no_result'
        WHEN area IS NULL OR scale IS NULL OR heading IS NULL THEN 'incomplete'
        WHEN area = 'mt' OR assessment LIKE 'musictutor%' THEN 'music'
        WHEN scale IN ('servicelearning', 'instrument', 'mtutmain') OR scale LIKE 'wise%' OR scale LIKE 'reception%'
            OR heading = 'community service hours' THEN 'not_academic'
        WHEN scale = 'ohccdnye' AND mark IN ('m', 'u', 'a', 's') OR scale = '$sacegrade' AND mark = 'u' THEN 'ungraded'
        ELSE 'usable'
    END AS reason
FROM coded
LEFT JOIN scale_scores USING (scale, mark)
