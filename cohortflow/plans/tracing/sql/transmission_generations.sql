WITH RECURSIVE paths AS (
    SELECT case_id, 0 AS generation, case_id AS index_case_id
    FROM student_cases
    WHERE case_id NOT IN (SELECT dst FROM transmission_links)
    UNION
    SELECT dst, generation + 1, index_case_id FROM paths JOIN transmission_links ON src = case_id
)
SELECT
    case_id, student_id, generation, index_case_id,
    (SELECT count(*) FROM transmission_links WHERE dst = paths.case_id) AS sources
FROM paths
JOIN student_cases USING (case_id)
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY generation, index_case_id) = 1
