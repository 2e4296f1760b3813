WITH RECURSIVE links AS (
    SELECT src, dst FROM transmission_links
    UNION
    SELECT dst, src FROM transmission_links
    UNION
    SELECT a.case_id, b.case_id FROM student_cases a JOIN student_cases b USING (student_id, test_date)
), reached AS (
    SELECT case_id, case_id AS root FROM student_cases
    UNION
    SELECT dst, root FROM reached JOIN links ON src = case_id
)
SELECT
    case_id, cluster_id, count(*) OVER outbreak AS cases, count(DISTINCT student_id) OVER outbreak AS students,
    min(test_date) OVER outbreak AS first_test, max(test_date) OVER outbreak AS last_test
FROM (SELECT case_id, min(root) AS cluster_id FROM reached GROUP BY case_id)
JOIN student_cases USING (case_id)
WINDOW outbreak AS (PARTITION BY cluster_id)
