-- The contacts of traced cases from all sources, marked if they are already isolating.
WITH found AS (
    SELECT case_id, 'class' AS source, session_date, class_code, period_number, student_id FROM classroom_contacts
    UNION
    SELECT case_id, 'bus', session_date, NULL, NULL, student_id FROM bus_contacts
    UNION
    SELECT case_id, 'manual', NULL, NULL, NULL, unnest(extra_student_ids) FROM positive_cases
)
SELECT
    *,
    EXISTS (
        SELECT 1
        FROM positive_cases p
        WHERE p.student_id = found.student_id AND p.reported_at < t.reported_at
            AND p.test_date >= CAST(t.reported_at AS DATE) - 10
    ) AS isolating
FROM found
JOIN traced_cases t USING (case_id)
WHERE student_id IS NOT NULL AND student_id IS DISTINCT FROM infected_id
