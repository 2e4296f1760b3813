SELECT
    case_id,
    CASE WHEN removed THEN 'period_removed' WHEN origin = 'manual' THEN 'manual_session_added'
        ELSE 'shared_room_added' END
        AS action,
    session_date, class_code, period_number, CAST(NULL AS BIGINT) AS student_id
FROM collected_sessions
JOIN traced_cases USING (case_id)
WHERE removed OR origin <> 'own'
UNION
SELECT case_id, 'bus_passenger_added', session_date, NULL, NULL, student_id FROM contact_candidates WHERE source = 'bus'
UNION
SELECT case_id, 'manual_student_added', NULL, NULL, NULL, student_id FROM contact_candidates WHERE source = 'manual'
UNION
SELECT case_id, 'isolating_removed', NULL, NULL, NULL, student_id FROM contact_candidates WHERE isolating
