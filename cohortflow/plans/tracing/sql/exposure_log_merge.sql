SELECT
    coalesce(session_date, CAST(reported_at AS DATE)) AS contact_date, infected_id, student_id,
    CASE WHEN min(reported_at) < TIMESTAMP '2022-08-01' THEN 1 ELSE 2 END AS added_in_run
FROM contact_tracing
JOIN traced_cases USING (case_id)
GROUP BY 1, 2, 3
