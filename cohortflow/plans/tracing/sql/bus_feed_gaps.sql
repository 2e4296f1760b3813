SELECT case_id, session_date, campus, count(DISTINCT c.student_id) AS contacts
FROM classroom_contacts c
JOIN positive_cases USING (case_id)
ANTI JOIN bus_rides USING (campus, session_date)
GROUP BY ALL
