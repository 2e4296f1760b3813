SELECT DISTINCT p.case_id, own.session_date, own.campus, own.trip, other.student_id
FROM bus_rides own
JOIN bus_rides other USING (campus, trip, session_date)
JOIN positive_cases p ON p.student_id = own.student_id
SEMI JOIN classroom_contacts c ON c.case_id = p.case_id AND c.session_date = own.session_date
WHERE other.student_id <> own.student_id
