-- Who was on which campus's trip on which date.
SELECT DISTINCT campus, trip, CAST(boarded_at AS DATE) AS session_date, student_id
FROM bus_boardings_load
WHERE accepted
