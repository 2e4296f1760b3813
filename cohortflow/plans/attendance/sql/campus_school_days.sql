-- The dates of the last six months that a campus ended in session.
SELECT campus, day_date
FROM attendance_dates
WHERE day_date <= DATE '2022-09-07'
QUALIFY row_number() OVER (PARTITION BY campus, day_date ORDER BY entry_seq DESC) = 1 AND attendance
