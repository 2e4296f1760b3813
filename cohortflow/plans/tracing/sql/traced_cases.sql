-- The cases that are neither rejected nor withheld.
SELECT case_id, reported_at, student_id AS infected_id
FROM positive_cases
WHERE case_id IN (SELECT case_id FROM case_dates WHERE problem IS NULL)
    AND case_id NOT IN (SELECT case_id FROM bus_feed_gaps)
