SELECT
    case_id,
    CASE WHEN problem IS NOT NULL THEN 'rejected' WHEN missing_dates IS NULL THEN 'traced' ELSE 'withheld' END
        AS status,
    problem, missing_dates, coalesce(students, 0) AS students, coalesce(emails, 0) AS emails
FROM (SELECT DISTINCT case_id, problem FROM case_dates)
LEFT JOIN (
    SELECT case_id, string_agg(CAST(session_date AS VARCHAR), ', ' ORDER BY session_date) AS missing_dates
    FROM bus_feed_gaps
    GROUP BY case_id
) USING (case_id)
LEFT JOIN (SELECT case_id, count(*) AS students FROM contact_roster_export GROUP BY case_id) USING (case_id)
LEFT JOIN (SELECT case_id, count(*) AS emails FROM contact_mail_merge GROUP BY case_id) USING (case_id)
