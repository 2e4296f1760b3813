-- SQL cannot parse the XML: the caller supplies `relief_replacements_load`.
WITH files AS (
    SELECT file_id, feed, campus, received_at,
        CASE
            WHEN received_at <= TIMESTAMP '2022-08-03 14:40:00' THEN 1
            WHEN received_at <= TIMESTAMP '2022-08-24 14:40:00' THEN 2
            ELSE 3
        END AS loaded_in_run
    FROM feed_files
    WHERE feed IN ('bus', 'relief') AND received_at <= TIMESTAMP '2022-09-07 14:40:00'
), records AS (
    SELECT file_id, CAST(boarded_at AS DATE) AS record_date, line_number,
        [student_id::VARCHAR, name, trip, stop, boarded_at::VARCHAR, price::VARCHAR] AS fields
    FROM bus_lines WHERE accepted
    UNION ALL
    SELECT file_id, relief_date, NULL, [period_code, class_code, absent_teacher_code, relief_teacher_code]
    FROM relief_replacements_load
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY feed, campus, record_date, fields ORDER BY received_at, file_id) = 1 AS is_new
    FROM files LEFT JOIN records USING (file_id)
)
SELECT
    file_id, record_date, feed, campus, loaded_in_run, count(fields) AS records,
    count(DISTINCT fields) FILTER (is_new) AS new_records, min(line_number) AS first_line, max(line_number) AS last_line
FROM ranked
GROUP BY ALL
