SELECT
    relief_date, class_code, relief_teacher_id, relief_teacher_name, relief_teacher_email,
    CASE WHEN min(received_at) < TIMESTAMP '2022-08-01' THEN 1 ELSE 2 END AS added_in_run
FROM reliefs_by_file
JOIN feed_files USING (file_id)
GROUP BY ALL
