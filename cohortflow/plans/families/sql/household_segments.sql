SELECT
    h.*, current_ids, enrolled_ids, registered_ids,
    CASE
        WHEN p.parent AND p.alumnus OR s.parent AND s.alumnus THEN 'CPOS'
        WHEN p.parent OR s.parent THEN 'CP'
        WHEN p.future_parent AND p.alumnus OR s.future_parent AND s.alumnus THEN 'FPOS'
        WHEN enrolled_ids IS NOT NULL THEN 'FPENR'
        WHEN registered_ids IS NOT NULL THEN 'FPREG'
        WHEN p.alumnus OR s.alumnus THEN 'OS'
    END AS group_code
FROM household_directory h
JOIN household_children USING (primary_id)
JOIN household_members p ON p.id = primary_id
LEFT JOIN household_members s ON s.id = spouse_id
WHERE group_code IS NOT NULL
