SELECT
    user_id, CAST(thumbnail IS NOT NULL AS INTEGER) AS found,
    CASE WHEN found = 1 THEN user_id || '.png' END AS file_name,
    thumbnail AS content, CAST(octet_length(thumbnail) AS INTEGER) AS byte_count
FROM (
    SELECT student_id AS user_id FROM student_years WHERE file_year = 2022
    UNION
    SELECT id FROM community WHERE staff_active
)
LEFT JOIN community ON id = user_id
