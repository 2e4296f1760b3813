WITH links AS (
    SELECT linked_id, student_id, upper(rtrim(future_status, ' ')) AS stage
    FROM student_contacts
    LEFT JOIN community ON id = student_id
    WHERE upper(rtrim(contact_type, ' ')) <> 'SCT' AND (stage IS NULL OR stage IN ('ENR', 'REG'))
)
SELECT
    primary_id,
    string_agg(CAST(student_id AS VARCHAR), ',' ORDER BY student_id) FILTER (stage IS NULL) AS current_ids,
    string_agg(CAST(student_id AS VARCHAR), ',' ORDER BY student_id) FILTER (stage = 'ENR') AS enrolled_ids,
    string_agg(CAST(student_id AS VARCHAR), ',' ORDER BY student_id) FILTER (stage = 'REG') AS registered_ids,
    count(DISTINCT student_id) AS children
FROM (SELECT primary_id, unnest([primary_id, spouse_id]) AS linked_id FROM household_directory)
LEFT JOIN links USING (linked_id)
GROUP BY primary_id
