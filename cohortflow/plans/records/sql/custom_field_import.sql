-- SQL cannot parse the XML: the caller supplies `accepted_applications(file_id, student_id, medicare_no)`.
WITH latest AS (
    SELECT student_id, medicare_no, file_id
    FROM accepted_applications
    JOIN feed_files USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY received_at DESC, file_id DESC) = 1
), known AS (
    SELECT id AS student_id, medicare_no FROM community WHERE medicare_no IS NOT NULL
)
SELECT *, if(student_id IN (SELECT student_id FROM known), 'updated', 'inserted') AS action FROM latest
UNION ALL
SELECT *, NULL, 'kept' FROM known WHERE student_id NOT IN (SELECT student_id FROM latest)
