-- SQL cannot parse the XML: the caller supplies `accepted_applications(file_id, student_id, medicare_no)`.
WITH updates AS (
    SELECT 'avatar' AS kind, id AS person_id, avatar_file_id, avatar_file_uuid
    FROM community WHERE avatar_file_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'medical' AS kind, id AS person_id, medicare_no FROM community WHERE medicare_no IS NOT NULL
    UNION ALL BY NAME
    SELECT
        'avatar' AS kind, split_part(line, ',', 1)::BIGINT AS person_id,
        split_part(line, ',', 2)::BIGINT AS avatar_file_id, nullif(split_part(line, ',', 3), '') AS avatar_file_uuid,
        file_id, received_at, line_number
    FROM feed_lines
    WHERE feed = 'avatar' AND regexp_full_match(line, '[0-9]{1,18},[0-9]{1,18},[^,]*')
    UNION ALL BY NAME
    SELECT 'medical' AS kind, student_id AS person_id, medicare_no, file_id, received_at
    FROM accepted_applications JOIN feed_files USING (file_id)
), changes AS (
    SELECT *, [avatar_file_id::VARCHAR, avatar_file_uuid, medicare_no] AS content
    FROM updates
    QUALIFY content IS DISTINCT FROM lag(content)
        OVER (PARTITION BY kind, person_id ORDER BY received_at NULLS FIRST, file_id, line_number)
)
SELECT
    kind, person_id, (row_number() OVER record)::INTEGER AS version, avatar_file_id, avatar_file_uuid, medicare_no,
    file_id, received_at AS valid_from, lead(received_at) OVER record AS valid_to
FROM changes
WINDOW record AS (PARTITION BY kind, person_id ORDER BY received_at NULLS FIRST, file_id, line_number)
