WITH uploads AS (
    SELECT
        CAST(split_part(line, ',', 1) AS BIGINT) AS user_id, CAST(split_part(line, ',', 2) AS BIGINT) AS avatar_file_id,
        nullif(split_part(line, ',', 3), '') AS avatar_file_uuid
    FROM feed_lines
    WHERE feed = 'avatar' AND regexp_full_match(line, '[0-9]{1,18},[0-9]{1,18},[^,]*')
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC, file_id DESC, line_number DESC) = 1
), known AS (
    SELECT id AS user_id, avatar_file_id, avatar_file_uuid FROM community WHERE avatar_file_id IS NOT NULL
)
SELECT *, if(user_id IN (SELECT user_id FROM known), 'updated', 'inserted') AS action FROM uploads
UNION ALL
SELECT *, 'kept' FROM known WHERE user_id NOT IN (SELECT user_id FROM uploads)
