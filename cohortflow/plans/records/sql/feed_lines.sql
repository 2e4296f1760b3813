-- The non-empty lines after the header of every delivered file.
SELECT file_id, feed, campus, received_at, line, line_number
FROM (
    SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
    FROM (SELECT * EXCLUDE (content), regexp_split_to_array(content, '\r?\n') AS lines FROM feed_files)
)
WHERE line_number > 1 AND line <> ''
