WITH lines AS (
    SELECT
        *,
        string_split(line, chr(9)) AS cells,
        trim(array_to_string(cells[4:], ''), ' ') AS rest,
        (
            regexp_full_match(cells[1], '[0-9]{1,18}') AND regexp_full_match(cells[2], '[0-9]{1,18}')
            AND cells[3] <> '' AND regexp_full_match(rest, '[0-9]{1,9}')
        ) IS TRUE AS accepted,
        CASE WHEN accepted THEN list_append(cells[:3], rest) END AS kept
    FROM feed_lines
    WHERE feed = 'call'
)
SELECT
    file_id, accepted, CAST(kept[1] AS BIGINT) AS student_id, CAST(kept[2] AS BIGINT) AS contact_id,
    kept[3] AS phone_number, CAST(kept[4] AS INTEGER) AS priority, CASE WHEN NOT accepted THEN line END AS raw_line
FROM lines
