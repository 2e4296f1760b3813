WITH lines AS (
    SELECT
        *,
        regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){6}') AS six_fields,
        [
            nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS cells
    FROM feed_lines
    WHERE feed = 'bus'
), judged AS (
    SELECT
        *,
        (
            six_fields AND regexp_full_match(cells[1], '[0-9]{1,18}') AND cells[3] IS NOT NULL
            AND strftime(TRY_CAST(cells[5] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = cells[5]
            AND regexp_full_match(coalesce(cells[6], '0'), '[0-9]{1,8}(\.[0-9]{1,2})?')
        ) IS TRUE AS accepted,
        CASE WHEN accepted THEN cells END AS kept
    FROM lines
)
SELECT
    file_id, line_number, campus, accepted,
    CAST(kept[1] AS BIGINT) AS student_id, kept[2] AS name, kept[3] AS trip, kept[4] AS stop,
    CAST(kept[5] AS TIMESTAMP) AS boarded_at, CAST(kept[6] AS DECIMAL(16, 2)) AS price,
    CASE WHEN NOT accepted THEN line END AS raw_line
FROM judged
