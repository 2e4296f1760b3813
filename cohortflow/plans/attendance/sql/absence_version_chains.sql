WITH RECURSIVE walk AS (
    SELECT event_seq, event_seq AS at_seq, event_type, superseded_by_seq AS next_seq, [event_seq] AS seen
    FROM absence_events
    UNION ALL
    SELECT w.event_seq, e.event_seq, e.event_type, e.superseded_by_seq, list_append(w.seen, e.event_seq)
    FROM walk w
    JOIN absence_events e ON e.event_seq = w.next_seq
    WHERE NOT list_contains(w.seen, w.next_seq)
)
SELECT
    event_seq,
    CASE
        WHEN next_seq IS NULL AND len(seen) = 1 THEN 'live'
        WHEN next_seq IS NULL THEN 'superseded'
        WHEN list_contains(seen, next_seq) THEN 'loop'
        ELSE 'broken'
    END AS outcome,
    CASE WHEN next_seq IS NULL THEN at_seq END AS live_seq,
    CASE WHEN next_seq IS NULL THEN event_type END AS live_event_type,
    CASE WHEN next_seq IS NULL THEN CAST(len(seen) - 1 AS INTEGER) END AS hops
FROM walk
QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY len(seen) DESC) = 1
