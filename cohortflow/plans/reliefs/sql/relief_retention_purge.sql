SELECT
    campus, kind, count(*) FILTER (expired) AS purged, count(*) FILTER (NOT expired) AS kept,
    min(entry_date) FILTER (NOT expired) AS oldest_kept
FROM (SELECT *, kind = 'relief' AND entry_date <= DATE '2021-09-07' AS expired FROM school_diary)
GROUP BY ALL
