SELECT
    entry_date, class_code, min(period_number) AS period_start, max(period_number) AS period_end, count(*) AS entries,
    min(recorded_at) AS first_recorded, max(recorded_at) AS last_recorded
FROM (
    SELECT *, period_number - dense_rank() OVER (PARTITION BY entry_date, class_code ORDER BY period_number) AS island
    FROM school_diary
    WHERE kind = 'roll' AND class_code IS NOT NULL AND period_number IS NOT NULL
)
GROUP BY entry_date, class_code, island
