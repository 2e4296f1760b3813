SELECT
    entry_seq, y AS file_year, CASE WHEN m <= 6 THEN 1 ELSE 2 END AS file_semester, (m + 2) // 3 AS term,
    CAST(dayofweek(entry_date) AS INTEGER) AS day_number, dayname(entry_date) AS day_name,
    CASE WHEN m <= 4 THEN y - 1 ELSE y END AS completed_year,
    CASE WHEN m >= 10 THEN 3 WHEN m >= 7 THEN 2 WHEN m >= 5 THEN 1 ELSE 4 END AS completed_term,
    CASE WHEN m <= 6 THEN y - 1 ELSE y END AS previous_year, CASE WHEN m <= 6 THEN 2 ELSE 1 END AS previous_semester,
    coalesce(period_number, coded_period) AS period,
    CASE WHEN period = 1 THEN 'TG' ELSE CAST(period - 1 AS VARCHAR) END AS external_period
FROM (SELECT *, CAST(year(entry_date) AS INTEGER) AS y, CAST(month(entry_date) AS INTEGER) AS m FROM diary_entries)
