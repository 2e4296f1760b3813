-- The diary with the organiser's period codes read as period numbers.
SELECT
    *,
    CASE
        WHEN upper(rtrim(period_code, ' ')) = 'TG' THEN 1
        WHEN regexp_full_match(period_code, '[0-9]{1,2} *') THEN CAST(period_code AS INTEGER) + 1
    END AS coded_period
FROM school_diary
