WITH requests AS (
    SELECT
        *,
        [trim(item, ' ') FOR item IN string_split(contact_date_list, ',') IF trim(item, ' ') <> ''] AS items,
        [TRY_CAST(item AS DATE) FOR item IN items IF strftime(TRY_CAST(item AS DATE), '%Y-%m-%d') = item] AS listed,
        CASE
            WHEN contact_date IS NOT NULL AND contact_date_list IS NOT NULL THEN 'both_date_forms'
            WHEN contact_date IS NULL AND contact_date_list IS NULL THEN 'no_dates'
            WHEN len(items) = 0 OR len(listed) < len(items) THEN 'bad_date_list'
            WHEN coalesce(student_id, staff_id, year_level) IS NULL THEN 'no_subject'
            WHEN greatest(days_prior, 0) > contact_date - DATE '0001-01-01' THEN 'bad_look_back'
        END AS problem
    FROM positive_cases
)
SELECT
    case_id,
    unnest(coalesce(listed, [contact_date - CAST(back AS INTEGER) FOR back IN range(greatest(days_prior, 0) + 1)]))
        AS session_date,
    CASE WHEN student_id IS NOT NULL THEN 'student' WHEN staff_id IS NOT NULL THEN 'staff' ELSE 'year_level' END
        AS subject,
    problem
FROM requests
WHERE problem IS NULL
UNION
SELECT case_id, NULL, NULL, problem FROM requests WHERE problem IS NOT NULL
