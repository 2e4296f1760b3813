WITH messages AS (
    SELECT
        case_id, lower(rtrim(g.email, ' ')) AS contact_email,
        list_sort(list_distinct(list(nullif(trim(guardian_name, ' '), '')))) AS parents,
        list_sort(list_distinct(list(nullif(trim(preferred, ' '), '')))) AS children
    FROM contact_tracing
    JOIN student_guardians g USING (student_id)
    LEFT JOIN community ON id = student_id
    WHERE NOT overseas
    GROUP BY 1, 2
)
SELECT
    case_id, contact_email,
    concat_ws(' and ', nullif(array_to_string(parents[:-2], ', '), ''), parents[-1]) AS parent_names,
    nullif(concat_ws(' and ', nullif(array_to_string(children[:-2], ', '), ''), children[-1]), '') AS student_names
FROM messages
WHERE contact_email <> '' AND len(parents) > 0
