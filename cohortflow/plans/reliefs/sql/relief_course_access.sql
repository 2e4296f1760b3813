WITH needs AS (
    SELECT relief_date, relief_teacher_id, course_id, relief_teacher_email, count(DISTINCT period_number) AS periods
    FROM daily_reliefs
    WHERE course_id IS NOT NULL
    GROUP BY ALL
), neighbours AS (
    SELECT *, lag(relief_date) OVER days AS day_before, lead(relief_date) OVER days AS day_after
    FROM needs
    WINDOW days AS (PARTITION BY relief_teacher_id, course_id ORDER BY relief_date)
), changes AS (
    SELECT relief_date AS change_date, relief_teacher_id, course_id, 'grant' AS action, relief_teacher_email, periods
    FROM neighbours
    WHERE day_before IS DISTINCT FROM relief_date - 1
    UNION ALL
    SELECT relief_date + 1, relief_teacher_id, course_id, 'revoke', relief_teacher_email, 0
    FROM neighbours
    WHERE day_after IS DISTINCT FROM relief_date + 1
)
SELECT * FROM changes WHERE change_date <= DATE '2022-09-07'
