WITH doubles AS (
    SELECT lesson_date, class_code, max(period_end) AS last_double_end
    FROM class_periods_combined
    WHERE period_end > period_start
    GROUP BY ALL
), islands AS (
    SELECT *, if(period_number <= last_double_end, last_double_end, period_number) AS island
    FROM held_periods
    LEFT JOIN doubles USING (lesson_date, class_code)
)
SELECT * FROM island_lessons
