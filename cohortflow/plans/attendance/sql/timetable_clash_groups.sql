WITH lessons AS (
    SELECT
        file_year, file_semester, day_number, period_number, class_code,
        CASE WHEN rtrim(room, ' ') <> '' THEN room END AS own_room, nullif(staff_id, 0) AS own_teacher
    FROM timetable
), claims AS (
    SELECT *, 'room' AS resource, own_room AS room, NULL AS staff_id FROM lessons WHERE own_room IS NOT NULL
    UNION ALL
    SELECT *, 'teacher', NULL, own_teacher FROM lessons WHERE own_teacher IS NOT NULL
)
SELECT DISTINCT
    file_year, file_semester, day_number, period_number, resource, room, staff_id, class_code,
    count(DISTINCT class_code) OVER rivals AS classes,
    min(class_code) OVER rivals AS first_class,
    bool_and(own_room IS NOT NULL AND own_teacher IS NOT NULL) OVER rivals
        AND count(DISTINCT (own_room, own_teacher)) OVER rivals = 1 AS composite
FROM claims
WINDOW rivals AS (PARTITION BY file_year, file_semester, day_number, period_number, room, staff_id)
QUALIFY classes > 1
