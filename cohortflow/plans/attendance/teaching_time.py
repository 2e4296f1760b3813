"""Teaching time per class, computed in a single SQL query over the table functions."""

from datetime import date

from pyspark.sql import DataFrame

from cohortflow.sources.school import School
from cohortflow.table_functions import register_calendar_functions

TEACHING_TIME_SQL = """
WITH semesters AS (
    SELECT DISTINCT file_year, file_semester, make_date(file_year, 6 * file_semester - 5, 1) AS first_day
    FROM timetable
    WHERE file_semester IN (1, 2) AND file_year BETWEEN 1 AND 9999
), days AS (
    SELECT file_year, file_semester, explode(sequence(first_day, add_months(first_day, 6) - 1)) AS day FROM semesters
), states AS (
    SELECT a.campus, a.day_date AS lesson_date, max_by(a.attendance, struct(a.entry_seq)) AS in_session
    FROM semesters s, LATERAL attendance_dates(s.first_day, add_months(s.first_day, 6) - 1) a
    GROUP BY ALL
), campuses AS (
    SELECT file_year, file_semester, class_code, min_by(campus, class_seq) AS campus FROM subject_classes GROUP BY ALL
), cancelled AS (
    SELECT lesson_date, class_code, collect_set(period_number) AS periods
    FROM period_entries WHERE kind = 'cancellation' GROUP BY ALL
), timetabled AS (
    SELECT d.file_year, d.file_semester, l.* FROM days d, LATERAL lessons(d.day) l
)
SELECT
    file_year, file_semester, class_code,
    CASE
        WHEN in_session IS NULL THEN 'unknown'
        WHEN NOT in_session THEN 'closed'
        WHEN array_size(array_except(sequence(period_start, period_end), periods)) = 0 THEN 'cancelled'
        WHEN lesson_date <= :as_of THEN 'held'
        ELSE 'planned'
    END AS status,
    count(*) AS lessons,
    sum(greatest(timestampdiff(MINUTE, starts_at, ends_at), 0)) AS minutes,
    min(lesson_date) AS first_date,
    max(lesson_date) AS last_date
FROM timetabled
LEFT JOIN campuses USING (file_year, file_semester, class_code)
LEFT JOIN states USING (campus, lesson_date)
LEFT JOIN cancelled USING (lesson_date, class_code)
GROUP BY ALL
"""


def semester_teaching_time(school: School, as_of: date) -> DataFrame:
    """Aggregate lessons and minutes by class, semester and status (held, planned, cancelled, closed or unknown)."""
    register_calendar_functions(school)
    school.register_tables("timetable", "subject_classes")
    return school.spark.sql(TEACHING_TIME_SQL, {"as_of": as_of})
