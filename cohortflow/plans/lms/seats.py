"""LMS seat counts, computed in SQL from the enrolment table function."""

from pyspark.sql import DataFrame

from cohortflow.sources.school import School
from cohortflow.table_functions import register_enrollment_function
from cohortflow.workspace import materialize_as_table

ENROLMENTS_PER_TASK = 100_000

SEMESTER_MONTHS_SQL = """
SELECT file_year, file_semester, make_date(file_year, month_number, 1) AS month_start
FROM (SELECT DISTINCT file_year, file_semester FROM subject_classes WHERE file_semester IN (1, 2))
LATERAL VIEW explode(sequence(6 * file_semester - 5, 6 * file_semester)) AS month_number
WHERE file_year BETWEEN 1 AND 9999
"""

MONTHLY_SEATS_SQL = """
WITH users AS (
    -- The feed is already partitioned by user. A FILTER on the distinct count would shuffle all of it again.
    SELECT
        m.month_start, e.role, e.user_id,
        count(DISTINCT if(e.enrollment_status = 'Active', e.course_id, NULL)) AS courses
    FROM semester_months m,
        LATERAL lms_enrollments(m.file_year, m.file_semester, CAST(m.month_start AS TIMESTAMP_NTZ)) e
    GROUP BY ALL
)
SELECT
    month_start, role,
    count_if(courses > 0) AS seats, count_if(courses = 0) AS idle_accounts,
    sum(courses) AS course_places, max(courses) AS most_courses
FROM users
GROUP BY ALL
"""


def monthly_seats(school: School) -> DataFrame:
    """Aggregate the enrolment feed by role as of the first day of each month, for buying and renewing licences.

    A user active in any course counts as one seat. A user whose enrolments have all ended counts as an idle account.
    """
    # Set the task count explicitly: AQE would size tasks before each enrolment is expanded to one row per month.
    num_tasks = max(
        school.student_classes.count() // ENROLMENTS_PER_TASK,
        school.spark.sparkContext.defaultParallelism,
    )
    register_enrollment_function(school, tasks=num_tasks)
    school.register_tables("subject_classes")
    # Lateral joins don't support hints. Materializing the months tells the optimizer that the table is small,
    # which avoids shuffling the feed by month.
    materialize_as_table(school.spark.sql(SEMESTER_MONTHS_SQL)).createOrReplaceTempView(
        "semester_months"
    )
    return school.spark.sql(MONTHLY_SEATS_SQL)
