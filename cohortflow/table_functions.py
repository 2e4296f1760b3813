"""Table-valued functions for SQL users. Arguments may be literals or, through LATERAL, columns of another table.

    SELECT * FROM attendance_dates(DATE '2022-07-01', DATE '2022-12-31')
    SELECT * FROM roll_notifications(TIMESTAMP_NTZ '2022-09-07 14:40:00', delay_minutes => 30)
    SELECT * FROM lms_enrollments(2022, 2, TIMESTAMP_NTZ '2022-11-15 00:00:00')
    SELECT c.case_id, l.* FROM positive_cases c, LATERAL lessons(c.contact_date) l
    SELECT c.case_id, p.* FROM positive_cases c, LATERAL split_text(c.contact_date_list, ',') p

The functions are written in SQL, so Spark inlines them and evaluates all calls in a statement with one set of joins.
Each selects its arguments into a small relation and joins it to subqueries that don't depend on them, so the timetable
and calendar are processed once regardless of the number of calls.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.dates import LAST_MONTH_OF_SEMESTER_1, seconds_to_minutes
from cohortflow.functions.numeric import FIXED_DECIMAL_TYPE, HALF_TOLERANCE
from cohortflow.functions.text import normalize_code
from cohortflow.operators.identity import build_identity_lookup
from cohortflow.operators.text import MAX_DELIMITER_LENGTH
from cohortflow.plans.attendance import diary
from cohortflow.plans.attendance.absences import daily_movements
from cohortflow.plans.attendance.deadlines import class_period_bounds
from cohortflow.plans.attendance.rolls import (
    DEFAULT_DELAY_MINUTES,
    MIDDLE_AND_SENIOR_LEVELS,
)
from cohortflow.plans.attendance.school_days import (
    WARM_UP_MONTHS,
    calendar_entries,
    calendar_spans,
)
from cohortflow.plans.attendance.timetable import is_staffed, weekly_lessons
from cohortflow.plans.lms.enrollments import (
    EXAM_SEASON_MONTHS,
    EXAM_STOP_MONTHS,
    EXAM_YEAR_LEVELS,
    course_members,
)
from cohortflow.plans.lms.rules import CURRENT_RULES, RULES_2020, RuleSet
from cohortflow.sources.schemas import CLASS_KEY, TIMETABLE_DAY_KEY
from cohortflow.sources.school import School

_HELD_ON_DATE_CONDITION = f"""weekly.file_year = year(call.lesson_date)
        AND weekly.file_semester = if(month(call.lesson_date) <= {LAST_MONTH_OF_SEMESTER_1}, 1, 2)
        AND weekly.day_number = dayofweek(call.lesson_date) - 1"""

ATTENDANCE_DATES = f"""
attendance_dates(start_date DATE, end_date DATE)
RETURNS TABLE
COMMENT 'Every campus and date in the range, with each of its calendar entries, if any, and whether students attend'
RETURN
    SELECT
        weeks.campus, days.day_date, entries.entry_seq, weeks.day_number, entries.calendar_type, entries.description,
        weeks.day_number BETWEEN 1 AND 5
            AND coalesce(entries.switched_to, if(spans.switch_date >= days.warm_up, spans.in_session, NULL))
            AS attendance
    FROM (
        SELECT dated.day_date, call.warm_up
        FROM (SELECT start_date AS first, end_date AS last, add_months(start_date, -{WARM_UP_MONTHS}) AS warm_up) call
        LATERAL VIEW explode(if(call.first <= call.last, sequence(call.first, call.last), NULL)) dated AS day_date
    ) days
    JOIN campus_weeks weeks ON weeks.day_number = dayofweek(days.day_date) - 1
    LEFT JOIN calendar_entries entries ON entries.campus = weeks.campus AND entries.day_date = days.day_date
    LEFT JOIN calendar_spans spans
        ON spans.campus = weeks.campus AND days.day_date > spans.switch_date AND days.day_date <= spans.next_switch
"""

LESSONS = f"""
lessons(on_date DATE)
RETURNS TABLE
COMMENT 'The lessons of a date: each run of consecutive periods of a class, with its start and end'
RETURN
    -- The distinct dates of all calls are bounded by the calendar.
    SELECT /*+ BROADCAST(call) */
        call.lesson_date, class_code, period_start, period_end, lesson_start, lesson_end,
        timestampadd(MINUTE, floor(time_from / 60), CAST(call.lesson_date AS TIMESTAMP_NTZ)) AS starts_at,
        timestampadd(MINUTE, floor(time_to / 60), CAST(call.lesson_date AS TIMESTAMP_NTZ)) AS ends_at
    FROM (SELECT on_date AS lesson_date) call
    JOIN weekly_lessons weekly ON {_HELD_ON_DATE_CONDITION}
"""

MISSING_ROLLS = f"""
missing_rolls(as_of TIMESTAMP_NTZ, delay_minutes INT DEFAULT {DEFAULT_DELAY_MINUTES})
RETURNS TABLE
COMMENT 'The staffed periods of that day without a roll, once their lesson has been over for the delay'
RETURN
    SELECT DISTINCT
        timetable_seq, day_number, period_number, lesson, class_code, time_from, time_to,
        description, normal_year_level, staff_id, relief_teacher_id
    FROM (SELECT as_of AS moment, CAST(as_of AS DATE) AS lesson_date, delay_minutes AS delay) call
    JOIN weekly_rolls weekly ON {_HELD_ON_DATE_CONDITION}
    ANTI JOIN (SELECT * FROM period_entries WHERE kind IN ('{diary.ROLL}', '{diary.CANCELLATION}'))
        USING (lesson_date, class_code, period_number)
    JOIN enrolment_stops USING (file_year, file_semester, class_code)
    LEFT JOIN daily_movements USING (student_id, lesson_date)
    LEFT JOIN relief_teachers USING (lesson_date, class_code, period_number)
    WHERE timestampadd(MINUTE, end_minute + delay, CAST(lesson_date AS TIMESTAMP_NTZ)) <= moment
        AND (stop_date <= moment) IS NOT TRUE
        AND (
            away IS NOT TRUE
            OR leaves_at IS NOT NULL AND (leaves_at <= first_end) IS NOT TRUE
            OR arrives_at IS NOT NULL AND (arrives_at >= last_start) IS NOT TRUE
        )
"""

ROLL_NOTIFICATIONS = f"""
roll_notifications(as_of TIMESTAMP_NTZ, delay_minutes INT DEFAULT {DEFAULT_DELAY_MINUTES})
RETURNS TABLE
COMMENT 'The missing rolls to send a reminder for, with the recipient: the relief teacher, else the usual one'
RETURN
    SELECT DISTINCT
        day_number, period_number, class_code, lesson, time_from, time_to, description, normal_year_level,
        staff_id, relief_teacher_id, roll_staff_id, roll_staff_email
    FROM (SELECT as_of AS moment, CAST(as_of AS DATE) AS lesson_date, delay_minutes AS delay) call
    JOIN LATERAL missing_rolls(call.moment, call.delay) rolls
    ANTI JOIN period_entries sent ON sent.kind = '{diary.REMINDER}' AND sent.lesson_date = call.lesson_date
        AND sent.class_code = rolls.class_code AND sent.period_number = rolls.period_number
        AND sent.staff_id IN (rolls.staff_id, rolls.relief_teacher_id)
    ANTI JOIN period_entries absent ON absent.kind = '{diary.TEACHER_ABSENCE}' AND absent.lesson_date = call.lesson_date
        AND absent.staff_id = rolls.staff_id AND absent.period_number = rolls.period_number
        AND rolls.relief_teacher_id IS NULL
    LEFT JOIN roll_recipients ON roll_staff_id = coalesce(rolls.relief_teacher_id, rolls.staff_id)
    WHERE rolls.normal_year_level BETWEEN {MIDDLE_AND_SENIOR_LEVELS[0]} AND {MIDDLE_AND_SENIOR_LEVELS[1]}
"""


def _enrollment_status_sql(stop_column: str) -> str:
    return f"""CASE
            WHEN normal_year_level IN {EXAM_YEAR_LEVELS} AND month(stop_date) IN {EXAM_STOP_MONTHS}
                AND month(moment) IN {EXAM_SEASON_MONTHS} THEN 'Active'
            WHEN {stop_column} <= moment OR user_status = 'deleted' THEN 'Deleted'
            ELSE 'Active'
        END"""


ENROLLMENTS = f"""
{{name}}(of_year INT, of_semester INT, as_of TIMESTAMP_NTZ)
RETURNS TABLE
COMMENT 'The enrolment feed of a semester for the learning platform, with the statuses that hold at that time'
RETURN
    SELECT
        file_year, file_semester, user_id, email, given1, preferred, surname, user_status, role,
        class_code, description, normal_year_level, stop_date, learning_area_code,
        course_id, course_section, course_term, enrollment_status
    FROM (
        -- Each call returns a whole semester, so calls are few, and a shuffle would put a semester into one task.
        SELECT /*+ BROADCAST(call) */ *,
            {_enrollment_status_sql("first_stop")} AS first_status,
            {_enrollment_status_sql("last_stop")} AS last_status
        FROM (SELECT of_year AS file_year, of_semester AS file_semester, as_of AS moment) call
        JOIN {{name}}_members USING (file_year, file_semester)
    )
    LATERAL VIEW explode(array(first_status, nullif(last_status, first_status))) AS enrollment_status
    WHERE enrollment_status IS NOT NULL
"""


def _fixed_point_ratio_sql(numerator: str, denominator: str) -> str:
    return f"try_cast(div(try_multiply({numerator}, 1000), nullif({denominator}, 0)) * 0.001 AS {FIXED_DECIMAL_TYPE})"


LINEAR_MODEL = f"""
linear_model(
    n BIGINT, sum_x DECIMAL(16,2), sum_y DECIMAL(16,2), sum_x2 DECIMAL(16,2), sum_y2 DECIMAL(16,2), sum_xy DECIMAL(16,2)
)
RETURNS TABLE
COMMENT 'The least-squares line of a group of any size, from its sums. Round each square to two decimals before adding'
RETURN
    SELECT
        {_fixed_point_ratio_sql("x", "points")} AS mean_x,
        {_fixed_point_ratio_sql("y", "points")} AS mean_y,
        {_fixed_point_ratio_sql("height", "xx")} AS alpha,
        {_fixed_point_ratio_sql("xy", "xx")} AS beta,
        CASE WHEN double(xx) * double(yy) > 0 THEN try_cast(try_cast(
            double(xy) / sqrt(double(xx) * double(yy)) * {1000 * (1 + HALF_TOLERANCE)}D AS BIGINT
        ) * 0.001 AS {FIXED_DECIMAL_TYPE}) END AS rho
    FROM (
        SELECT
            n AS points, sum_x AS x, sum_y AS y,
            n * sum_x2 - round(sum_x * sum_x, 2) AS xx,
            n * sum_y2 - round(sum_y * sum_y, 2) AS yy,
            n * sum_xy - sum_x * sum_y AS xy,
            sum_y * sum_x2 - sum_x * sum_xy AS height
    )
"""

SPLIT_TEXT = rf"""
split_text(whole STRING, delimiter STRING)
RETURNS TABLE
COMMENT 'The pieces of a text between literal delimiters, empty ones too, numbered from 1'
RETURN
    SELECT pieces.place + 1 AS seq, pieces.value
    FROM (SELECT whole AS text, delimiter AS separator) call
    LATERAL VIEW posexplode(split(call.text, if(
        call.separator = '' OR length(call.separator) > {MAX_DELIMITER_LENGTH},
        raise_error('the delimiter must have 1 to {MAX_DELIMITER_LENGTH} characters'),
        regexp_replace(call.separator, r'\p{{Punct}}', r'\\$0')
    ))) pieces AS place, value
"""


def register_table_functions(school: School) -> None:
    """Register all table functions and their backing views in the school's Spark session."""
    register_calendar_functions(school)
    views = {
        "weekly_rolls": _weekly_rolls(school),
        "enrolment_stops": school.student_classes.select(
            *CLASS_KEY, "student_id", "stop_date"
        ),
        "daily_movements": daily_movements(school.absence_events).withColumnRenamed(
            "event_date", "lesson_date"
        ),
        "relief_teachers": _relief_teachers(school),
        "roll_recipients": school.community.select("id", "occup_email").toDF(
            "roll_staff_id", "roll_staff_email"
        ),
    }
    _register_functions(school, views, MISSING_ROLLS, ROLL_NOTIFICATIONS, LINEAR_MODEL)
    register_enrollment_function(school)
    register_enrollment_function(school, "lms_enrollments_2020", RULES_2020)


def register_enrollment_function(
    school: School,
    name: str = "lms_enrollments",
    rules: RuleSet = CURRENT_RULES,
    tasks: int | None = None,
) -> None:
    """Register the enrolment feed for `rules` as the table function `name`. `tasks` optionally sets its parallelism."""
    _register_functions(
        school,
        {f"{name}_members": _distinct_members(school, rules, tasks)},
        ENROLLMENTS.format(name=name),
    )


def register_calendar_functions(school: School) -> None:
    """Register only the functions that need no tables other than the diary and the timetable."""
    campuses = school.school_diary.select("campus").distinct()
    kinds = diary.ROLL, diary.CANCELLATION, diary.REMINDER, diary.TEACHER_ABSENCE
    views = {
        "campus_weeks": campuses.selectExpr(
            "campus", "explode(sequence(0, 6)) AS day_number"
        ),
        "calendar_entries": calendar_entries(school.school_diary),
        "calendar_spans": calendar_spans(school.school_diary),
        "weekly_lessons": weekly_lessons(school.timetable),
        "period_entries": diary.period_entries(school.school_diary, *kinds),
    }
    _register_functions(school, views, ATTENDANCE_DATES, LESSONS, SPLIT_TEXT)


def _register_functions(
    school: School, views: dict[str, DataFrame], *definitions: str
) -> None:
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for definition in definitions:
        school.spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def _distinct_members(school: School, rules: RuleSet, tasks: int | None) -> DataFrame:
    """Deduplicate members once for all calls. A day's earliest and latest stop times cover all of its statuses."""
    members = course_members(school, rules, tasks)
    return members.groupBy(
        *members.drop("stops_at").columns,
        F.col("stops_at").cast("date").alias("stop_date"),
    ).agg(F.min("stops_at").alias("first_stop"), F.max("stops_at").alias("last_stop"))


def _weekly_rolls(school: School) -> DataFrame:
    class_day_key = [*TIMETABLE_DAY_KEY, "class_code"]
    lesson_ends = weekly_lessons(school.timetable).select(
        *class_day_key,
        F.explode("staffed_periods").alias("period_number"),
        seconds_to_minutes("time_to").alias("end_minute"),
    )
    return (
        school.timetable.where(is_staffed())
        .join(lesson_ends, [*class_day_key, "period_number"])
        .join(class_period_bounds(school.timetable), class_day_key)
        .join(
            school.subject_classes.select(
                *CLASS_KEY, "description", "normal_year_level"
            ),
            CLASS_KEY,
            "left",
        )
    )


def _relief_teachers(school: School) -> DataFrame:
    """Resolve relief teacher IDs with plain joins, because defining a view must not trigger a skew detection job."""
    return (
        diary.period_entries(school.school_diary, diary.RELIEF)
        .select(*diary.DATED_PERIOD_KEY, normalize_code("teacher_code").alias("code"))
        .join(
            build_identity_lookup(school.community, "staff", code="staff_code"),
            "code",
            "left",
        )
        .join(
            build_identity_lookup(school.community, "emergency", code="emergency_code"),
            "code",
            "left",
        )
        .groupBy(*diary.DATED_PERIOD_KEY)
        .agg(
            F.coalesce(F.min("staff_id"), F.min("emergency_id")).alias(
                "relief_teacher_id"
            )
        )
    )
