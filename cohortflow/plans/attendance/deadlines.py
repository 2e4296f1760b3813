"""Roll deadlines, overdue rolls and reminder statuses.

Results are derived from each day's `diary_facts`, so they are unaffected by out-of-order or duplicate entries,
and a streaming job only needs to recompute the affected days.
"""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.dates import (
    add_minutes,
    timetable_day,
    timestamp_ntz_literal,
    seconds_to_minutes,
)
from cohortflow.functions.logic import first_match, is_true, present
from cohortflow.plans.attendance import diary
from cohortflow.plans.attendance.absences import daily_movements, is_present_for_period
from cohortflow.plans.attendance.diary import DATED_PERIOD_KEY, is_kind, period_entries
from cohortflow.plans.attendance.rolls import MIDDLE_AND_SENIOR_LEVELS, relief_teachers
from cohortflow.plans.attendance.timetable import is_staffed, weekly_lessons
from cohortflow.sources.schemas import CLASS_KEY, TIMETABLE_DAY_KEY, TIMETABLE_SLOT_KEY
from cohortflow.sources.school import School
from cohortflow.workspace import materialize_as_table

REMINDER_KEY = [*DATED_PERIOD_KEY, "staff_id"]

_FACT_KEY = ["kind", "campus", *REMINDER_KEY, "teacher_code"]
_CLASS_DAY_KEY = [*TIMETABLE_DAY_KEY, "class_code"]


def diary_facts(entries: DataFrame, *kinds: str) -> DataFrame:
    """Select the period-level fact key and `recorded_at` from diary entries of the given kinds."""
    return period_entries(entries, *kinds).select(*_FACT_KEY, "recorded_at")


def first_recordings(facts: DataFrame) -> DataFrame:
    """Deduplicate facts, keeping the earliest `recorded_at`."""
    return facts.groupBy(*_FACT_KEY).agg(F.min("recorded_at").alias("recorded_at"))


def weekly_deadlines(school: School, first_date: date, delay_minutes: int) -> DataFrame:
    """Return the week's staffed periods with their campus and roll deadline as a minute of the day."""
    lessons = weekly_lessons(
        school.timetable.where(F.col("file_year") >= first_date.year)
    ).where(present("time_to"))
    return lessons.join(
        school.subject_classes.select(*CLASS_KEY, "campus"), CLASS_KEY
    ).select(
        "campus",
        *_CLASS_DAY_KEY,
        F.explode("staffed_periods").alias("period_number"),
        (seconds_to_minutes("time_to") + delay_minutes).alias("due_minute"),
    )


def deadline(due_minute: Column | int) -> Column:
    """Return the timestamp `due_minute` minutes after midnight on `lesson_date`."""
    return add_minutes(F.col("lesson_date").cast("timestamp_ntz"), due_minute)


def overdue_periods(deadlines: DataFrame, facts: DataFrame, now: datetime) -> DataFrame:
    """Return uncancelled periods with no roll by their `deadline`, on days when their campus has at least one roll."""
    days_with_rolls = (
        facts.where(is_kind(diary.ROLL)).select("campus", "lesson_date").distinct()
    )
    period_statuses = (
        facts.where(is_kind(diary.ROLL, diary.CANCELLATION))
        .groupBy(*DATED_PERIOD_KEY)
        .agg(
            F.min(F.when(is_kind(diary.ROLL), F.col("recorded_at"))).alias(
                "first_roll_at"
            ),
            F.bool_or(is_kind(diary.CANCELLATION)).alias("cancelled"),
        )
    )
    return (
        deadlines.join(
            days_with_rolls.withColumns(timetable_day("lesson_date")),
            ["campus", *TIMETABLE_DAY_KEY],
        )
        .withColumn("deadline", deadline(F.col("due_minute")))
        .where(F.col("deadline") <= timestamp_ntz_literal(now))
        .join(period_statuses, DATED_PERIOD_KEY, "left")
        .where(
            ~is_true(F.col("cancelled") | (F.col("first_roll_at") <= F.col("deadline")))
        )
        .select(*DATED_PERIOD_KEY, "deadline", "first_roll_at")
        .distinct()
    )


def reminder_states(school: School, overdue: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the reminder recipient and `status` for each timetabled teacher of an overdue period.

    Only middle and senior classes with at least one student present are included. The status is the first that applies:
    'reminded' if the diary has a reminder to the timetabled or relief teacher, 'excused' if the teacher is absent with
    no relief, 'marked' if the roll was submitted late, otherwise 'open'.
    """
    secondary_classes = school.subject_classes.where(
        F.col("normal_year_level").between(*MIDDLE_AND_SENIOR_LEVELS)
    )
    periods = materialize_as_table(
        overdue.withColumns(timetable_day("lesson_date")).join(
            secondary_classes, CLASS_KEY, "semi"
        )
    )
    teachers = (
        school.timetable.where(is_staffed())
        .select(*TIMETABLE_SLOT_KEY, "class_code", "staff_id")
        .distinct()
    )
    absences = facts.where(is_kind(diary.TEACHER_ABSENCE)).select(
        "lesson_date", "period_number", "staff_id"
    )
    emails = school.community.select(
        F.col("id").alias("recipient_id"), F.col("occup_email").alias("recipient_email")
    )

    def get_first_reminders(teacher_column: str) -> DataFrame:
        grouped = facts.where(is_kind(diary.REMINDER)).groupBy(
            *DATED_PERIOD_KEY, F.col("staff_id").alias(teacher_column)
        )
        return grouped.agg(F.min("recorded_at").alias(f"{teacher_column}_reminded_at"))

    status_rules = [
        (present("reminded_at"), "reminded"),
        (F.isnull("relief_teacher_id") & F.col("is_absent"), "excused"),
        (present("first_roll_at"), "marked"),
    ]
    return (
        periods.join(
            _last_attended_dates(school, periods), ["lesson_date", "class_code"]
        )
        .where(F.col("attended_until") > F.col("deadline"))
        .join(teachers, [*TIMETABLE_SLOT_KEY, "class_code"])
        .join(
            relief_teachers(school.community, facts.where(is_kind(diary.RELIEF))),
            DATED_PERIOD_KEY,
            "left",
        )
        .join(get_first_reminders("staff_id"), REMINDER_KEY, "left")
        .join(
            get_first_reminders("relief_teacher_id"),
            [*DATED_PERIOD_KEY, "relief_teacher_id"],
            "left",
        )
        .join(
            absences.distinct().withColumn("is_absent", F.lit(True)),
            absences.columns,
            "left",
        )
        .withColumn("recipient_id", F.coalesce("relief_teacher_id", "staff_id"))
        .withColumn(
            "reminded_at",
            F.least("staff_id_reminded_at", "relief_teacher_id_reminded_at"),
        )
        .join(emails, "recipient_id", "left")
        .select(
            *REMINDER_KEY,
            "deadline",
            "relief_teacher_id",
            "recipient_id",
            "recipient_email",
            first_match(status_rules, "open").alias("status"),
            "reminded_at",
            "first_roll_at",
        )
    )


def class_period_bounds(timetable: DataFrame) -> DataFrame:
    """Return the latest period start and earliest period end per class and weekday, each null if any input is null.

    A student attends at least one full period if they arrive before `last_start` or leave after `first_end`.
    """

    def aggregate_if_no_nulls(agg_func: Callable[[str], Column], column: str) -> Column:
        return F.when(F.bool_and(F.isnotnull(column)), agg_func(column))

    return timetable.groupBy(*_CLASS_DAY_KEY).agg(
        aggregate_if_no_nulls(F.max, "time_from").alias("last_start"),
        aggregate_if_no_nulls(F.min, "time_to").alias("first_end"),
    )


def _last_attended_dates(school: School, periods: DataFrame) -> DataFrame:
    """Return the latest enrolment stop date per class and day, among students present for at least one full period."""
    movements = daily_movements(school.absence_events).withColumnRenamed(
        "event_date", "lesson_date"
    )
    return (
        periods.select("lesson_date", *_CLASS_DAY_KEY)
        .distinct()
        .join(class_period_bounds(school.timetable), _CLASS_DAY_KEY)
        .join(school.student_classes, CLASS_KEY)
        .join(movements, ["student_id", "lesson_date"], "left")
        .where(
            ~is_true("away")
            | is_present_for_period(
                *map(F.col, ["leaves_at", "arrives_at", "last_start", "first_end"])
            )
        )
        .groupBy("lesson_date", "class_code")
        .agg(
            F.max(F.coalesce("stop_date", timestamp_ntz_literal(date.max))).alias(
                "attended_until"
            )
        )
    )
