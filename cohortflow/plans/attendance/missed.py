"""Missed period counts per student and class.

To avoid exploding to one row per student and lesson, class timetables, campus school days and student absences are
each collected into a small array per semester. Higher-order functions then count periods within each enrolment row.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.dates import day_number, semester
from cohortflow.functions.logic import is_true
from cohortflow.operators.columns import evaluate_once
from cohortflow.operators.joins import salted_join
from cohortflow.plans.attendance.absences import daily_movements, is_present_for_period
from cohortflow.plans.attendance.school_days import all_school_days
from cohortflow.plans.people import enrolments_for_matching_years
from cohortflow.sources.schemas import (
    CLASS_KEY,
    ENROLMENT_KEY,
    SEMESTER_KEY,
    STUDENT_YEAR_KEY,
)
from cohortflow.sources.school import School


def missed_lessons(school: School, as_of: date) -> DataFrame:
    """Count the periods due and those fully or partly missed per student and class, on school days before `as_of`."""
    yesterday = as_of - timedelta(days=1)
    enrolments = enrolments_for_matching_years(school, school.timetable)
    enrolment_span = F.struct(
        *(F.col(name).cast("date").alias(name) for name in ("start_date", "stop_date"))
    )
    memberships = enrolments.groupBy(*ENROLMENT_KEY).agg(
        F.collect_set(enrolment_span).alias("spans")
    )
    enrolment_timetables = salted_join(
        memberships,
        _weekly_attendance_periods(school.timetable),
        CLASS_KEY,
        ["student_id"],
        counted_in=enrolments,
    )

    campus_days = (
        all_school_days(school.school_diary, yesterday)
        .groupBy("campus", *_semester_columns("day_date"))
        .agg(F.collect_list("day_date").alias("days"))
    )
    absences = (
        daily_movements(school.absence_events.where(F.col("event_date") <= yesterday))
        .where("away")
        .groupBy("student_id", *_semester_columns("event_date"))
        .agg(
            F.collect_list(F.struct("event_date", "leaves_at", "arrives_at")).alias(
                "away"
            )
        )
    )
    student_years = school.student_years.select(
        *STUDENT_YEAR_KEY, "campus", "leaving_date"
    )
    student_key = ["student_id", *SEMESTER_KEY]
    students = salted_join(
        student_years, campus_days, ["campus", "file_year"], ["student_id"]
    ).join(absences, student_key, "left")

    def is_enrolled_on(day: Column) -> Column:
        in_enrolment_span = F.exists(
            "spans",
            lambda span: ~is_true(span.start_date > day)
            & ~is_true(span.stop_date <= day),
        )
        return in_enrolment_span & ~is_true(day > F.col("leaving_date"))

    def get_periods_on(day: Column) -> Column:
        return F.filter("week", lambda period: period.day_number == day_number(day))

    def add_missed_count(absence: Column) -> Column:
        missed_periods = F.filter(
            get_periods_on(absence.event_date),
            lambda period: ~is_present_for_period(
                absence.leaves_at, absence.arrives_at, period.time_from, period.time_to
            ),
        )
        return absence.withField("missed", F.size(missed_periods))

    def sum_counts(counts: Column) -> Column:
        return F.coalesce(
            F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, x: acc + x),
            F.lit(0),
        )

    joined = evaluate_once(
        enrolment_timetables.join(students, student_key),
        due_days=F.filter("days", is_enrolled_on),
    )
    due_day_absences = F.filter(
        "away", lambda absence: F.array_contains("due_days", absence.event_date)
    )
    period_counts = evaluate_once(
        joined,
        due=sum_counts(
            F.transform("due_days", lambda day: F.size(get_periods_on(day)))
        ),
        losses=F.filter(
            F.transform(due_day_absences, add_missed_count),
            lambda absence: absence.missed > 0,
        ),
    )
    return (
        period_counts.where(F.col("due") > 0)
        .withColumn("missed", sum_counts(F.col("losses.missed")))
        .select(
            *ENROLMENT_KEY,
            "due",
            "missed",
            (F.col("missed") / F.col("due")).alias("missed_rate"),
            F.array_max("losses.event_date").alias("last_missed"),
        )
    )


def _semester_columns(date_column: str) -> list[Column]:
    return [
        F.year(date_column).alias("file_year"),
        semester(date_column).alias("file_semester"),
    ]


def _weekly_attendance_periods(timetable: DataFrame) -> DataFrame:
    """Collect each class's attendance-enabled periods into a weekly array.

    A period is missed only if all its timetable rows are missed, so it uses their latest start and earliest end.
    Each bound is null if it is null in any row.
    """

    def aggregate_if_no_nulls(column: str, agg_func) -> Column:
        return F.when(F.bool_and(F.isnotnull(column)), agg_func(column)).alias(column)

    periods = (
        timetable.where("attendance_enabled")
        .groupBy(*CLASS_KEY, "day_number", "period_number")
        .agg(
            aggregate_if_no_nulls("time_from", F.max),
            aggregate_if_no_nulls("time_to", F.min),
        )
    )
    return periods.groupBy(*CLASS_KEY).agg(
        F.collect_list(F.struct("day_number", "time_from", "time_to")).alias("week")
    )
