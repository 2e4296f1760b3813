"""Student absence events: class presence, attendance rates and resolution of correction chains."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.dates import (
    active_as_of,
    add_months,
    in_semester,
    get_semester,
    timestamp_ntz_literal,
    week_start,
)
from cohortflow.functions.logic import first_match, is_true, present
from cohortflow.functions.text import code_in
from cohortflow.operators.graph import resolve_chains
from cohortflow.operators.joins import join_on_nullable_key, salted_join
from cohortflow.operators.sequences import assign_run_ids
from cohortflow.plans.attendance.school_days import (
    DEFAULT_MONTHS,
    all_school_days,
    school_days,
)
from cohortflow.plans.attendance.timetable import held_on
from cohortflow.plans.people import students_in_year
from cohortflow.sources.schemas import STUDENT_YEAR_KEY
from cohortflow.sources.school import School

ALL_DAY = "AllDayAbsence"
SIGN_IN = "SignIn"
SIGN_OUT = "SignOut"

LONG_ABSENCE_DAYS = 3

# 2^13 HyperLogLog registers give distinct counts a standard error of about 1.2%; low cardinalities are nearly exact.
SKETCH_PRECISION = 13


def filter_active_events(events: DataFrame) -> DataFrame:
    """Return the events that have not been superseded by a correction."""
    return events.where(F.col("superseded_by_seq").isNull())


def is_event(*event_types: str) -> Column:
    return code_in("event_type", *event_types)


def is_excursion(direction: str) -> Column:
    """Return whether the event is an excursion in the given direction: 'Out' (leaving) or 'In' (returning)."""
    return is_event("ExcursionOutIn") & code_in("in_out_status", direction)


def is_departure() -> Column:
    """Return whether the event is a departure with a non-null time."""
    return is_true(
        present("event_time")
        & (is_event("ExpectedOut", SIGN_OUT) | is_excursion("Out"))
    )


def is_arrival() -> Column:
    return is_true(
        present("event_time") & (is_event("ExpectedIn", SIGN_IN) | is_excursion("In"))
    )


def daily_movements(events: DataFrame) -> DataFrame:
    """Aggregate active events to one row per student and date.

    Events are evaluated independently, and a student is absent only if every event excludes them. A day therefore
    reduces to the latest departure, the earliest arrival, and whether all its events can indicate absence (`away`).
    """
    departure_condition = is_departure()
    arrival_condition = is_arrival()
    return (
        filter_active_events(events)
        .groupBy("student_id", "event_date")
        .agg(
            F.bool_and(
                departure_condition | arrival_condition | is_true(is_event(ALL_DAY))
            ).alias("away"),
            F.max(F.when(departure_condition, F.col("event_time"))).alias("leaves_at"),
            F.min(F.when(arrival_condition, F.col("event_time"))).alias("arrives_at"),
        )
    )


def is_present_for_period(
    leaves_at: Column, arrives_at: Column, time_from: Column, time_to: Column
) -> Column:
    """Return whether an `away` student leaves after a period or arrives before it. A null bound counts as a match."""
    return (leaves_at.isNotNull() & ~is_true(leaves_at <= time_to)) | (
        arrives_at.isNotNull() & ~is_true(arrives_at >= time_from)
    )


def session_presence(school: School, as_of: datetime) -> DataFrame:
    """Count the enrolled and fully present students in each of the day's class periods."""
    movements = daily_movements(
        school.absence_events.where(F.col("event_date") == as_of.date())
    )
    enrolments = school.student_classes.where(
        in_semester(*get_semester(as_of))
        & active_as_of("stop_date", timestamp_ntz_literal(as_of))
    )
    # Pre-aggregate students with identical movements, so even a large class joins to its periods as a few rows.
    movement_counts = (
        enrolments.select("student_id", "class_code")
        .distinct()
        .join(movements, "student_id", "left")
        .groupBy("class_code", "away", "leaves_at", "arrives_at")
        .count()
    )
    is_present = ~is_true("away") | is_present_for_period(
        *map(F.col, ["leaves_at", "arrives_at", "time_from", "time_to"])
    )
    student_count = F.coalesce("count", F.lit(0))
    return (
        held_on(school.timetable, as_of.date())
        .join(movement_counts, "class_code", "left")
        .groupBy("timetable_seq", "class_code", "period_number")
        .agg(
            F.sum(student_count).alias("enrolled"),
            F.sum(F.when(is_present, student_count).otherwise(0)).alias("present"),
        )
    )


def attendance_rates(school: School, as_of: date) -> DataFrame:
    """Compute each current student's attendance rate over their campus's school days in the last six months."""
    # The school-day and event-date arrays are both bounded by the length of the reporting period.
    campus_days = (
        school_days(school.school_diary, as_of)
        .groupBy("campus")
        .agg(F.collect_list("day_date").alias("days"))
    )
    event_dates = (
        filter_active_events(school.absence_events)
        .where(F.col("event_date").between(add_months(as_of, -DEFAULT_MONTHS), as_of))
        .where(is_event(ALL_DAY, SIGN_IN, SIGN_OUT))
        .groupBy("student_id")
        .agg(
            F.collect_set(F.when(is_event(ALL_DAY), F.col("event_date"))).alias(
                "absent"
            ),
            F.collect_set("event_date").alias("affected"),
        )
    )
    students = students_in_year(school, as_of.year).select(
        "student_id", "campus", "leaving_date"
    )
    joined = salted_join(
        students.join(event_dates, "student_id", "left"),
        campus_days,
        ["campus"],
        ["student_id"],
        "left",
    )

    def count_days(days: Column) -> Column:
        return F.coalesce(F.array_size(days), F.lit(0)).cast("bigint")

    absent_days, affected_days = (
        count_days(F.array_intersect("days", name)) for name in ("absent", "affected")
    )
    counts = joined.withColumn(
        "days", F.filter("days", lambda day: ~is_true(day > F.col("leaving_date")))
    ).select(
        "student_id",
        "campus",
        count_days(F.col("days")).alias("school_days"),
        absent_days.alias("absent_days"),
        (affected_days - absent_days).alias("interrupted_days"),
    )
    attended_days = F.col("school_days") - F.col("absent_days")
    return counts.withColumn(
        "attendance_rate", F.try_divide(attended_days, "school_days")
    )


def absence_spells(
    school: School, as_of: date, min_days: int = LONG_ABSENCE_DAYS
) -> DataFrame:
    """Find runs of at least `min_days` all-day absences on consecutive school days, over the whole calendar.

    Weekends and holidays don't end a run. A run is `ongoing` if it includes the campus's latest school day.
    """
    # Partitions in both windows are bounded by the number of days in the calendar.
    latest_first = Window.partitionBy("campus").orderBy(F.desc("event_date"))
    days = all_school_days(school.school_diary, as_of).withColumnRenamed(
        "day_date", "event_date"
    )
    days = days.withColumn("days_ago", F.row_number().over(latest_first) - 1)
    absences = (
        filter_active_events(school.absence_events)
        .where(is_event(ALL_DAY) & (F.col("event_date") <= as_of))
        .select("student_id", "event_date", F.year("event_date").alias("file_year"))
        .distinct()
        .join(
            school.student_years.select(*STUDENT_YEAR_KEY, "campus"), STUDENT_YEAR_KEY
        )
    )
    return (
        assign_run_ids(
            absences.join(days, ["campus", "event_date"]),
            ["student_id", "campus"],
            "days_ago",
        )
        .groupBy("student_id", "campus", "run")
        .agg(
            F.min("event_date").alias("first_day"),
            F.max("event_date").alias("last_day"),
            F.count("*").alias("school_days"),
            (F.min("days_ago") == 0).alias("ongoing"),
        )
        .where(F.col("school_days") >= min_days)
        .drop("run")
    )


def approx_absent_students(school: School) -> DataFrame:
    """Count all-day absences and estimate distinct absent students by campus, by week, by both and overall.

    One HyperLogLog sketch is built per campus and week. Totals merge those sketches to avoid double counting.
    """
    events = (
        filter_active_events(school.absence_events)
        .where(is_event(ALL_DAY))
        .withColumn("file_year", F.year("event_date"))
    )
    weekly_sketches = (
        events.join(school.student_years, STUDENT_YEAR_KEY)
        .groupBy("campus", week_start("event_date").alias("week_start"))
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg("student_id", SKETCH_PRECISION).alias("sketch"),
        )
    )
    totals = weekly_sketches.cube("campus", "week_start").agg(
        F.get(
            F.lit(["campus_week", "campus", "week", "all"]), F.grouping_id().cast("int")
        ).alias("level"),
        F.sum("events").alias("events"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("students"),
    )
    return totals.select(
        "level",
        "campus",
        "week_start",
        "events",
        F.least("students", "events").alias("students"),
    )


def resolve_absence_versions(events: DataFrame) -> DataFrame:
    """Resolve each event to its active version, or flag its correction chain as broken or cyclic."""
    edges = (
        events.select("event_seq", "superseded_by_seq")
        .toDF("id", "next")
        .where(present("next"))
    )
    active_events = (
        filter_active_events(events)
        .select("event_seq", "event_seq", "event_type")
        .toDF("id", "live_seq", "live_event_type")
    )
    is_resolved = F.col("live_seq").isNotNull()
    corrected = join_on_nullable_key(
        resolve_chains(edges), "end", active_events, spread_by=["id"]
    ).withColumns(
        {
            "outcome": first_match(
                [(is_resolved, "superseded"), (F.col("end").isNull(), "loop")], "broken"
            ),
            "hops": F.when(is_resolved, F.col("hops").cast("int")),
        }
    )
    current = active_events.withColumns({"outcome": F.lit("live"), "hops": F.lit(0)})
    return current.unionByName(corrected.drop("end")).select(
        F.col("id").alias("event_seq"), "outcome", "live_seq", "live_event_type", "hops"
    )
