"""Combine academic and attendance signals into a watchlist of students who need follow-up."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.logic import is_true
from cohortflow.plans.academic.grades import OVERALL
from cohortflow.plans.academic.predictors import academic_predictor_flags
from cohortflow.plans.academic.trends import (
    TrendSettings,
    cohort_series,
    flag_slopes,
    flag_targets,
)
from cohortflow.plans.attendance.absences import ALL_DAY, is_event, filter_active_events
from cohortflow.plans.people import has_left, students_in_year
from cohortflow.sources.school import School
from cohortflow.workspace import concurrently

ABSENT_DAYS_THRESHOLD = 10


def build_wellbeing_watchlist(
    school: School, as_of: date, absent_days_threshold: int = ABSENT_DAYS_THRESHOLD
) -> DataFrame:
    """Return current students with a sudden drop, falling trend, grades below prediction or high absence this year."""
    settings = TrendSettings(as_of, categories=(OVERALL,))
    series, predictions = concurrently(
        school.spark,
        lambda: flag_slopes(cohort_series(school, settings), settings),
        lambda: academic_predictor_flags(school, as_of),
    )
    trend_flags = flag_targets(series, settings.critical).select(
        "student_id", "margin_flag", "trend_flag"
    )
    predictor_flags = predictions.groupBy("student_id").agg(
        F.bool_or(F.col("margin_flag") == "LOW").alias("under_prediction")
    )
    absences = (
        filter_active_events(school.absence_events)
        .where(
            is_event(ALL_DAY)
            & F.col("event_date").between(date(as_of.year, 1, 1), as_of)
        )
        .groupBy("student_id")
        .agg(F.count_distinct("event_date").alias("absent_days"))
    )
    signals = {
        "sudden_drop": is_true(F.col("margin_flag") == "LOW"),
        "falling_trend": is_true(F.col("trend_flag") == "LOW"),
        "below_tests": is_true("under_prediction"),
        "often_absent": F.col("absent_days") >= absent_days_threshold,
    }
    return (
        students_in_year(school, as_of.year)
        .where(~has_left())
        .join(trend_flags, "student_id", "left")
        .join(predictor_flags, "student_id", "left")
        .join(absences, "student_id", "left")
        .fillna(0, ["absent_days"])
        .withColumns(signals)
        .withColumn("signals", sum(F.col(name).cast("int") for name in signals))
        .where(F.col("signals") > 0)
        .select(
            "student_id", "campus", "year_level", *signals, "absent_days", "signals"
        )
    )
