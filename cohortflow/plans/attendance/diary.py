"""Helpers for reading the school diary, which stores six operational logs in one table."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.dates import calendar_columns, decode_period, encode_period

CALENDAR = "calendar"
ROLL = "roll"
REMINDER = "reminder"
RELIEF = "relief"
CANCELLATION = "cancellation"
TEACHER_ABSENCE = "teacher_absence"

CLASS_PERIOD_KEY = ["class_code", "period_number"]
DATED_PERIOD_KEY = ["lesson_date", *CLASS_PERIOD_KEY]


def is_kind(*kinds: str) -> Column:
    return F.col("kind").isin(*kinds)


def period_entries(diary: DataFrame, *kinds: str, on: date | None = None) -> DataFrame:
    """Return entries of the given kinds with `lesson_date` and the timetable's `period_number`.

    Rolls and reminders already have that number. Other kinds come from the organiser, so its period codes are decoded.
    """
    entries = diary.where(is_kind(*kinds))
    if on is not None:
        entries = entries.where(F.col("entry_date") == on)
    period = F.when(is_kind(ROLL, REMINDER), F.col("period_number")).otherwise(
        decode_period("period_code")
    )
    return entries.withColumn("period_number", period).withColumnRenamed(
        "entry_date", "lesson_date"
    )


def academic_calendar(diary: DataFrame) -> DataFrame:
    """Return each entry's calendar fields, timetable period number and organiser period code."""
    period = F.coalesce("period_number", decode_period("period_code"))
    fields = {**calendar_columns("entry_date"), "period": period}
    return diary.withColumns(fields).select(
        "entry_seq", *fields, encode_period("period").alias("external_period")
    )
