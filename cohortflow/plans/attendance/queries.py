"""Entry points for running the attendance jobs on a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators.sequences import date_spine
from cohortflow.plans.attendance import absences, diary, missed, teaching_time
from cohortflow.sources.school import EXTRACT_TIME, FIRST_ROLL_DATE, School


def academic_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar fields, timetable period number and organiser period code for every diary entry."""
    return diary.academic_calendar(School(spark, data_dir).school_diary)


def missed_lessons(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Count periods missed through absences, late arrivals and early departures per student and class."""
    return missed.missed_lessons(School(spark, data_dir), as_of.date())


def session_presence(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Count the enrolled and fully present students in each of the day's class periods."""
    return absences.session_presence(School(spark, data_dir), as_of)


def attendance_rates(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Compute each student's attendance rate over the school days in the last six months."""
    return absences.attendance_rates(School(spark, data_dir), as_of.date())


def absence_spells(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Find student absences of three or more consecutive school days and flag those that are ongoing."""
    return absences.absence_spells(School(spark, data_dir), as_of.date())


def approx_absent_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of absent students per campus and week, with totals."""
    return absences.approx_absent_students(School(spark, data_dir))


def absence_version_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each absence event's correction chain to its active version."""
    return absences.resolve_absence_versions(School(spark, data_dir).absence_events)


def semester_teaching_time(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return teaching time per class and semester, including time lost to closures and cancellations."""
    return teaching_time.semester_teaching_time(School(spark, data_dir), as_of.date())
