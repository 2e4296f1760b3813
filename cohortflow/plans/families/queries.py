"""Entry points that run the family jobs against a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cohortflow.plans.families import households, interviews
from cohortflow.sources.feeds import quarantine_lines
from cohortflow.sources.school import EXTRACT_TIME, School, register_view
from cohortflow.workspace import materialize, new_work_folder


def household_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mailable householders with their spouses, emails and addresses. All mailing lists derive from this."""
    return households.household_directory(School(spark, data_dir))


def household_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's current, enrolled and registered children."""
    return households.household_children(School(spark, data_dir))


def household_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the household mailing list in six segments and register it as the `household_segments` view."""
    return register_view(
        households.household_segments(School(spark, data_dir)), "household_segments"
    )


def household_segment_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mailing list with each adult's title, gender and school affiliations, for personalised letters."""
    return households.household_segments(School(spark, data_dir), detailed=True)


def call_priorities_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the phone lists into typed rows. Rejected lines are both returned and quarantined."""
    lines = materialize(
        interviews.parse_call_priorities(School(spark, data_dir).feed_files)
    )
    quarantine_lines(lines, new_work_folder(spark, "call_quarantine"))
    return lines.select("file_id", "accepted", *interviews.CALL_FIELDS, "raw_line")


def interview_contact_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parent-teacher interview call list and register it as the `interview_contact_numbers` view."""
    return register_view(
        interviews.interview_contact_numbers(School(spark, data_dir)),
        "interview_contact_numbers",
    )


def interview_finish_times(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = EXTRACT_TIME,
    cycle_code: str = "2022_3",
) -> DataFrame:
    """Return the interviews on the `as_of` date, pivoted by slot, with each teacher's finish time."""
    return interviews.interview_finish_times(
        School(spark, data_dir), cycle_code, as_of.date()
    )
