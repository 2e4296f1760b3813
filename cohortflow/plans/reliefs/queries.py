"""Entry points for running relief jobs on a data directory. Jobs that write output use a new working directory."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.dates import timestamp_ntz_literal
from cohortflow.plans.reliefs import access, assignments, candidates, load, organiser
from cohortflow.plans.reliefs.organiser import SCHOOL_DOMAIN
from cohortflow.sources.school import EXTRACT_TIME, SECOND_RUN_FROM, School
from cohortflow.workspace import materialize, new_work_folder


def relief_replacements_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per dated teacher replacement in the organiser files, quarantining unreadable files."""
    files = School(spark, data_dir).feed_files
    return organiser.replacements(
        load.read_organiser_files(files, new_work_folder(spark, "reliefs"))
    )


def emergency_teachers_load(
    spark: SparkSession, data_dir: str, school_domain: str = SCHOOL_DOMAIN
) -> DataFrame:
    """Return the emergency teachers in each organiser file, flagging those with a school email."""
    records = organiser.parse_organiser_files(School(spark, data_dir).feed_files)
    return organiser.emergency_teachers(records, school_domain)


def relief_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the organiser's teacher codes to person IDs."""
    school = School(spark, data_dir)
    return assignments.relief_identities(
        school, materialize(organiser.parse_organiser_files(school.feed_files))
    )


def relief_identity_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank identity candidates by name similarity for each emergency teacher without a usable email."""
    school = School(spark, data_dir)
    unmatched_entries = candidates.unidentified_teachers(
        school, organiser.parse_organiser_files(school.feed_files)
    )
    return candidates.rank_identity_candidates(school, unmatched_entries)


def daily_reliefs(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Load all organiser files and return the stored reliefs with their teachers and courses."""
    school = School(spark, data_dir)
    return load.load_reliefs(
        school, school.feed_files, new_work_folder(spark, "reliefs"), as_of.date()
    )


def relief_email_log(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the email log after one run over files received before `SECOND_RUN_FROM` and one over all files."""
    school = School(spark, data_dir)
    output_dir = new_work_folder(spark, "reliefs")
    records = materialize(organiser.parse_organiser_files(school.feed_files))
    first_batch = records.where(
        F.col("received_at") < timestamp_ntz_literal(SECOND_RUN_FROM)
    )
    for run, batch in enumerate((first_batch, records), start=1):
        load.enqueue_notices(
            assignments.daily_reliefs(school, batch, as_of.date()), output_dir, run
        )
    return load.email_log(spark, output_dir).read()


def relief_workload(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return monthly workload and double-booking counts for each relief teacher."""
    school = School(spark, data_dir)
    records = materialize(organiser.parse_organiser_files(school.feed_files))
    return assignments.relief_workload(
        assignments.daily_reliefs(school, records, as_of.date())
    )


def relief_retention_purge(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Purge expired relief entries from a stored copy of the diary and return purged and retained counts."""
    table = load.diary_table(spark, new_work_folder(spark, "diary"))
    table.replace(School(spark, data_dir).school_diary)
    return load.purge_diary_reliefs(table, as_of.date())


def relief_course_access(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Backfill the past year, then return the relief teachers to add to and remove from courses on the `as_of` date."""
    school = School(spark, data_dir)
    output_dir = new_work_folder(spark, "reliefs")
    today = as_of.date()
    backfill_start, yesterday = (
        today - timedelta(days=days) for days in (assignments.RETENTION_DAYS - 1, 1)
    )
    access.update_course_access(
        school, school.feed_files, output_dir, backfill_start, yesterday
    )
    return access.update_course_access(school, school.feed_files, output_dir, today)
