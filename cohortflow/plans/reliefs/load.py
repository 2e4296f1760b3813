"""Relief jobs that write to stored tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators.changes import is_expired
from cohortflow.operators.columns import union_with_label
from cohortflow.plans.attendance import diary
from cohortflow.plans.records.intake import FeedStore
from cohortflow.plans.reliefs import organiser
from cohortflow.plans.reliefs.assignments import (
    NOTICE_KEY,
    RELIEF_KEY,
    RETENTION_DAYS,
    daily_reliefs,
    relief_notices,
)
from cohortflow.sources.feeds import list_feed_folder, quarantine_files
from cohortflow.sources.school import School
from cohortflow.sources.store import StoredTable, partition_by_month
from cohortflow.workspace import concurrently, materialize, temporary_tables


def reliefs_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(
        spark, f"{output_dir}/reliefs", partition_by_month("relief_date")
    )


def email_log(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(
        spark, f"{output_dir}/email_log", partition_by_month("relief_date")
    )


def resolve_organiser_files(school: School, source: DataFrame | str) -> DataFrame:
    """List the XML files if `source` is a directory path; otherwise return the DataFrame unchanged."""
    return (
        list_feed_folder(school.spark, source, organiser.RELIEF_FEED)
        if isinstance(source, str)
        else source
    )


def read_organiser_files(
    files: DataFrame, output_dir: str, dates: tuple[date, date] | None = None
) -> DataFrame:
    """Parse relief files into records, optionally within a date range, and quarantine unreadable files."""
    records = materialize(organiser.parse_organiser_files(files, dates))
    quarantine_files(records, f"{output_dir}/quarantine")
    return records


def enqueue_notices(reliefs: DataFrame, output_dir: str, run: int) -> DataFrame:
    """Enqueue notices that are not already in the email log, tagged with `run`, and return the inserted rows."""
    notices = relief_notices(reliefs).withColumn("added_in_run", F.lit(run))
    return email_log(reliefs.sparkSession, output_dir).insert_unseen(
        notices, NOTICE_KEY
    )


def load_reliefs(
    school: School,
    source: DataFrame | str | FeedStore,
    output_dir: str,
    as_of: date,
    run: int = 1,
    school_domain: str = organiser.SCHOOL_DOMAIN,
    dates: tuple[date, date] | None = None,
) -> DataFrame:
    """Load reliefs from an XML directory, `feed_files` rows or a `FeedStore`, and return the stored reliefs.

    Inserts new reliefs, optionally within a date range, purges those past the one-year retention period and updates
    the email log. Each step is idempotent, so it is safe to reload files or restart an interrupted run.
    """
    table = reliefs_table(school.spark, output_dir)
    if table.exists():
        purge_reliefs(table, as_of)
    with temporary_tables(school.spark):
        if isinstance(source, FeedStore):
            records = source.organiser_records(
                dates or (as_of - timedelta(days=RETENTION_DAYS), date.max)
            )
        else:
            records = read_organiser_files(
                resolve_organiser_files(school, source), output_dir, dates
            )
        reliefs = materialize(daily_reliefs(school, records, as_of, school_domain))
    concurrently(
        school.spark,
        lambda: table.insert_unseen(reliefs, RELIEF_KEY),
        lambda: enqueue_notices(reliefs, output_dir, run),
    )
    return table.read()


def purge_reliefs(table: StoredTable, as_of: date) -> None:
    """Delete expired reliefs, then vacuum so that direct reads of the table directory also exclude them."""
    table.delete(is_expired("relief_date", as_of, RETENTION_DAYS))
    table.vacuum()


def diary_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the diary table, partitioned by kind and year so that a purge rewrites only one kind's old partitions."""
    return StoredTable(
        spark, path, {"log": F.col("kind"), "year": F.year("entry_date")}
    )


def purge_diary_reliefs(
    table: StoredTable, as_of: date, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Delete expired relief entries from the diary table and return purged and retained counts per campus and kind."""
    purged = table.delete(
        diary.is_kind(diary.RELIEF) & is_expired("entry_date", as_of, retention_days)
    )
    is_retained = F.col("kept")
    report = materialize(
        union_with_label("kept", {False: purged, True: table.read()})
        .groupBy("campus", "kind")
        .agg(
            F.count_if(~is_retained).alias("purged"),
            F.count_if(is_retained).alias("kept"),
            F.min(F.when(is_retained, F.col("entry_date"))).alias("oldest_kept"),
        )
    )
    table.vacuum()
    return report
