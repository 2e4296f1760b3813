"""Grant relief teachers access to an LMS course only for the days on which they teach it."""

import json
import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.logic import present
from cohortflow.plans.records.intake import FeedStore
from cohortflow.plans.reliefs import load, organiser
from cohortflow.plans.reliefs.assignments import daily_reliefs
from cohortflow.sources.school import School
from cohortflow.sources.store import StoredTable, partition_by_month
from cohortflow.workspace import temporary_tables

logger = logging.getLogger(__name__)

_ACCESS_KEY = ["relief_teacher_id", "course_id"]


def access_log_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(
        spark, f"{output_dir}/course_access", partition_by_month("change_date")
    )


def access_changes(reliefs: DataFrame) -> DataFrame:
    """Emit a 'grant' on the day a teacher starts covering a course and a 'revoke' on the day after the cover ends.

    Each relief is exploded to its own date and the next, so one aggregation compares every day with the previous day.
    """
    exploded = reliefs.where(present("course_id")).withColumn(
        "days_later", F.explode(F.lit([0, 1]))
    )
    is_relief_day = F.col("days_later") == 0
    needs_access = F.col("periods") > 0
    daily_access = exploded.groupBy(
        F.date_add("relief_date", F.col("days_later")).alias("change_date"),
        *_ACCESS_KEY,
    ).agg(
        F.min_by("relief_teacher_email", "days_later").alias("relief_teacher_email"),
        F.count_distinct(F.when(is_relief_day, F.col("period_number"))).alias(
            "periods"
        ),
        F.bool_or(~is_relief_day).alias("needed_before"),
    )
    action = F.when(needs_access, "grant").otherwise("revoke").alias("action")
    changes = daily_access.where(needs_access != F.col("needed_before"))
    return changes.select(
        "change_date", *_ACCESS_KEY, action, "relief_teacher_email", "periods"
    )


def update_course_access(
    school: School,
    files: DataFrame | str | FeedStore,
    output_dir: str,
    start_date: date,
    end_date: date | None = None,
    school_domain: str = organiser.SCHOOL_DOMAIN,
) -> DataFrame:
    """Load the reliefs for one day or an inclusive date range, and return the full access change log.

    Only those dates are overwritten in `reliefs` and `course_access`, so runs are idempotent. If a run invalidates a
    previously processed day, that day is logged and listed by `get_stale_days`. Reliefs that are a year old on
    `end_date` are purged. Files are parsed once into the `feeds` store, unless `files` is already a `FeedStore`.
    """
    end_date = end_date or start_date
    spark = school.spark
    if end_date < start_date:
        raise ValueError("the last date lies before the first")
    store = (
        files
        if isinstance(files, FeedStore)
        else FeedStore(spark, f"{output_dir}/feeds")
    )
    if store is not files:
        store.take_in(
            load.resolve_organiser_files(school, files), feeds=[organiser.RELIEF_FEED]
        )
    reliefs_table = load.reliefs_table(spark, output_dir)
    access_log = access_log_table(spark, output_dir)
    with temporary_tables(spark):
        reliefs = daily_reliefs(
            school,
            store.organiser_records((start_date, end_date)),
            start_date,
            school_domain,
        )
        reliefs_table.replace_where(
            F.col("relief_date").between(start_date, end_date), reliefs
        )

    access_log.replace_where(
        F.col("change_date").between(start_date, end_date),
        _changes_between(reliefs_table, start_date, end_date),
    )
    _record_stale_days(reliefs_table, access_log, start_date, end_date)
    access_log.vacuum()
    load.purge_reliefs(reliefs_table, end_date)
    return access_log.read()


def get_stale_days(spark: SparkSession, output_dir: str) -> list[date]:
    """Return the days that need reprocessing because the previous day's reliefs changed.

    A revoke may be missing until these days are rerun.
    """
    return _read_progress(access_log_table(spark, output_dir))[1]


def _changes_between(
    reliefs_table: StoredTable, start_date: date, end_date: date
) -> DataFrame:
    reliefs_with_lookback = reliefs_table.read().where(
        F.col("relief_date").between(start_date - timedelta(days=1), end_date)
    )
    return access_changes(reliefs_with_lookback).where(
        F.col("change_date").between(start_date, end_date)
    )


def _read_progress(access_log: StoredTable) -> tuple[date, list[date]]:
    """Return the latest processed day and the stale days from the table metadata."""
    latest_day, *stale_days = map(
        date.fromisoformat, json.loads(access_log.note() or f'["{date.min}"]')
    )
    return latest_day, stale_days


def _record_stale_days(
    reliefs_table: StoredTable,
    access_log: StoredTable,
    start_date: date,
    end_date: date,
) -> None:
    (latest_day, stale_days), next_day = _read_progress(
        access_log
    ), end_date + timedelta(days=1)
    stale_days = [day for day in stale_days if not start_date <= day <= next_day]
    if next_day <= latest_day:
        logged = access_log.read().where(F.col("change_date") == next_day)
        expected = _changes_between(reliefs_table, next_day, next_day)
        if not logged.exceptAll(expected).union(expected.exceptAll(logged)).isEmpty():
            logger.warning(
                "the changes of access on %s are out of date: run that day again",
                next_day,
            )
            stale_days.append(next_day)
    progress_metadata = json.dumps(
        [day.isoformat() for day in (max(latest_day, end_date), *sorted(stale_days))]
    )
    access_log.replace(
        access_log.read().limit(0), partitions=(), note=progress_metadata
    )
