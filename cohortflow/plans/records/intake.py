"""Incremental ingestion of bus and relief files. Each file is parsed once, and jobs read only the dates they need."""

import json
from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.dates import timestamp_ntz_literal
from cohortflow.operators.joins import broadcast_if_small
from cohortflow.plans.reliefs import organiser
from cohortflow.plans.reliefs.organiser import RELIEF_FEED, REPLACEMENT, TEACHER
from cohortflow.plans.tracing import buses
from cohortflow.plans.tracing.buses import BOARDING_FIELDS, BUS_FEED
from cohortflow.sources.feeds import (
    FILE_COLUMNS,
    LINE_KEY,
    quarantine_files,
    quarantine_lines,
)
from cohortflow.sources.store import (
    Partition,
    StoredTable,
    partition_by_day,
    partition_by_month,
)
from cohortflow.workspace import concurrently, materialize_as_table, temporary_tables

_FILE_DAYS_SCHEMA = """
    file_id bigint, record_date date, records bigint, new_records bigint, first_line bigint, last_line bigint
"""


class FeedStore:
    """Store for parsed feed records, kept as tables under `path`.

    Holds `boardings` and `replacements` (partitioned by day), emergency `teachers` and two quarantine tables.

    A file counts as loaded once it is recorded in `files`, which each run writes last. Writes to all other tables
    are idempotent, so an interrupted run can safely be retried.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.files = StoredTable(spark, f"{path}/files")
        self.boardings = StoredTable(
            spark, f"{path}/boardings", partition_by_day("boarded_at")
        )
        self.replacements = StoredTable(
            spark, f"{path}/replacements", partition_by_day("record_date")
        )
        self.teachers = StoredTable(
            spark, f"{path}/teachers", partition_by_month("received_at")
        )
        self.rejected_lines = StoredTable(spark, f"{path}/rejected_lines")
        self.rejected_files = StoredTable(spark, f"{path}/rejected_files")
        self._days = {
            feed: StoredTable(
                spark, f"{path}/{feed}_days", partition_by_month("record_date")
            )
            for feed in (BUS_FEED, RELIEF_FEED)
        }

    def tables(self) -> list[StoredTable]:
        record_tables = [
            self.boardings,
            self.replacements,
            self.teachers,
            self.rejected_lines,
            self.rejected_files,
        ]
        return [self.files, *record_tables, *self._days.values()]

    def take_in(
        self,
        files: DataFrame,
        as_of: datetime | None = None,
        feeds: Collection[str] = (BUS_FEED, RELIEF_FEED),
    ) -> int:
        """Ingest the files received by `as_of` that are not yet loaded, and return their count.

        `files` holds rows from `feed_files` or `list_feed_folder`. Runs are numbered from 1. A run with the same
        explicit `as_of` as the previous run reuses its number.
        """
        loaders = {BUS_FEED: self._load_boardings, RELIEF_FEED: self._load_reliefs}
        received_files = files.where(F.col("feed").isin(list(feeds)))
        if as_of is not None:
            received_files = received_files.where(
                F.col("received_at") <= timestamp_ntz_literal(as_of)
            )
        last_run = json.loads(self.files.note() or '{"run": 0, "as_of": null}')
        as_of_iso = as_of and as_of.isoformat()
        run_number = last_run["run"] + (
            as_of_iso is None or as_of_iso != last_run["as_of"]
        )

        with temporary_tables(self.spark):
            new_files = materialize_as_table(
                self.files.unseen(
                    received_files.select("feed", *FILE_COLUMNS), ["file_id"]
                )
            )
            file_count, min_received_at, new_feeds = new_files.agg(
                F.count("*"), F.min("received_at"), F.collect_set("feed")
            ).first()
            if pending_feeds := [
                feed
                for feed in feeds
                if feed in new_feeds or not self._days[feed].exists()
            ]:
                # The lower bound on `received_at` lets the scan skip the contents of older files.
                pending_files = received_files.where(
                    F.col("received_at")
                    >= timestamp_ntz_literal(min_received_at or date.max)
                )
                pending_files = pending_files.join(
                    broadcast_if_small(new_files.select("file_id")),
                    "file_id",
                    "left_semi",
                )
                concurrently(
                    self.spark,
                    *(
                        lambda feed=feed: loaders[feed](pending_files)
                        for feed in pending_feeds
                    ),
                )
            if pending_feeds or as_of_iso is not None:
                run_metadata = json.dumps({"run": run_number, "as_of": as_of_iso})
                self.files.replace(
                    new_files.withColumn("loaded_in_run", F.lit(run_number)),
                    partitions=(),
                    note=run_metadata,
                )
                self.files.compact(self.files.max_layers)
        return file_count

    def index(self) -> DataFrame:
        """Return the record count, new record count and line range for each loaded file and record date.

        A record is new if no earlier file for the same feed and campus contains it. A file without records has one
        row with a null date.
        """
        day_index = self.spark.createDataFrame([], _FILE_DAYS_SCHEMA).limit(0)
        for table in filter(StoredTable.exists, self._days.values()):
            day_index = day_index.unionByName(table.read())
        indexed_files = (
            self.files.read()
            .join(day_index, "file_id", "left")
            .fillna(0, ["records", "new_records"])
        )
        return indexed_files.select(
            "file_id",
            "record_date",
            "feed",
            "campus",
            "loaded_in_run",
            *day_index.columns[2:],
        )

    def organiser_records(self, date_range: tuple[date, date]) -> DataFrame:
        """Read stored `parse_organiser_files` records for an inclusive date range.

        Returns the replacements in the range and the teachers from the same files.
        """
        start_date, end_date = (day.isoformat() for day in date_range)
        replacements = self.replacements.read(
            {
                (day,)
                for (day,) in self.replacements.partitions()
                if start_date <= day <= end_date
            }
        )
        teachers = self.teachers.read(self.teachers.partitions_of(replacements)).join(
            replacements, "file_id", "left_semi"
        )
        return replacements.unionByName(teachers, allowMissingColumns=True)

    def _load_boardings(self, files: DataFrame) -> None:
        lines = materialize_as_table(buses.parse_boardings(files))
        accepted = lines.where("accepted").select(
            *LINE_KEY, "campus", "received_at", *BOARDING_FIELDS
        )
        index_columns = {"record_date": F.col("boarded_at").cast("date")}
        concurrently(
            self.spark,
            self._adding(
                BUS_FEED,
                self.boardings,
                accepted,
                LINE_KEY,
                BOARDING_FIELDS,
                index_columns,
                lines_of=files,
            ),
            lambda: quarantine_lines(lines, self.rejected_lines.path),
        )

    def _load_reliefs(self, files: DataFrame) -> None:
        records = materialize_as_table(organiser.parse_organiser_files(files))
        metadata_columns = ["file_id", "campus", "received_at", "kind"]
        fields = list(REPLACEMENT.fields)
        replacements = organiser.filter_records_by_kind(records, REPLACEMENT).select(
            *metadata_columns, "record_date", *fields
        )
        teachers = organiser.filter_records_by_kind(records, TEACHER).select(
            *metadata_columns, *TEACHER.fields
        )
        index_columns = {"line_number": F.lit(None).cast("bigint")}
        concurrently(
            self.spark,
            self._adding(
                RELIEF_FEED,
                self.replacements,
                replacements,
                replacements.columns,
                fields,
                index_columns,
            ),
            lambda: self.teachers.insert_unseen(teachers, teachers.columns),
            lambda: quarantine_files(records, self.rejected_files.path),
        )

    def _adding(
        self,
        feed: str,
        table: StoredTable,
        records: DataFrame,
        key: Sequence[str],
        fields: Sequence[str],
        index_columns: dict[str, Column],
        lines_of: DataFrame | None = None,
    ) -> Callable[[], None]:
        """Return a callable that writes records and rebuilds the index for their dates, allowing out-of-order files.

        For records keyed by file and line number, pass their source files as `lines_of`. Such records can only be
        duplicated if a file is, so row-level deduplication is skipped when there are no duplicate files.
        """

        def write_and_reindex() -> None:
            affected_partitions = table.partitions_of(records)
            if lines_of is None or _has_duplicate_files(
                lines_of, table, affected_partitions
            ):
                table.insert_unseen(records, key, affected_partitions)
            else:
                table.append(records)
            is_affected = F.col("record_date").isin(
                [F.lit(day).cast("date") for (day,) in affected_partitions]
            )
            self._days[feed].replace_where(
                is_affected,
                _build_file_day_index(
                    table.read(affected_partitions).withColumns(index_columns), fields
                ),
            )

        return write_and_reindex


def _has_duplicate_files(
    files: DataFrame, table: StoredTable, partitions: Collection[Partition]
) -> bool:
    """Return whether any file is listed twice or already has rows in `partitions` from an interrupted run."""
    file_ids = files.select("file_id")
    if table.exists():
        file_ids = file_ids.union(table.read(partitions).select("file_id").distinct())
    return not file_ids.groupBy("file_id").count().where(F.col("count") > 1).isEmpty()


def _build_file_day_index(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    day_key = ["file_id", "record_date"]
    first_file_id = F.min_by("file_id", F.struct("received_at", "file_id")).alias(
        "file_id"
    )
    new_record_counts = (
        records.groupBy("campus", "record_date", *fields)
        .agg(first_file_id)
        .groupBy(*day_key)
        .count()
    )
    line_number = F.col("line_number").cast("bigint")
    return (
        records.groupBy(*day_key)
        .agg(
            F.count("*").alias("records"),
            F.min(line_number).alias("first_line"),
            F.max(line_number).alias("last_line"),
        )
        .join(
            new_record_counts.withColumnRenamed("count", "new_records"), day_key, "left"
        )
        .fillna(0, ["new_records"])
    )
