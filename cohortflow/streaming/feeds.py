"""Streaming jobs for feed files, read from the `feed_files` table or with `read_feed_folder`."""

from collections.abc import Callable, Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortflow.functions.numeric import to_fixed_decimal
from cohortflow.plans.records.intake import FeedStore
from cohortflow.plans.reliefs import assignments, load, organiser
from cohortflow.plans.tracing import buses
from cohortflow.sources.feeds import quarantine_lines
from cohortflow.sources.school import School
from cohortflow.sources.store import (
    AggregateTable,
    StoredTable,
    partition_by_month,
    partition_by_week,
)
from cohortflow.streaming.runner import start_stream
from cohortflow.workspace import materialize, materialize_as_table

_BOARDING_KEY = ["campus", "trip", "student_id", "boarded_at", "price"]


def _aggregate_trips(trips: DataFrame) -> DataFrame:
    return trips.groupBy("campus", "trip", "trip_date").agg(
        F.sum("boardings").alias("boardings"),
        F.min("first_boarding").alias("first_boarding"),
        F.max("last_boarding").alias("last_boarding"),
        to_fixed_decimal(F.sum("fares")).alias("fares"),
    )


def _boardings_to_trips(boardings_df: DataFrame) -> DataFrame:
    return boardings_df.select(
        "campus",
        "trip",
        F.col("boarded_at").cast("date").alias("trip_date"),
        F.lit(1).alias("boardings"),
        F.col("boarded_at").alias("first_boarding"),
        F.col("boarded_at").alias("last_boarding"),
        F.coalesce("price", F.lit(0)).alias("fares"),
    )


def trips_table(spark: SparkSession, output_dir: str) -> AggregateTable:
    return AggregateTable(
        spark, f"{output_dir}/trips", partition_by_month("trip_date"), _aggregate_trips
    )


def track_bus_trips(
    files_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain totals per bus trip. Downloads overlap, so rows are deduplicated against the `boardings` log."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        lines_df = materialize(batch_df)
        quarantine_lines(lines_df, f"{output_dir}/quarantine")
        boardings_log = StoredTable(
            spark, f"{output_dir}/boardings", partition_by_week("boarded_at")
        )
        new_df = materialize(
            boardings_log.unseen(
                lines_df.where("accepted").select(*_BOARDING_KEY), _BOARDING_KEY
            )
        )
        # Write totals first: if the job fails between the writes, the replay still sees the boardings as new,
        # while the totals table skips the already committed batch.
        trips_table(spark, output_dir).add(_boardings_to_trips(new_df), batch_id)
        boardings_log.append(new_df)

    tables = [
        StoredTable(files_df.sparkSession, f"{output_dir}/{name}")
        for name in ("trips", "boardings", "quarantine")
    ]
    return start_stream(
        buses.parse_boardings(files_df), process_batch, output_dir, interval, tables
    )


def queue_relief_notices(
    school: School,
    files_df: DataFrame,
    output_dir: str,
    clock: Callable[[], datetime],
    interval: str | None = None,
) -> StreamingQuery:
    """Append to the relief email log as organiser files arrive. `clock` sets the cutoff for outdated reliefs."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        reliefs_df = assignments.daily_reliefs(
            school, load.read_organiser_files(batch_df, output_dir), clock().date()
        )
        load.enqueue_notices(reliefs_df, output_dir, run=batch_id + 1)

    tables = [
        load.email_log(school.spark, output_dir),
        StoredTable(school.spark, f"{output_dir}/quarantine"),
    ]
    return start_stream(
        files_df.where(F.col("feed") == organiser.RELIEF_FEED),
        process_batch,
        output_dir,
        interval,
        tables,
    )


def ingest_feed_files(
    files_df: DataFrame,
    store_dir: str,
    feeds: Collection[str] = (buses.BUS_FEED, organiser.RELIEF_FEED),
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest new files into the `FeedStore` in `store_dir`, so that daily jobs can read already parsed data.

    With a streaming `list_feed_folder`, only the names of new files pass through the stream, so files can be any size.
    The store tracks ingested files, so replayed batches and files already loaded by a job are not parsed again.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        FeedStore(batch_df.sparkSession, store_dir).take_in(
            materialize_as_table(batch_df), feeds=feeds
        )

    tables = FeedStore(files_df.sparkSession, store_dir).tables()
    return start_stream(
        files_df.where(F.col("feed").isin(list(feeds))),
        process_batch,
        store_dir,
        interval,
        tables,
    )
