"""Streaming jobs for diary entries and absence events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortflow.functions.logic import first_match, present
from cohortflow.operators.sequences import assign_run_ids
from cohortflow.plans.attendance import diary
from cohortflow.plans.attendance.absences import (
    ALL_DAY,
    SIGN_IN,
    SIGN_OUT,
    is_event,
    is_excursion,
    filter_active_events,
)
from cohortflow.plans.attendance.diary import is_kind
from cohortflow.sources.store import AggregateTable, partition_by_month
from cohortflow.streaming.runner import start_stream


def _latest_states(states: DataFrame) -> DataFrame:
    latest = F.max(F.struct("since_time", "last_event_seq", "whereabouts"))
    daily_df = states.groupBy("student_id", "event_date").agg(
        latest.alias("latest"), F.sum("events").alias("events")
    )
    return daily_df.select("*", "latest.*").select(*states.columns)


def whereabouts_table(spark: SparkSession, output_dir: str) -> AggregateTable:
    return AggregateTable(
        spark,
        f"{output_dir}/whereabouts",
        partition_by_month("event_date"),
        _latest_states,
    )


def track_whereabouts(
    events_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each student's daily status ('absent', 'in' or 'out') from their latest active event."""
    states = [
        (is_event(ALL_DAY), "absent"),
        (is_event(SIGN_IN) | is_excursion("In"), "in"),
        (is_event(SIGN_OUT) | is_excursion("Out"), "out"),
    ]
    updates_df = filter_active_events(events_df).select(
        "student_id",
        "event_date",
        first_match(states).alias("whereabouts"),
        F.col("event_seq").alias("last_event_seq"),
        F.col("event_time").alias("since_time"),
        F.lit(1).alias("events"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        whereabouts_table(batch_df.sparkSession, output_dir).add(batch_df, batch_id)

    tables = [whereabouts_table(events_df.sparkSession, output_dir)]
    return start_stream(
        updates_df.where(present("whereabouts")),
        process_batch,
        output_dir,
        interval,
        tables,
    )


def _merge_adjacent_spans(spans: DataFrame) -> DataFrame:
    group_keys = ["entry_date", "class_code"]
    aggregations = [
        F.sum("entries").alias("entries"),
        F.min("first_recorded").alias("first_recorded"),
        F.max("last_recorded").alias("last_recorded"),
    ]
    distinct_spans_df = spans.groupBy(*group_keys, "period_start", "period_end").agg(
        *aggregations
    )
    return (
        assign_run_ids(distinct_spans_df, group_keys, "period_start", "period_end")
        .groupBy(*group_keys, "run")
        .agg(
            F.min("period_start").alias("period_start"),
            F.max("period_end").alias("period_end"),
            *aggregations,
        )
        .drop("run")
    )


def lessons_table(spark: SparkSession, output_dir: str) -> AggregateTable:
    return AggregateTable(
        spark,
        f"{output_dir}/lessons",
        partition_by_month("entry_date"),
        _merge_adjacent_spans,
    )


def track_marked_lessons(
    entries_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Merge each class's consecutive marked periods into lessons. A late roll that fills a gap merges both sides."""
    periods_df = entries_df.where(
        is_kind(diary.ROLL) & present("class_code", "period_number")
    ).select(
        "entry_date",
        "class_code",
        F.col("period_number").alias("period_start"),
        F.col("period_number").alias("period_end"),
        F.lit(1).alias("entries"),
        F.col("recorded_at").alias("first_recorded"),
        F.col("recorded_at").alias("last_recorded"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lessons_table(batch_df.sparkSession, output_dir).add(batch_df, batch_id)

    tables = [lessons_table(entries_df.sparkSession, output_dir)]
    return start_stream(periods_df, process_batch, output_dir, interval, tables)
