"""A heartbeat stream in the school's local time, and timers that fire even when no data arrives.

Spark only fires timers and expires state when the watermark passes them, and the watermark only advances on new rows.
Each micro-batch therefore gets one tick with the current time. A restarted stream catches up on its first tick.
"""

from collections.abc import Iterable, Iterator, Sequence
from datetime import date, datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cohortflow.functions.dates import timestamp_ntz_literal
from cohortflow.functions.logic import ColumnOrName
from cohortflow.workspace import ship_library

# The local time: either a fixed value or an expression evaluated per micro-batch, such as `local_time`.
Clock = datetime | Column


def local_time(timezone: str) -> Column:
    """Return the current local time in a time zone such as "Australia/Adelaide"."""
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(F.current_timestamp()), _epoch())
    return F.convert_timezone(F.lit("UTC"), F.lit(timezone), utc)


def clock_to_column(clock: Clock) -> Column:
    return timestamp_ntz_literal(clock) if isinstance(clock, datetime) else clock


def event_time(local_timestamp: ColumnOrName) -> Column:
    """Convert a local time to the timestamp type that watermarks require, regardless of the session time zone."""
    return F.timestamp_micros(
        F.timestamp_diff("MICROSECOND", _epoch(), local_timestamp)
    )


def create_tick_stream(
    spark: SparkSession, clock: Clock, time_column: str
) -> DataFrame:
    """Emit one `tick_number` per micro-batch, timestamped 1 ms ahead of `clock` so that timers due now also fire."""
    rate_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    tick_time = event_time(
        F.timestamp_add("MILLISECOND", F.lit(1), clock_to_column(clock))
    )
    return rate_df.select(
        F.col("value").alias("tick_number"), tick_time.alias(time_column)
    )


def create_timer_stream(
    requests: DataFrame, keys: Sequence[str], fire_times: ColumnOrName, clock: Clock
) -> DataFrame:
    """Return a stream that emits a request's `keys` whenever the clock passes one or more of its `fire_times`.

    Times already in the past when a request arrives are ignored, and duplicate timers fire once. Each key's pending
    times are stored as state, which survives restarts and is removed after the last timer fires.
    """
    spark = requests.sparkSession
    key_schema = requests.select(*keys).schema
    ship_library(spark)
    future_times = F.filter(fire_times, lambda ts: ts > clock_to_column(clock))
    timers_df = requests.select(
        F.to_json(F.struct(*keys)).alias("key"),
        F.transform(future_times, lambda ts: F.unix_millis(event_time(ts))).alias(
            "pending"
        ),
    )
    # Requests have no event time, so they are never dropped as late data, even if the clock moves backwards.
    with_ticks_df = timers_df.where(F.size("pending") > 0).unionByName(
        create_tick_stream(spark, clock, "tick"), allowMissingColumns=True
    )
    fired_df = (
        with_ticks_df.withWatermark("tick", "0 seconds")
        .groupBy("key")
        .applyInPandasWithState(
            ring,
            "key string",
            "pending array<long>",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return fired_df.select(F.from_json("key", key_schema).alias("key")).select("key.*")


def ring(
    key: tuple[str], requests: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Add new timers to a key's state, set the next timeout, and emit the key if any timer has expired."""
    fire_times = set(state.get[0]) if state.exists else set()
    for batch in requests:
        fire_times.update(map(int, batch["pending"].explode().dropna().unique()))
    pending = sorted(ts for ts in fire_times if ts >= state.getCurrentWatermarkMs())
    if pending:
        state.update((pending,))
        state.setTimeoutTimestamp(pending[0])
    else:
        state.remove()
    if len(pending) < len(fire_times):
        yield pd.DataFrame({"key": key})


def _epoch() -> Column:
    return timestamp_ntz_literal(date(1970, 1, 1))
