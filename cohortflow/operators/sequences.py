"""Date expansion, forward filling and grouping of consecutive positions (gaps and islands)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.functions.numeric import truncating_divide

EVENTS_PER_BLOCK = 10_000_000
DAYS_PER_BLOCK = 1_000


def dates_between(start: Column, end: Column) -> Column:
    """Return an array of dates from `start` to `end` inclusive, or null if `start` is after `end`."""
    return F.when(start <= end, F.sequence(start, end))


def expand_dates(
    df: DataFrame, start_col: str, end_col: str, date_col: str
) -> DataFrame:
    """Explode each row into one row per date in its inclusive range, using blocks to limit array size."""
    start = F.unix_date(start_col)
    end = F.unix_date(end_col)
    blocks = df.withColumn(
        date_col,
        F.explode(F.when(start <= end, F.sequence(start, end, F.lit(DAYS_PER_BLOCK)))),
    )
    days = blocks.withColumn(
        date_col,
        F.explode(
            F.sequence(date_col, F.least(F.col(date_col) + (DAYS_PER_BLOCK - 1), end))
        ),
    )
    return days.withColumn(date_col, F.date_from_unix_date(date_col))


def date_spine(spark: SparkSession, start: date, end: date, date_col: str) -> DataFrame:
    """Return one row per date from `start` to `end` inclusive."""
    offsets = spark.range(0, max((end - start).days + 1, 0), numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(date_col)
    )


def forward_fill_state(
    events: DataFrame,
    keys: Sequence[str],
    day_col: str,
    seq_col: str,
    value_col: str,
    block_size: int = EVENTS_PER_BLOCK,
) -> DataFrame:
    """Forward-fill `value_col` into a `state` column per key, ordered by `day_col` and a unique `seq_col`.

    Events are partitioned into blocks by day and sequence number range, so no task has to sort all events for a key
    or even for a single day. Only each block's final state is propagated to the key's later blocks.
    """
    blocks = events.withColumn(
        "_block", F.coalesce(truncating_divide(F.col(seq_col), block_size), F.lit(0))
    )
    block_key = [*keys, day_col, "_block"]
    final_state = F.max_by(
        value_col, F.when(F.col(value_col).isNotNull(), F.col(seq_col))
    )
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy(day_col, "_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_states = (
        blocks.groupBy(*block_key)
        .agg(final_state.alias("_closing"))
        .select(
            *block_key,
            F.last("_closing", ignorenulls=True)
            .over(prior_blocks_window)
            .alias("_opening"),
        )
    )
    running_window = (
        Window.partitionBy(*block_key)
        .orderBy(seq_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    state = F.coalesce(
        F.last(value_col, ignorenulls=True).over(running_window), "_opening"
    )
    return (
        blocks.join(initial_states, block_key)
        .withColumn("state", state)
        .drop("_block", "_opening")
    )


def assign_run_ids(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str | None = None
) -> DataFrame:
    """Add a `run` ID that groups each key's adjacent or overlapping integer positions (ranges if `end_col` is set).

    Deduplicate the input by position first, so that each window partition is bounded by the key's position range.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col or start_col)
    prev_max_end = F.max(end_col or start_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = df.withColumn(
        "run",
        F.when(F.col(start_col).cast("bigint") - prev_max_end > 1, 1).otherwise(0),
    )
    return with_gap_flags.withColumn("run", F.sum("run").over(window))


def assign_bridged_run_ids(
    df: DataFrame, keys: Sequence[str], position_col: str
) -> DataFrame:
    """Like `assign_run_ids`, but merge all rows up to a key's last consecutive pair into one run, ignoring gaps."""
    key_window = Window.partitionBy(*keys)
    is_consecutive = (
        F.col(position_col) - F.lag(position_col).over(key_window.orderBy(position_col))
        == 1
    )
    flagged = df.withColumn("run", F.when(is_consecutive, F.col(position_col)))
    return flagged.withColumn(
        "run", F.greatest(F.max("run").over(key_window), position_col)
    )
