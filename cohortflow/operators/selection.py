"""Exact percentiles of any numeric column, without sorting the values or collecting a group in one task.

A percentile needs the values at two ranks. Each is found by building a histogram of the group, keeping only the bucket
that contains the rank, and subdividing that bucket. The initial buckets are log-scale so that outliers don't slow the
search, which converges in a few passes for any double. Only the first two passes scan the full input.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.logic import first_match
from cohortflow.functions.numeric import truncating_divide
from cohortflow.workspace import materialize_as_table

BUCKETS = 4096

_BUCKETS_PER_DOUBLING = 64
# Offset that keeps the log2 magnitude positive, even for the smallest double.
_MIN_EXPONENT = -1100


def select_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
    weight: int = 1,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Compute each named percentile per group as a double, interpolating linearly at position p * (n - 1).

    Every row counts `weight` times. Nulls and NaNs are ignored, groups with no other values are omitted, and null keys
    form a group. The input is read twice, so materialize it first if it is expensive to compute. `buckets` affects
    only the number of passes.
    """
    if not all(0 <= quantile <= 1 for quantile in percentiles.values()):
        raise ValueError("a percentile must be from 0 to 1")
    group_key = F.struct(*group_cols or [F.lit(0)]).alias("key")
    candidates_df = df.select(group_key, F.col(value_col).alias("value")).where(
        F.isnotnull("value") & ~F.isnan("value")
    )

    def get_position(quantile: float) -> Column:
        return (F.col("n") * weight - 1) * float(quantile)

    def get_bounding_ranks(quantile: float) -> list[Column]:
        return [
            truncating_divide(round_fn(get_position(quantile)), weight)
            for round_fn in (F.floor, F.ceil)
        ]

    ranks = F.array_distinct(
        F.array(
            *(
                rank
                for quantile in percentiles.values()
                for rank in get_bounding_ranks(quantile)
            )
        )
    )
    group_size = F.sum("size").over(Window.partitionBy("key"))
    histogram_df = _build_histogram(
        candidates_df, ["key"], _log_scale_bucket()
    ).withColumn("n", group_size)
    searches_df = histogram_df.withColumn("rank", F.explode(ranks)).withColumn(
        "place", F.col("rank")
    )

    resolved_dfs = []
    while True:
        searches_df = materialize_as_table(_narrow_searches(searches_df))
        resolved_dfs.append(searches_df.where(F.isnotnull("found")))
        unresolved_df = searches_df.where(F.isnull("found"))
        if unresolved_df.isEmpty():
            break
        # Searches in the same bucket share one range, and ranges are disjoint, so the join can't duplicate rows.
        ranges_df = unresolved_df.select(
            "key", F.col("least").alias("from"), F.col("greatest").alias("to")
        ).distinct()
        in_range = F.col("value").between(F.col("from"), F.col("to"))
        candidates_df = materialize_as_table(
            candidates_df.select("key", "value").join(ranges_df, "key").where(in_range)
        )
        pending_df = unresolved_df.select(
            "key", "n", "rank", "place", F.col("least").alias("from")
        )
        searches_df = _build_histogram(
            candidates_df, ["key", "from"], _equal_width_bucket(buckets)
        ).join(pending_df, ["key", "from"])

    values_by_rank = F.map_from_entries(
        F.collect_list(F.struct("rank", F.col("found").cast("double")))
    ).alias("by_rank")
    rank_values_df = (
        reduce(DataFrame.union, resolved_dfs).groupBy("key", "n").agg(values_by_rank)
    )
    return rank_values_df.select(
        *(F.col("key")[name].alias(name) for name in group_cols),
        *(
            _interpolate(
                *(F.col("by_rank")[rank] for rank in get_bounding_ranks(quantile)),
                get_position(quantile) % 1,
            ).alias(name)
            for name, quantile in percentiles.items()
        ),
    )


def _log_scale_bucket() -> Column:
    value = F.col("value").cast("double")
    log_magnitude = F.log2(F.abs(value)) - _MIN_EXPONENT
    return F.coalesce(
        F.signum(value) * F.rint(log_magnitude * _BUCKETS_PER_DOUBLING), F.lit(0.0)
    )


def _equal_width_bucket(buckets: int) -> Column:
    """Assign equal-width buckets. The minimum gets its own bucket so that every pass narrows the range."""
    offset, width = (
        (F.col(name) - F.col("from")).cast("double") for name in ("value", "to")
    )
    bucket_index = F.coalesce(F.rint(F.try_divide(offset, width) * buckets), F.lit(0.0))
    return F.when(F.col("value") == F.col("from"), -1.0).otherwise(bucket_index)


def _build_histogram(
    candidates_df: DataFrame, group_cols: Sequence[str], bucket: Column
) -> DataFrame:
    """Compute each bucket's count (`size`), min (`least`), max (`greatest`) and preceding value count (`before`)."""
    counts_df = candidates_df.groupBy(*group_cols, bucket.alias("bucket")).agg(
        F.count("*").alias("size"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy("bucket")
    )
    return counts_df.withColumn("before", cumulative_count - F.col("size"))


def _narrow_searches(searches_df: DataFrame) -> DataFrame:
    """Keep the bucket containing each target rank. Set `found` if the target is its first, last or only value."""
    index = F.col("place")
    last_index = F.col("size") - 1
    boundary_cases = [
        ((index == 0) | (F.col("least") == F.col("greatest")), F.col("least")),
        (index == last_index, F.col("greatest")),
    ]
    return (
        searches_df.withColumn("place", index - F.col("before"))
        .where(index.between(0, last_index))
        .select(
            "key",
            "n",
            "rank",
            "place",
            "least",
            "greatest",
            first_match(boundary_cases).alias("found"),
        )
    )


def _interpolate(low: Column, high: Column, fraction: Column) -> Column:
    """Interpolate linearly from the nearer endpoint, so that rounding can't push the result outside [low, high]."""
    delta = high - low
    return first_match(
        [(low == high, low), (fraction < 0.5, low + delta * fraction)],
        high - delta * (1 - fraction),
    )
