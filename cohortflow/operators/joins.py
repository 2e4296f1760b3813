"""Join operators for skewed data.

Adaptive query execution (AQE) handles hot keys in a plain join automatically. These operators cover the cases it can't
handle, where the other side is an aggregate or the skewed side is the nullable side of an outer join, as well as keys
that are known to be hot.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.logic import ColumnOrName, all_of, as_column, present
from cohortflow.workspace import materialize

MAX_BROADCAST_ROWS = 100_000
ROWS_PER_SALT_BUCKET = 1_000_000
MEMBERS_PER_BLOCK = 1_000

# Sorting this many rows of a few hundred bytes each takes about 200 MB.
ROWS_PER_TASK = 750_000

# Rows sampled per salt bucket when estimating a key's row count; accurate to about 10%.
_SAMPLES_PER_SALT_BUCKET = 100


def broadcast_if_small(
    summary_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a narrow per-group summary and add a broadcast hint if it has at most `max_rows` rows.

    With few groups every key is hot, and broadcasting avoids shuffling the detail rows when the summary is joined
    back. With many groups, the summary is shuffled like any other table.
    """
    summary_df = materialize(summary_df)
    row_count = summary_df.count()
    # limit(0) tells the optimiser that the table is empty, so it can eliminate the join.
    return (
        summary_df
        if row_count > max_rows
        else F.broadcast(summary_df if row_count else summary_df.limit(0))
    )


class SaltingPlan:
    """Salt bucket counts per `hot` key, estimated eagerly from `df`, which is a `counted_share` fraction of a table."""

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        rows_per_slice: int = ROWS_PER_SALT_BUCKET,
        counted_share: float = 1.0,
    ):
        self.keys = list(keys)
        sample_fraction = min(counted_share, _SAMPLES_PER_SALT_BUCKET / rows_per_slice)
        sample_df = df.select(*keys).sample(sample_fraction / counted_share, seed=0)
        bucket_counts_df = sample_df.groupBy(*keys).agg(
            F.ceil(F.count("*") / (sample_fraction * rows_per_slice)).alias("_slices")
        )
        hot_keys_df = bucket_counts_df.where(F.col("_slices") > 1).select(
            F.struct(*keys).alias("_hot"), "_slices"
        )
        self.hot = broadcast_if_small(hot_keys_df)
        self._is_hot = F.struct(*keys) == F.col("_hot")
        self._count = F.coalesce("_slices", F.lit(1))
        self._counted = df
        self._counted_share = counted_share

    def deal(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Assign each row to one of its key's salt buckets (`_slice`) by hashing `spread_by`."""
        salt = F.pmod(F.xxhash64(*spread_by), self._count).alias("_slice")
        return df.join(self.hot, self._is_hot, "left").select(*df.columns, salt)

    def gather(self, salted_df: DataFrame) -> DataFrame:
        """Repartition by key and salt, targeting at most about `ROWS_PER_TASK` rows per task and full waves of tasks.

        By default, Spark creates a fixed number of shuffle partitions and coalesces them by compressed size. Highly
        compressible rows are many times larger in memory, so those partitions spill on large tables.
        """
        min_partitions = self._counted.count() / self._counted_share / ROWS_PER_TASK
        if min_partitions <= 1:
            return salted_df.repartition(*self.keys, "_slice")
        parallelism = salted_df.sparkSession.sparkContext.defaultParallelism
        return salted_df.repartition(
            math.ceil(min_partitions / parallelism) * parallelism, *self.keys, "_slice"
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row to all its key's salt buckets (`_slice`). Only hot keys get a bucket count (`_slices`)."""
        all_salts = F.explode(F.sequence(F.lit(0), self._count - 1))
        with_counts_df = df.join(self.hot, self._is_hot & present(*self.keys), "left")
        return with_counts_df.withColumn("_slice", all_salts).drop("_hot")


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
    counted_in: DataFrame | None = None,
    counted_share: float = 1.0,
    within: SaltingPlan | None = None,
    keep_packed: bool = False,
) -> DataFrame:
    """Join skewed facts to a lookup table by salting the hot keys. Supports inner, left, right, semi and anti joins.

    Each key with more than about `rows_per_slice` fact rows is split into salt buckets by a hash of `spread_by`, and
    only those keys' lookup rows are replicated to every bucket. Hot keys are detected eagerly from a sample of the key
    columns; the sample affects only the work distribution, never the result. If `facts` is expensive to compute, pass
    the source table of its keys as `counted_in`, or a subset of that table along with its fraction as `counted_share`.

    A right join and a subsequent join on a subset of its keys can share one shuffle if both receive that subset's
    salting plan as `within`. Rows keep their `_slice` between the joins, unless the first has hot keys of its own.
    The joins also share one sort if the first sets `keep_packed`, leaving its lookup rows in an array for the second to
    explode. Spark loses the output ordering on explode, and would otherwise re-sort the full-width joined rows.
    """
    keys = list(keys)
    if within and within.keys == keys and "_slice" in facts.columns:
        plan, salted_df = within, facts
    else:
        plan = SaltingPlan(
            facts if counted_in is None else counted_in,
            keys,
            rows_per_slice,
            counted_share,
        )
        if (
            within
            and how == "right"
            and set(within.keys) < set(keys)
            and plan.hot.isEmpty()
        ):
            packed_df = _salted_right_join(within, facts, lookup, keys)
            return packed_df if keep_packed else _explode_partners(packed_df)
        salted_df = plan.deal(facts, spread_by)
    joined_df = salted_df.withColumn("_found", F.lit(True)).join(
        plan.copy(lookup), [*keys, "_slice"], how
    )
    if how == "right":
        # A hot key always has fact rows, so drop lookup replicas that only lack a match in their own salt bucket.
        joined_df = joined_df.where(F.isnotnull("_found") | F.isnull("_slices"))
    return _explode_partners(joined_df.drop("_slice", "_slices", "_found"))


def _salted_right_join(
    plan: SaltingPlan, facts: DataFrame, lookup: DataFrame, keys: list[str]
) -> DataFrame:
    """Right join, partitioning by a salted subset of the join keys and collecting lookup rows into `_partners`.

    Uses a window because a plain join would shuffle by all the keys. Spark can't prune the lookup's columns.
    """
    partition_cols = [*plan.keys, "_slice"]
    remaining_keys = [key for key in keys if key not in plan.keys]
    packed_lookup_df = lookup.select(
        *keys, F.struct(*lookup.drop(*keys).columns).alias("_row")
    )
    combined_df = facts.where(present(*keys)).unionByName(
        packed_lookup_df, allowMissingColumns=True
    )
    key_window = Window.partitionBy(*partition_cols, *remaining_keys)
    is_fact = F.isnull("_row")
    is_unmatched = ~F.bool_or(is_fact).over(key_window)
    lookup_rows = F.when(is_fact, F.collect_list("_row").over(key_window)).when(
        is_unmatched, F.array("_row")
    )
    partitioned_df = plan.gather(plan.deal(combined_df, remaining_keys))
    return partitioned_df.withColumn("_partners", lookup_rows).drop("_row")


def _explode_partners(df: DataFrame) -> DataFrame:
    """Explode `_partners` into one row per struct, with its fields as columns. No-op if the column is absent."""
    if "_partners" not in df.columns:
        return df
    return df.select(
        *(F.inline(name) if name == "_partners" else name for name in df.columns)
    )


def join_on_nullable_key(
    df: DataFrame,
    foreign_key: ColumnOrName,
    lookup: DataFrame,
    spread_by: Sequence[str],
    same: Sequence[str] = (),
) -> DataFrame:
    """Left join `lookup` where its `id` equals `foreign_key` and the `same` columns match.

    Optional foreign keys are often mostly null, and a plain left join would shuffle all those rows to one partition.
    Here they are distributed by a hash of `spread_by` and remain unmatched.
    """
    foreign_key = as_column(foreign_key)
    join_keys = {
        "id": F.coalesce(foreign_key, F.xxhash64(*spread_by)),
        **{name: F.col(name) for name in same},
    }
    aliases = {name: f"_{name}" for name in join_keys}
    join_condition = foreign_key.isNotNull() & all_of(
        expr == F.col(aliases[name]) for name, expr in join_keys.items()
    )
    return df.join(lookup.withColumnsRenamed(aliases), join_condition, "left").drop(
        *aliases.values()
    )


def find_colocated_occupants(
    seeds: DataFrame,
    occupancy: DataFrame,
    join_keys: Sequence[str],
    occupant_col: str,
    block_size: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Join each distinct seed to every occupant at the same location and time.

    High-occupancy locations cause join fan-out that AQE can't predict, so they are split into blocks by salting.
    """
    return salted_join(
        occupancy,
        seeds.distinct(),
        join_keys,
        [occupant_col],
        rows_per_slice=block_size,
    )


def find_coverage_gaps(
    required_df: DataFrame, feed_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the required rows that have no match in the feed."""
    return required_df.join(feed_df.select(*on).distinct(), list(on), "left_anti")


def find_conflicting_pairs(
    df: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    members_per_block: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Return pairs of members (`first` < `second`) that share a group expected to have only one member.

    Single-member groups are filtered out before the self-join. Large groups are split into blocks, and each pair of
    blocks forms its own join key, which distributes the pairs across tasks.
    """
    group_cols = list(group_cols)
    members_df = df.select(*group_cols, member_col).distinct()
    group_sizes_df = members_df.groupBy(*group_cols).count().where(F.col("count") > 1)
    conflicts_df = salted_join(
        members_df,
        group_sizes_df,
        group_cols,
        [member_col],
        rows_per_slice=members_per_block,
        counted_in=df,
    )

    num_blocks = F.ceil(F.col("count") / members_per_block)
    block_id = F.pmod(F.xxhash64(member_col), num_blocks)
    all_block_ids = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    left_df = conflicts_df.select(
        *group_cols,
        F.col(member_col).alias("first"),
        block_id.alias("_row"),
        all_block_ids.alias("_column"),
    )
    right_df = conflicts_df.select(
        *group_cols,
        F.col(member_col).alias("second"),
        all_block_ids.alias("_row"),
        block_id.alias("_column"),
    )
    pairs_df = left_df.join(right_df, [*group_cols, "_row", "_column"]).where(
        F.col("first") < F.col("second")
    )
    return pairs_df.select(*group_cols, "first", "second")
