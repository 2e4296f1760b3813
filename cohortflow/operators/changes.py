"""Merge a batch into a table's state. Key matching is null-safe, so a row with a null key is never inserted twice.

Existing rows are pre-filtered with a Bloom filter of the batch's keys before the join, so the shuffle scales with the
batch size rather than the state size. The batch is read twice.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.logic import ColumnOrName, all_of, is_true
from cohortflow.operators.bloom import certainly_not_among, possibly_among


def _key_join_condition(keys: Sequence[str]) -> Column:
    return all_of(F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in keys)


def find_new_rows(batch: DataFrame, state: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows an insert-only merge would add: one per batch key that is missing from the state."""
    deduplicated_df = batch.dropDuplicates(list(keys)).alias("new")
    existing_keys_df = possibly_among(state.select(*keys), batch, keys).alias("old")
    return deduplicated_df.join(
        existing_keys_df, _key_join_condition(keys), "left_anti"
    )


def upsert(
    state: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update: Sequence[str] | None = None,
    age: str | None = None,
) -> DataFrame:
    """Upsert the batch and return the new state, with an `action` of 'inserted', 'updated' or 'kept' on every row.

    Both inputs must have the state's columns and one row per key. For a matched key, the `update` columns (all by
    default) are overwritten with the batch's values, including nulls. If `age` names a delivery time column, a batch
    row older than the stored row changes no values, so batches can arrive out of order.
    """
    old_df = (
        possibly_among(state, batch, keys)
        .withColumn("_present", F.lit(True))
        .alias("old")
    )
    new_df = batch.withColumn("_present", F.lit(True)).alias("new")
    is_insert = F.col("old._present").isNull()
    in_batch = F.col("new._present").isNotNull()
    is_stale = (
        is_true(F.col(f"new.{age}") < F.col(f"old.{age}")) if age else F.lit(False)
    )

    def merge_column(name: str) -> Column:
        use_new_value = (
            in_batch & ~is_stale if update is None or name in update else is_insert
        )
        return (
            F.when(use_new_value, F.col(f"new.{name}"))
            .otherwise(F.col(f"old.{name}"))
            .alias(name)
        )

    action = F.when(is_insert, "inserted").when(in_batch, "updated").otherwise("kept")
    merged_df = old_df.join(new_df, _key_join_condition(keys), "full").select(
        *map(merge_column, state.columns), action.alias("action")
    )
    return merged_df.union(
        certainly_not_among(state, batch, keys).withColumn("action", F.lit("kept"))
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return `value_cols` from the latest row per key. Partial aggregation reduces hot keys before the shuffle."""
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(*keys).agg(latest.alias("last")).select(*keys, "last.*")


def count_actions(changes: DataFrame) -> dict[str, int]:
    """Return the row count for each `action`."""
    return {
        row["action"]: row["count"]
        for row in changes.groupBy("action").count().collect()
    }


def is_expired(date_col: ColumnOrName, as_of: date, retention_days: int) -> Column:
    """Return whether a record is at least `retention_days` days old. Records with a null date never expire."""
    return is_true(F.datediff(F.lit(as_of), date_col) >= retention_days)


def apply_overrides(
    df: DataFrame, additions: DataFrame, removals: DataFrame
) -> DataFrame:
    """Append manual additions, then flag as `removed` every row that matches a removal on the columns of `removals`."""
    removal_flags_df = removals.distinct().withColumn("removed", F.lit(True))
    combined_df = df.unionByName(additions, allowMissingColumns=True)
    return combined_df.join(removal_flags_df, removals.columns, "left").withColumn(
        "removed", is_true("removed")
    )
