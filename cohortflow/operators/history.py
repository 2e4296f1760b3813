"""Build each record's version history (SCD Type 2) from a change log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_version_history(
    updates: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    time_col: str,
    tie_breakers: Sequence[str],
) -> DataFrame:
    """Return the updates that create a record or change its `value_cols`, with a 1-based `version` and `valid_to`.

    Updates are ordered by `time_col` (nulls first), then by `tie_breakers`. Value comparison is null-safe. `valid_to`
    is the time of the next version. To avoid sorting all of a record's updates in one task, they are compared within
    hourly partitions, and the per-record window processes only one summary row per hour.
    """
    tracked_values = F.struct(*value_cols)
    hour_key = [*keys, "_hour"]
    hour_window = Window.partitionBy(*hour_key).orderBy(time_col, *tie_breakers)
    # Wrap the hour in a struct so that it works as a join key even when the time is null.
    bucketed_df = updates.withColumn(
        "_hour",
        F.struct(
            F.col(time_col).cast("date").alias("day"), F.hour(time_col).alias("hour")
        ),
    )
    changes_df = (
        bucketed_df.withColumn(
            "_differs",
            ~tracked_values.eqNullSafe(F.lag(tracked_values).over(hour_window)),
        )
        .where("_differs")
        .withColumn("_step", F.row_number().over(hour_window))
    )

    hourly_summary_df = changes_df.groupBy(*hour_key).agg(
        F.min_by(tracked_values, "_step").alias("_first"),
        F.max_by(tracked_values, "_step").alias("_last"),
        F.max("_step").alias("_steps"),
    )
    record_window = Window.partitionBy(*keys).orderBy("_hour")
    duplicate_flag = (
        F.col("_first").eqNullSafe(F.lag("_last").over(record_window)).cast("int")
    )
    version_offset = F.sum(F.col("_steps") - F.col("_repeats")).over(
        record_window
    ) - F.col("_steps")
    offsets_df = hourly_summary_df.withColumn("_repeats", duplicate_flag).select(
        *hour_key, "_repeats", version_offset.alias("_offset")
    )
    versions_df = (
        changes_df.join(offsets_df, hour_key)
        .where(F.col("_step") > F.col("_repeats"))
        .select(
            *updates.columns,
            (F.col("_offset") + F.col("_step")).cast("int").alias("version")
        )
    )
    next_versions_df = versions_df.select(
        *keys,
        (F.col("version") - 1).alias("version"),
        F.col(time_col).alias("valid_to")
    )
    return versions_df.join(next_versions_df, [*keys, "version"], "left")
