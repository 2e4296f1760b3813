"""Operators for many short, regular time series, stored as one row per series.

A packed series stores its `points` as an array of structs, with the period number as `x` and the value as `y`. The
array size is bounded by the requested period range. Packing takes one shuffle; filtering, model fitting and gap
filling are then row-level operations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_series(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_col: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Collect each key's rows into a sorted `points` array. Expects at most one row per key and period."""
    point = F.struct(F.col(period_col).alias("x"), F.col(value_col).alias("y"), *carry)
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(point)).alias("points"))


def filter_eligible_series(
    series: DataFrame, min_points: int, target: int
) -> DataFrame:
    """Keep series that end with a non-null value in period `target` and have `min_points` or more, counting nulls."""
    last_point = F.element_at("points", -1)
    return series.where(
        (F.size("points") >= min_points)
        & (last_point["x"] == target)
        & last_point["y"].isNotNull()
    )


def _non_null_points(points: Column) -> Column:
    return F.filter(points, lambda point: point["y"].isNotNull())


def holdout_latest(series: DataFrame) -> DataFrame:
    """Hold out the last point as `target` and add the preceding non-null points as `train`."""
    prior_points = F.slice("points", 1, F.size("points") - 1)
    return series.withColumns(
        {"target": F.element_at("points", -1), "train": _non_null_points(prior_points)}
    )


def holdout_expanding_window(series: DataFrame, min_points: int) -> DataFrame:
    """Build an expanding-window `train`/`target` split for every period in which the series was eligible."""
    targets = series.select("*", F.posexplode("points").alias("_earlier", "target"))
    eligible = targets.where(
        (F.col("_earlier") + 1 >= min_points) & F.col("target.y").isNotNull()
    )
    return eligible.withColumn(
        "train", _non_null_points(F.slice("points", 1, F.col("_earlier")))
    ).drop("_earlier", "points")


def densify_periods(series: DataFrame, start: int, end: int) -> DataFrame:
    """Explode each series into one row per period `x` from `start` to `end`; missing periods get a null `point`."""
    points_by_period = F.map_from_arrays(F.col("points.x"), F.col("points"))
    periods = series.withColumn("points", points_by_period).withColumn(
        "x", F.explode(F.sequence(F.lit(start), F.lit(end)))
    )
    return periods.withColumn("point", F.try_element_at("points", "x")).drop("points")
