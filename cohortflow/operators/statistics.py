"""Grouped statistics.

Cohorts are few and large, so window functions never run over the raw rows. Each operator aggregates first, computes
on the small summary and joins the result back.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.logic import all_of, present
from cohortflow.functions.numeric import decimal_literal, exact_mean, to_fixed_decimal
from cohortflow.operators.joins import broadcast_if_small
from cohortflow.operators.selection import select_percentiles

# Relative tolerance: a deviation below this fraction of the values' magnitude is rounding error and counts as zero.
_ZERO_DEVIATION = 1e-11


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
    weight: int = 1,
) -> DataFrame:
    """Compute interpolated percentiles of a numeric column per group, counting each row `weight` times.

    Decimal columns with scale 2 keep that scale and use a single-pass histogram, whose size depends on the value range
    rather than the row count. Other types fall back to `select_percentiles`, which returns doubles.
    """
    if getattr(df.schema[value_col].dataType, "scale", None) != 2:
        return select_percentiles(df, group_cols, value_col, percentiles, weight)
    histogram = (
        df.where(present(value_col))
        .groupBy(*group_cols, value_col)
        .agg((F.count("*") * weight).alias("_count"))
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "_upto": F.sum("_count").over(group_window.orderBy(value_col)),
            "_total": F.sum("_count").over(group_window),
        }
    )

    def interpolate(fraction: float) -> Column:
        position = decimal_literal(fraction) * (F.col("_total") - 1)
        lower = F.min(F.when(F.col("_upto") > F.floor(position), F.col(value_col)))
        upper = F.min(F.when(F.col("_upto") > F.ceil(position), F.col(value_col)))
        return to_fixed_decimal(lower + (upper - lower) * F.min(position % 1))

    return cumulative.groupBy(*group_cols).agg(
        *(interpolate(fraction).alias(name) for name, fraction in percentiles.items())
    )


def add_percentile_flags(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    low: float,
    high: float,
    flag: str,
    weight: int = 1,
) -> DataFrame:
    """Add each group's percentiles as `<value_col>_low` and `<value_col>_high`, and flag values at or beyond them."""
    if not 0 <= low <= high <= 1:
        raise ValueError("percentiles must satisfy 0 <= low <= high <= 1")
    lower_col = f"{value_col}_low"
    upper_col = f"{value_col}_high"
    bounds = exact_percentiles(
        df, group_cols, value_col, {lower_col: low, upper_col: high}, weight
    )
    label = F.when(F.col(value_col) <= F.col(lower_col), "LOW").when(
        F.col(value_col) >= F.col(upper_col), "HIGH"
    )
    return df.join(broadcast_if_small(bounds), list(group_cols), "left").withColumn(
        flag, label
    )


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    count: str,
    rank_error: float,
) -> DataFrame:
    """Estimate quantiles to within `rank_error` using one mergeable sketch per group, and add an exact `count`."""
    sketch = F.percentile_approx(
        value_col, list(quantiles.values()), round(1 / rank_error)
    )
    summary = (
        df.where(present(value_col))
        .groupBy(*group_cols)
        .agg(F.count("*").alias(count), sketch.alias("_quantiles"))
    )
    return summary.select(
        *group_cols,
        count,
        *(F.col("_quantiles")[i].alias(name) for i, name in enumerate(quantiles)),
    )


def latest_period_average(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the row count (`entries`) and `average` per `by` group for each key's latest non-null period."""
    period_stats = (
        df.where(present(period_col))
        .groupBy(*keys, *by, period_col)
        .agg(F.count("*").alias("entries"), exact_mean(value_col).alias("average"))
    )
    recency_rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(period_col)))
    return (
        period_stats.withColumn("_recency", recency_rank)
        .where(F.col("_recency") == 1)
        .drop("_recency")
    )


class ZScore(NamedTuple):
    """Specification for standardising `value` by its `centre_by` group's mean and `scale_by` group's RMS deviation.

    Using the same column for both gives the population z-score. Null `centre_by` values form their own group. The
    result is null if `scale_by` is null or its group has zero deviation.
    """

    value: str
    centre_by: str
    scale_by: str


def add_group_zscores(df: DataFrame, **specs: ZScore) -> DataFrame:
    """Add one column per named `ZScore`, computing all group statistics in a single pass."""
    group_cols = list(
        dict.fromkeys(
            column
            for spec in specs.values()
            for column in (spec.centre_by, spec.scale_by)
        )
    )
    group_stats = df.groupBy(*group_cols).agg(
        *(
            F.struct(
                F.count(spec.value).alias("n"),
                F.avg(F.col(spec.value).cast("double")).alias("mean"),
                F.var_pop(spec.value).alias("variance"),
            ).alias(f"_{name}")
            for name, spec in specs.items()
        )
    )
    for name, spec in specs.items():
        group_stats = _standardise_cells(group_stats, f"_{name}", spec)

    group_stats = broadcast_if_small(
        group_stats.withColumnsRenamed({key: f"_cell_{key}" for key in group_cols})
    )
    joined = df.join(
        group_stats,
        all_of(F.col(key).eqNullSafe(F.col(f"_cell_{key}")) for key in group_cols),
    )
    zscores = {
        name: (F.col(spec.value) - F.col(f"_{name}_centre")) / F.col(f"_{name}_scale")
        for name, spec in specs.items()
    }
    return joined.withColumns(zscores).select(*df.columns, *zscores)


def _standardise_cells(
    group_stats: DataFrame, stats_col: str, spec: ZScore
) -> DataFrame:
    n, mean, variance = (F.col(stats_col)[field] for field in ("n", "mean", "variance"))
    centre_window = Window.partitionBy(spec.centre_by)
    scale_window = Window.partitionBy(spec.scale_by)
    centre = F.try_divide(
        F.sum(n * mean).over(centre_window), F.sum(n).over(centre_window)
    )
    delta = mean - F.col(f"{stats_col}_centre")
    scale = F.sqrt(
        F.try_divide(
            F.sum(n * (variance + delta * delta)).over(scale_window),
            F.sum(n).over(scale_window),
        )
    )
    is_valid_scale = F.col(spec.scale_by).isNotNull() & (
        scale > _ZERO_DEVIATION * F.max(F.abs(mean)).over(scale_window)
    )
    return group_stats.withColumn(f"{stats_col}_centre", centre).withColumn(
        f"{stats_col}_scale", F.when(is_valid_scale, scale)
    )
