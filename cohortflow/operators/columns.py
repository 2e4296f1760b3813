"""Helpers for adding columns to DataFrames and unioning DataFrames by column name."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed text, evaluating each only once per row.

    The optimiser inlines a regular derived column into every filter and lambda that references it, so it is evaluated
    many times per row. It can't inline through a generator, so the columns are emitted by a single-row generator.
    """
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(columns_struct)))


def union_with_label(
    label_col: str, dfs_by_label: Mapping[object, DataFrame]
) -> DataFrame:
    """Union DataFrames by name, storing each one's mapping key in `label_col`. Missing columns are filled with null."""
    labelled_dfs = (
        df.withColumn(label_col, F.lit(label)) for label, df in dfs_by_label.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
