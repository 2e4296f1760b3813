"""Helpers for order-insensitive result comparison and query plan inspection."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from cohortflow.sources.schemas import TABLE_SCHEMAS
from tests.brute_force import add_parsed_xml

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "BLOB": "binary",
}


def open_tables(data_dir: str):
    """Open a DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    add_parsed_xml(connection)
    return connection


def _row_sort_key(row: Sequence) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        (type(value).__name__, 0 if value is None else value) for value in floats_last
    ]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_row_sort_key)


def _same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _assert_same_in_order(actual: list[tuple], expected: list[tuple]) -> None:
    for left, right in zip(actual, expected):
        rows_match = left == right or (
            len(left) == len(right) and all(map(_same_value, left, right))
        )
        assert (
            rows_match
        ), f"got {left}, expected {right} (of {len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}: {(actual + expected)[-1]} ..."


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that two multisets of rows are equal, comparing doubles with a tolerance of 1e-9."""
    actual_rows, expected_rows = (
        (
            collect_sorted(rows)
            if isinstance(rows, DataFrame)
            else sorted(map(tuple, rows), key=_row_sort_key)
        )
        for rows in (actual, expected)
    )
    _assert_same_in_order(actual_rows, expected_rows)


def assert_matches_sql(actual: DataFrame, connection, sql: str) -> int:
    """Assert that column names, types and rows match a DuckDB query, and return the row count."""
    connection.execute(f"CREATE OR REPLACE TABLE expected AS {sql}")
    expected = connection.sql("FROM expected")
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, expected_types))

    connection.register("actual", actual.toArrow())
    order_by = ", ".join(
        f'"{name}"'
        for name, dtype in sorted(
            actual.dtypes, key=lambda column: column[1] == "double"
        )
    )
    actual_rows, expected_rows = (
        connection.sql(f"FROM {table} ORDER BY {order_by}").fetchall()
        for table in ("actual", "expected")
    )
    _assert_same_in_order(actual_rows, expected_rows)
    return len(expected_rows)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def record_plans(spark: SparkSession, monkeypatch) -> list[str]:
    """Return a list that accumulates the physical plan of every checkpoint and CSV or Parquet write while patched."""
    plans = []

    def patch_method(cls, method, get_df):
        original = getattr(cls, method)

        def wrapper(self, *args, **kwargs):
            plans.append(physical_plan(get_df(self)))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method, wrapper)

    patch_method(type(spark.range(0)), "checkpoint", lambda df: df)
    for method in ("csv", "parquet"):
        patch_method(DataFrameWriter, method, lambda writer: writer._df)
    return plans


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, or 0 if the DataFrame is empty."""
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes) if partition_sizes else 0.0


def collect_shuffle_stats(df: DataFrame) -> list[tuple[set[str], int]]:
    """Execute the query and return each shuffle's columns and row count. Adaptive query execution must be disabled."""
    df.collect()
    stats = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            stats.append(
                (
                    set(node.schema().fieldNames()),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
            )
    return stats
