"""Null-safe predicates and ordered rule evaluation."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate a condition, treating null as false.

    Filter on `~is_true(p)` to drop the rows matching `p`: a plain `~p` would also drop rows where `p` is null.
    """
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def present(*columns: ColumnOrName) -> Column:
    """Return whether all columns are non-null. Unlike `dropna`, this filter is pushed down to Parquet scans."""
    return all_of(map(F.isnotnull, columns))


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the label of the first matching `(condition, label)` rule. Labels can be literals or columns."""
    case_expr = None
    for condition, label in rules:
        case_expr = (
            F.when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def nullify_placeholder_id(person_id: ColumnOrName) -> Column:
    """Replace the placeholder 0 (unassigned) with null in a spouse, address or teacher ID."""
    person_id = as_column(person_id)
    return F.when(person_id != 0, person_id)
