"""Registry of built-in queries, keyed by name, for the CLI and SQL users."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortflow.plans.academic import queries as academic
from cohortflow.plans.attendance import queries as attendance
from cohortflow.plans.families import queries as families
from cohortflow.plans.lms import queries as lms
from cohortflow.plans.records import queries as records
from cohortflow.plans.reliefs import queries as reliefs
from cohortflow.plans.tracing import queries as tracing
from cohortflow.plans.wellbeing import queries as wellbeing
from cohortflow.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        academic,
        wellbeing,
        attendance,
        tracing,
        reliefs,
        lms,
        families,
        records,
        streaming,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
}


def register_views(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Register each named query as a temporary view with the same name."""
    for name in names:
        QUERIES[name](spark, data_dir).createOrReplaceTempView(name)
