import math
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest

from cohortflow.operators import selection
from cohortflow.operators.statistics import exact_percentiles
from cohortflow.plans.academic.standing import class_standing_flags
from tests.builders import term_grades
from tests.comparison import assert_same_rows, collect_sorted

QUANTILES = {
    "least": 0,
    "low": 0.05,
    "median": 0.5,
    "odd": 1 / 3,
    "high": 0.999,
    "most": 1,
}


def test_percentiles_of_doubles_match_numpy_exactly_in_bounded_passes(
    spark, intermediate_plans
):
    rng = np.random.default_rng(1)
    groups = {
        "normal": rng.normal(size=20_000),
        "wild": rng.choice([-1, 1], 3_000) * 10 ** rng.uniform(-320, 300, 3_000),
        "neighbours": np.append(1 + np.arange(3_000) * 2.0**-52, [1.001, 1e300]),
        "ties": rng.choice([-0.0, 0.0, 0.1, 0.1000001], 5_000),
        "pair": np.array([0.001, 0.003]),
        None: np.array([7.0]),
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values.tolist(), None, math.nan]
    ]
    df = spark.createDataFrame(
        pa.table(list(zip(*rows, ("blank", None))), ["key", "value"])
    ).repartition(5)
    result_df = selection.select_percentiles(df, ["key"], "value", QUANTILES)
    expected = {
        name: np.quantile(values, list(QUANTILES.values())).tolist()
        for name, values in groups.items()
    }
    assert {name: values for name, *values in result_df.collect()} == expected
    assert len(intermediate_plans) <= 7


def test_percentiles_handle_bigints_decimals_weights_and_empty_input(frame):
    bigints = [2**62 + i * 4096 for i in range(40)] + [-(2**63), 2**63 - 1]
    near_equal_decimals = [Decimal(i).scaleb(-25) + 1 for i in range(len(bigints))]
    df = frame("whole bigint, fine decimal(38,30)", zip(bigints, near_equal_decimals))
    result_df = selection.select_percentiles(
        df, [], "whole", {"third": 1 / 3, "high": 0.9}, weight=3, buckets=4
    )
    assert collect_sorted(result_df) == [
        tuple(np.quantile(np.array(bigints * 3, float), [1 / 3, 0.9]))
    ]
    assert collect_sorted(exact_percentiles(df, [], "fine", {"median": 0.5})) == [
        (1.0,)
    ]
    assert selection.select_percentiles(df.limit(0), [], "whole", QUANTILES).isEmpty()


def test_large_group_uses_partial_aggregation(spark, intermediate_plans):
    df = spark.range(2_000_001, numPartitions=8).selectExpr(
        "'all' AS key", "sqrt(id) AS value"
    )
    assert collect_sorted(
        selection.select_percentiles(df, ["key"], "value", {"median": 0.5})
    ) == [("all", 1000.0)]
    # Rows are aggregated into buckets before any sort or window operation.
    assert all(
        "partial_count" in plan.rpartition("Window")[2]
        for plan in intermediate_plans
        if "Window" in plan
    )


def test_standings_are_relative_to_class_with_configurable_thresholds(school_of):
    school = school_of(
        **term_grades({1: "E- - C", 2: "E- - C", 3: "E- - A+", 4: "E- - E-"})
    )
    flags = class_standing_flags(school, 0.25, 0.9).select(
        "student_id", "ratio", "low_cut", "high_cut", "flag"
    )
    assert_same_rows(flags, [(3, 2.0, 0.75, 1.7, "HIGH"), (4, 0.0, 0.75, 1.7, "LOW")])
    with pytest.raises(ValueError):
        class_standing_flags(school, 0.9, 0.1)
