import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow.operators import regression, series, statistics
from tests.builders import parse_decimals
from tests.comparison import assert_same_rows, collect_sorted

POINT_SCHEMA = "key int, x int, y decimal(16,2)"


def make_points(key, *values):
    return [
        (key, x, None if y is None else Decimal(y))
        for x, y in enumerate(values, start=1)
    ]


def test_linear_model_sums_and_coefficients(frame):
    model = regression.linear_model(
        frame(POINT_SCHEMA, make_points(1, 2, 4, 5, 4, 5, None)), ["key"], "x", "y"
    )
    assert collect_sorted(model) == [
        (1, 5, *parse_decimals("3 4 15 20 55 86 66 2.20 0.60 0.77"))
    ]


def test_degenerate_groups_do_not_affect_other_groups(frame):
    points = (
        make_points(1, 5, 5, 5)
        + make_points(2, 7)
        + make_points(3, None)
        + make_points(4, 10**13, 1)
        + make_points(None, 1, 2)
    )
    models = regression.linear_model(frame(POINT_SCHEMA, points), ["key"], "x", "y")
    assert_same_rows(
        models.select("key", "alpha", "beta", "rho"),
        [
            (1, *parse_decimals("5 0 -")),
            (2, *parse_decimals("- - -")),
            (4, *parse_decimals("19999999999999 -9999999999999 -1")),
            (None, *parse_decimals("0 1 1")),
        ],
    )


def test_large_values_are_included_and_only_overflowing_outputs_are_null(frame):
    outlier_points = [(1, 1, 1), (1, 2, 2), (1, 3, 2 * 10**14)]
    epoch_second_points = [(2, 1_662_561_600 + step, 7 + 3 * step) for step in range(5)]
    epoch_nanosecond_points = [
        (3, (1_662_561_600 + step) * 10**9, 2 * step * 10**9) for step in range(5)
    ]
    points = frame(
        "key int, x bigint, y bigint",
        outlier_points + epoch_second_points + epoch_nanosecond_points,
    )
    models = regression.linear_model(points, ["key"], "x", "y")
    assert collect_sorted(models, "key", "n", "sum_x2", "alpha", "beta", "rho") == [
        (1, 3, *parse_decimals("14 - 99999999999999.5 0.87")),
        (2, 5, *parse_decimals("- -4987684793 3 1")),
        (3, 5, *parse_decimals("- - 2 1")),
    ]


def test_negligible_x_variance_gives_null_coefficients_at_any_y_scale(frame):
    scales = [Decimal(10) ** power for power in (0, 9, 13, 20)]
    points = [
        (key, Decimal(x), scale * y)
        for key, scale in enumerate(scales)
        for x, y in (("-0.01", 1), ("0.01", 2))
    ]
    models = regression.linear_model(
        frame("key int, x decimal(30,2), y decimal(30,2)", points), ["key"], "x", "y"
    )
    assert collect_sorted(models, "alpha", "beta", "rho") == [(None, None, None)] * len(
        scales
    )


def test_packed_and_grouped_fits_match_regardless_of_row_order(frame):
    rng = random.Random(2)
    points = [
        (key, x, Decimal(rng.randint(-5000, 10000)).scaleb(-2))
        for key in range(200)
        for x in rng.sample(range(1, 30), rng.randint(1, 12))
    ]
    grouped_models = regression.linear_model(
        frame(POINT_SCHEMA, points), ["key"], "x", "y"
    )
    packed = series.pack_series(
        frame(POINT_SCHEMA, points[::-1]).repartition(5), ["key"], "x", "y"
    )
    packed_models = regression.fit_series(packed.withColumn("train", F.col("points")))
    assert_same_rows(packed_models.select(grouped_models.columns), grouped_models)


def test_holdout_point_is_scored_by_model_fitted_on_earlier_points(frame):
    history = (70, 72, 71, 73, 72, 74)
    points = (
        make_points(1, *history, 50)
        + make_points(2, *history, "77.31")
        + make_points(3, *history, "77.32")
    )
    too_short = make_points(4, *history, 70)[1:]
    no_target = make_points(5, *history, None)
    null_history = make_points(6, *[None] * 6, 70)
    packed = series.pack_series(
        frame(POINT_SCHEMA, points + too_short + no_target + null_history),
        ["key"],
        "x",
        "y",
    )
    fitted = regression.fit_series(
        series.holdout_latest(
            series.filter_eligible_series(packed, min_points=7, target=7)
        )
    )
    scored = regression.add_prediction_interval(fitted, "target.x", 2.58).select(
        "key",
        "alpha",
        "beta",
        "rho",
        "se_estimate",
        "predicted",
        "se_prediction",
        "interval_low",
        "interval_high",
        regression.margin_flag("target.y"),
    )
    model = parse_decimals("69.80 0.63 0.83 0.88 74.21 1.20 71.11 77.31")
    assert_same_rows(
        scored,
        [(1, *model, "LOW"), (2, *model, None), (3, *model, "HIGH"), (6, *[None] * 9)],
    )


def test_densify_periods_fills_missing_periods_with_null(frame):
    packed = series.pack_series(
        frame("key int, x int, y int", [(1, 4, 40), (1, 2, 20)]), ["key"], "x", "y"
    )
    assert collect_sorted(series.densify_periods(packed, 1, 4), "x", "point.y") == [
        (1, None),
        (2, 20),
        (3, None),
        (4, 40),
    ]


def test_unrounded_model_matches_numpy(frame):
    x, y = np.random.default_rng(3).normal(500, 60, (2, 50))
    points = [(1, *point) for point in zip(x.tolist(), y.tolist())] + [
        (2, 0.1, 1.0),
        (2, 0.1, 2.0),
        (2, 3.0, None),
    ]
    beta, alpha = np.polyfit(x, y, 1).tolist()
    assert_same_rows(
        regression.fit_unrounded_model(
            frame("key int, x double, y double", points), ["key"], "x", "y"
        ),
        [
            (1, 50, alpha, beta, float(np.corrcoef(x, y)[0, 1])),
            (2, 2, None, None, None),
        ],
    )


def test_leave_one_out_matches_refitting_without_subject(frame):
    rng = random.Random(4)
    points = [
        (1, subject // 2, rng.gauss(0, 1), rng.gauss(60, 9)) for subject in range(1, 14)
    ]
    df = frame(
        "key int, subject int, x double, y double",
        [*points, (2, 20, 1.0, 5.0), (None, 21, 1.0, 5.0)],
    )
    columns = [
        "subject",
        "x",
        "n",
        "alpha",
        "beta",
        "predicted",
        "interval_low",
        "interval_high",
        "margin_flag",
    ]
    scored = collect_sorted(
        regression.score_leave_one_out(df, ["key"], "subject", "x", "y", 1.96), *columns
    )
    for subject in (0, 3, 20, 21):
        refitted = regression.score_against_group(
            df, ["key"], "x", "y", 1.96, train=F.col("subject") != subject
        )
        expected = refitted.where(F.col("subject") == subject).select(columns)
        assert_same_rows([row for row in scored if row[0] == subject], expected)


def test_prediction_interval_is_null_when_x_is_constant(frame):
    df = frame(
        "key int, x double, y double", [(1, 0.33, y) for y in (50.0, 60.0, 70.0, 80.0)]
    )
    assert set(
        collect_sorted(
            regression.score_against_group(df, ["key"], "x", "y", 1.96), "interval_low"
        )
    ) == {(None,)}


@pytest.mark.parametrize(("weight", "bounds"), [(1, "0.05 0.95"), (7, "0 1")])
def test_percentile_flags_apply_frequency_weights(weight, bounds, frame):
    slopes = frame(
        "kind string, beta decimal(16,2)",
        [("a", beta) for beta in parse_decimals("0 1 -")] + [("b", None)],
    )
    flagged = statistics.add_percentile_flags(
        slopes, ["kind"], "beta", 0.05, 0.95, "flag", weight
    )
    expected = [
        ("a", beta, *parse_decimals(bounds), flag)
        for beta, flag in zip(parse_decimals("0 1 -"), ("LOW", "HIGH", None))
    ]
    assert_same_rows(flagged, [*expected, ("b", None, None, None, None)])


def test_zscores_use_population_standard_deviation(frame):
    scores = [
        (1, 400.0),
        (1, 600.0),
        (1, None),
        (2, 0.1),
        (2, 0.1),
        (2, 0.1),
        (None, 1.0),
        (None, 2.0),
    ]
    standardised = statistics.add_group_zscores(
        frame("level int, score double", scores),
        z=statistics.ZScore("score", "level", "level"),
    )
    assert_same_rows(
        standardised, [(*row, z) for row, z in zip(scores, [-1.0, 1.0, *[None] * 6])]
    )


def test_latest_period_average_does_not_fall_back_to_earlier_period(frame):
    scores = [
        (1, 2020, 10),
        (1, 2021, None),
        (2, 2021, 10),
        (2, 2021, 11),
        (2, None, 99),
        (3, None, 5),
    ]
    df = frame("id int, year int, score int", scores)
    latest = statistics.latest_period_average(df, ["id"], "year", "score")
    assert collect_sorted(latest) == [(1, 2021, 1, None), (2, 2021, 2, 10.5)]
