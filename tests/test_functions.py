import random
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortflow.functions import dates, logic, numeric, text
from cohortflow.operators.text import split_to_rows
from tests import builders
from tests.brute_force import round_to_two_decimals
from tests.builders import parse_decimals
from tests.comparison import assert_same_rows


@pytest.fixture
def check(frame):
    """Return a helper that checks a one-argument expression against a mapping of inputs to expected results."""

    def assert_expression_results(expression, input_type, expected):
        input_df = frame(f"given {input_type}", [(value,) for value in expected])
        assert dict(input_df.select("given", expression("given")).collect()) == expected

    return assert_expression_results


def test_fixed_ratio_rounds_exact_quotient(frame):
    rng = random.Random(1)
    pairs = [
        (rng.randint(-(10**6), 10**6), rng.choice([8, -8, 200, 7, 10**7 + 1]))
        for _ in range(500)
    ]
    pairs += [(1, 200), (-1, 200), (49_999_999_999, 10**13), (0, 5)]
    ratios = frame("n bigint, d bigint", [*pairs, (1, 0), (None, 3)]).select(
        "n", "d", numeric.fixed_ratio("n", "d")
    )
    expected = [(n, d, round_to_two_decimals(Fraction(n, d))) for n, d in pairs]
    assert_same_rows(ratios, [*expected, (1, 0, None), (None, 3, None)])


def test_fixed_from_double_rounds_near_ties_away_from_zero(check):
    inputs = [1.005, -1.005, 0.15 * 2.3, 0.34499999, float("inf"), None]
    check(
        numeric.fixed_from_double,
        "double",
        dict(zip(inputs, parse_decimals("1.01 -1.01 0.35 0.34 - -"))),
    )


def test_composite_score_averages_non_null_values(frame):
    scores = frame("a double, b double", [(1.0, 2.0), (None, -1.0), (None, None)])
    assert_same_rows(
        scores.select(numeric.composite_score("a", "b")), [(1.5,), (-1.0,), (0.0,)]
    )


@pytest.mark.parametrize(
    ("probability", "freedom", "quantile"),
    [
        (0.995, 1, 63.657),
        (0.995, 2, 9.925),
        (0.995, 4, 4.604),
        (0.975, 9, 2.262),
        (0.975, 120, 1.980),
        (0.5, 3, 0),
    ],
)
def test_t_quantile_matches_reference_values(probability, freedom, quantile):
    assert numeric.t_quantile(probability, freedom) == pytest.approx(quantile, abs=5e-4)


def test_code_in_ignores_only_case_and_trailing_spaces(check):
    check(
        lambda c: text.code_in(c, "LEF"),
        "string",
        {"lef  ": True, " LEF": False, "LEF\t": False, None: None},
    )


def test_code_like_treats_only_percent_as_wildcard(check):
    check(
        lambda c: text.code_like(c, "%_D0%", "a\\b"),
        "string",
        {"h_d0 ": True, "HXD0": False, "A\\B": True},
    )


def test_whole_number_accepts_only_ascii_digits(check):
    invalid_inputs = dict.fromkeys(
        ["", " 1", "1 ", "1\n", "-1", "+1", "1.0", "١", "9" * 19, None]
    )
    check(
        text.whole_number, "string", {"007": 7, "9" * 18: 10**18 - 1, **invalid_inputs}
    )


def test_collect_name_list_formats_sorted_distinct_names(frame):
    groups = {
        1: ["Ann"],
        2: ["Bo", " Ann "],
        3: ["Cy", "Ann", "Bo", "Ann"],
        4: ["", "  ", None],
        5: ["bo", "Bo, Jr"],
    }
    names = frame(
        "key int, name string",
        [(key, name) for key, members in groups.items() for name in members],
    )
    name_lists = dict(
        names.groupBy("key").agg(text.collect_name_list("name")).collect()
    )
    assert name_lists == {
        1: "Ann",
        2: "Ann and Bo",
        3: "Ann, Bo and Cy",
        4: None,
        5: "Bo, Jr and bo",
    }


def test_first_match_uses_first_matching_rule(check):
    def classify_size(column):
        return logic.first_match(
            [(F.col(column) > 9, "large"), (F.col(column) > 0, "small")], "none"
        )

    check(classify_size, "int", {10: "large", 1: "small", 0: "none", None: "none"})


def test_decodes_and_encodes_period_codes(check):
    check(
        dates.decode_period,
        "string",
        {"tg ": 1, "0": 1, "07 ": 8, "100": None, " 1": None, "": None, None: None},
    )
    check(dates.encode_period, "int", {1: "TG", 2: "1", 0: "-1", None: None})


def test_date_and_timestamp_parsing_is_strict(check):
    invalid_dates = dict.fromkeys(
        ["2022-02-30", "2022-9-07", "2022-09-07T", "0000-01-01", "7/09/2022"]
    )
    check(
        dates.parse_date, "string", {"2020-02-29": date(2020, 2, 29), **invalid_dates}
    )
    # The session's time zone skips this minute when daylight saving starts.
    dst_gap = {"2022-10-02 02:15:00": datetime(2022, 10, 2, 2, 15)}
    check(
        dates.parse_timestamp,
        "string",
        {**dst_gap, "2022-09-07 24:00:00": None, "2022-09-07 07:05": None},
    )


def test_twelve_hour_labels(check):
    day = datetime(2022, 9, 7)
    labels = {
        day: "12:00_AM",
        day.replace(hour=12, minute=8): "12:08_PM",
        day.replace(hour=16, minute=10): "04:10_PM",
    }
    check(dates.twelve_hour_label, "timestamp_ntz", {**labels, None: None})


def test_calendar_columns_match_python_helpers(frame):
    days = [date(2021, 12, 25) + timedelta(days=offset) for offset in range(380)]
    for row in (
        frame("day date", [(day,) for day in days])
        .withColumns(dates.calendar_columns("day"))
        .collect()
    ):
        assert (row.file_year, row.file_semester) == dates.get_semester(row.day)
        assert (
            row.previous_year,
            row.previous_semester,
        ) == dates.get_previous_semester(row.day)
        assert (row.completed_year, row.completed_term) == dates.last_completed_term(
            row.day
        )
        assert row.day_number == row.day.isoweekday() % 7
    assert dates.last_completed_term(date(2022, 4, 30)) == (2021, 4)
    assert dates.add_months(date(2022, 8, 31), -6) == date(2022, 2, 28)


_EDGE_CASE_CHARS = "ab.|\\E&< \n😀"


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(st.text(_EDGE_CASE_CHARS), min_size=8, max_size=8),
    delimiter=st.text(_EDGE_CASE_CHARS, min_size=1, max_size=2),
)
def test_split_to_rows_matches_str_split(spark, texts, delimiter):
    texts = [*texts, "", delimiter * 3]
    df = builders.frame(spark, "id int, body string", [*enumerate(texts), (-1, None)])
    expected = [
        (key, *token)
        for key, body in enumerate(texts)
        for token in enumerate(body.split(delimiter), start=1)
    ]
    assert_same_rows(split_to_rows(df, "body", delimiter), expected)


@pytest.mark.parametrize("delimiter", ["", "x" * 51])
def test_split_to_rows_rejects_invalid_delimiter_length(delimiter, frame):
    with pytest.raises(ValueError):
        split_to_rows(frame("body string", []), "body", delimiter)
