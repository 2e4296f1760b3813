"""Check that sketch-based approximate queries match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from cohortflow.catalog import QUERIES
from cohortflow.definitions import build_sql
from cohortflow.plans.attendance.absences import approx_absent_students
from cohortflow.plans.tracing.outbreaks import approx_contact_reach
from tests.comparison import assert_same_rows, collect_sorted


@pytest.mark.parametrize("name", ["absent_students", "contact_reach"])
def test_approx_distinct_counts_are_within_error_bounds(name, spark, data_dir, duck):
    estimates = {
        row[:-1]: row[-1]
        for row in collect_sorted(QUERIES[f"approx_{name}"](spark, data_dir))
    }
    exact_counts = {row[:-1]: row[-1] for row in duck.sql(build_sql(name)).fetchall()}
    assert estimates.keys() == exact_counts.keys()
    errors = [
        (abs(estimates[key] - exact), exact) for key, exact in exact_counts.items()
    ]
    assert all(error <= max(4, 0.15 * exact) for error, exact in errors)
    assert sum(error <= max(2, 0.05 * exact) for error, exact in errors) >= 0.99 * len(
        errors
    )


@pytest.mark.parametrize(
    ("name", "group", "value", "source", "condition", "rank_error"),
    [
        (
            "approx_slope_thresholds",
            "category",
            "beta",
            "linear_model",
            "n >= 7",
            0.005,
        ),
        (
            "approx_grade_percentiles",
            "file_year, term, year_level, category",
            "average_result",
            "term_averages",
            "true",
            0.01,
        ),
    ],
)
def test_approx_quantiles_are_within_rank_error(
    name, group, value, source, condition, rank_error, spark, data_dir, duck
):
    exact = duck.sql(
        f"SELECT {group}, list({value} ORDER BY {value}) FROM ({build_sql(source)}) "
        f"WHERE {condition} AND {value} IS NOT NULL GROUP BY ALL"
    )
    values_by_group = {row[:-1]: row[-1] for row in exact.fetchall()}
    results = collect_sorted(QUERIES[name](spark, data_dir))
    assert len(results) == len(values_by_group)
    for *key, count, low, median, high in results:
        values = values_by_group[tuple(key)]
        assert count == len(values) and low <= median <= high
        for quantile, estimate in ((0.05, low), (0.5, median), (0.95, high)):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + rank_error) * count + 1
            assert bisect_right(values, estimate) >= (quantile - rank_error) * count - 1


def test_totals_count_distinct_students(school_of):
    school = school_of(
        student_years=[{"student_id": 1}],
        absence_events=[
            {
                "student_id": 1,
                "event_type": "AllDayAbsence",
                "event_date": date(2022, 9, 4),
            },
            {
                "student_id": 1,
                "event_type": "alldayabsence ",
                "event_date": date(2022, 9, 5),
            },
            {"student_id": 1, "event_type": "AllDayAbsence", "superseded_by_seq": 2},
            {"student_id": 1, "event_type": None},
            {"student_id": 99, "event_type": "AllDayAbsence"},
        ],
    )
    weeks = [date(2022, 8, 29), date(2022, 9, 5)]
    assert_same_rows(
        approx_absent_students(school),
        [
            *(("campus_week", "North", week, 1, 1) for week in weeks),
            *(("week", None, week, 1, 1) for week in weeks),
            ("campus", "North", None, 2, 1),
            ("all", None, None, 2, 1),
        ],
    )


def test_contact_reach_scales_to_large_class_without_pairwise_join(school_of):
    class_size = 30_000
    school = school_of(
        student_classes=[
            {"student_id": student, "class_code": "ASSEMBLY"}
            for student in range(class_size)
        ]
        + [{"student_id": -1, "class_code": "SOLO"}] * 2
        + [{"student_id": -2, "class_code": "ROOMLESS"}],
        timetable=[
            {"class_code": "ASSEMBLY", "room": "Hall"},
            {"class_code": "SOLO", "room": "Booth"},
            {"class_code": "SOLO", "room": "Booth"},
            {"class_code": "ROOMLESS", "room": " "},
        ],
    )
    reach = {
        row.student_id: (row.places, row.reach)
        for row in approx_contact_reach(school).collect()
    }
    assert reach.pop(-1) == (1, 0)
    assert len(reach) == class_size
    assert all(
        places == 1 and abs(contacts - class_size) < 0.05 * class_size
        for places, contacts in reach.values()
    )
