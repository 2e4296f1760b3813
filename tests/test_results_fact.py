"""Test shuffles and sorts in the results fact plan with automatic broadcast joins disabled."""

import pytest

from cohortflow.operators.joins import SaltingPlan, salted_join
from cohortflow.plans.academic import results
from cohortflow.sources.store import StoredTable
from tests.comparison import (
    assert_same_rows,
    largest_partition_share,
    collect_shuffle_stats,
)

pytestmark = pytest.mark.usefixtures("no_automatic_broadcasts")

STUDENTS = range(1, 41)


@pytest.fixture
def school(school_of):
    return school_of(
        community=[{"id": student} for student in STUDENTS],
        student_years=[{"student_id": student} for student in STUDENTS],
        subject_classes=[
            {"summary": "Cells", "faculty_heading": "Sciences", "criteria": ["Knowing"]}
        ],
        student_classes=[{"student_id": student} for student in STUDENTS],
        student_results=[
            {"student_id": student, "file_year": year, "area_seq": 6}
            for student in STUDENTS
            for year in (2021, 2022)
        ],
    )


def count_shuffled_rows(column, shuffle_stats):
    return sum(count for columns, count in shuffle_stats if column in columns)


def sorts_with_column(column, df):
    sort_count = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        sort_count += node.nodeName() == "Sort" and column in list(
            node.schema().fieldNames()
        )
    return sort_count


def test_chained_salted_joins_match_unsalted_joins_and_share_a_shuffle(frame):
    edge_keys = [("b", 1), ("b", 1), ("b", None), (None, 1), ("c", 1)]
    facts = frame(
        "code string, id int, mark int",
        [("a", n % 300, n) for n in range(600)] + [(*k, None) for k in edge_keys],
    )
    lookup = frame(
        "code string, id int, note int",
        [("a", n, n) for n in range(99, 400)] + [(*k, None) for k in edge_keys],
    )
    codes = frame(
        "code string, text string", [("a", "x"), ("b", "y"), ("b", "z"), (None, "none")]
    )
    salting_plan = SaltingPlan(facts, ["code"], rows_per_slice=5)
    first_join_df = salted_join(
        facts, lookup, ["code", "id"], ["mark"], "right", within=salting_plan
    )
    joined_df = salted_join(first_join_df, codes, ["code"], ["id"], within=salting_plan)
    expected_df = facts.join(lookup, ["code", "id"], "right").join(codes, "code")
    assert (
        joined_df.columns == expected_df.columns
        and largest_partition_share(joined_df) < 0.25
    )
    assert_same_rows(joined_df, expected_df)
    assert len(collect_shuffle_stats(joined_df)) == 2


def test_refresh_shuffles_only_target_year_and_output_is_presorted(
    school, out, monkeypatch
):
    written_dfs = []
    original_replace = StoredTable.replace

    def spy_replace(table, df, *args):
        written_dfs.append(df)
        return original_replace(table, df, *args)

    monkeypatch.setattr(StoredTable, "replace", spy_replace)
    assert results.refresh_results_store(
        school, out, run=1, year=2022
    ).read().count() == len(STUDENTS)
    ordering = written_dfs[0]._jdf.queryExecution().executedPlan().outputOrdering()
    assert [
        ordering.apply(i).child().name() for i in range(min(ordering.size(), 2))
    ] == ["file_year", "file_semester"]
    year_mark_count = enrolment_count = len(STUDENTS)
    assert (
        count_shuffled_rows("heading", collect_shuffle_stats(written_dfs[0]))
        == year_mark_count + enrolment_count
    )


def test_report_card_headings_and_criteria_are_not_shuffled_per_enrolment(school):
    report_cards = results.assessment_results(school, detailed=True)
    shuffle_stats = collect_shuffle_stats(report_cards)
    assert (
        count_shuffled_rows("criteria", shuffle_stats)
        == count_shuffled_rows("faculty_heading", shuffle_stats)
        == 2
    )
    assert_same_rows(
        report_cards.select("myp_heading", "criteria_text"),
        [("Sciences", "Knowing")] * len(STUDENTS),
    )


def test_marks_are_shuffled_once_and_enrolments_twice_without_class_summary(school):
    shuffle_stats = collect_shuffle_stats(results.assessment_results(school))
    shuffled_counts = [
        count_shuffled_rows(column, shuffle_stats)
        for column in ("heading", "file_semester", "summary")
    ]
    mark_count = 2 * len(STUDENTS)
    enrolment_count = len(STUDENTS)
    class_count = 1
    assert shuffled_counts == [
        mark_count + enrolment_count,
        mark_count + 2 * enrolment_count + 2 * class_count,
        2 * class_count,
    ]


def test_report_card_marks_are_sorted_only_once(school):
    assert (
        sorts_with_column("heading", results.assessment_results(school, detailed=True))
        == 1
    )


def test_chained_salted_joins_with_keep_packed_match_unsalted_joins(frame):
    edge_keys = [("b", 1), ("b", 1), ("b", None), (None, 1), ("c", 1)]
    facts = frame(
        "code string, id int, mark int",
        [("a", n % 30, n) for n in range(60)] + [(*k, None) for k in edge_keys],
    )
    lookup = frame(
        "code string, id int, note int",
        [("a", n, n) for n in range(9, 40)] + [(*k, None) for k in edge_keys],
    )
    codes = frame(
        "code string, text string", [("a", "x"), ("b", "y"), ("b", "z"), (None, "none")]
    )
    salting_plan = SaltingPlan(facts, ["code"], rows_per_slice=5)
    first_join_df = salted_join(
        facts,
        lookup,
        ["code", "id"],
        ["mark"],
        "right",
        within=salting_plan,
        keep_packed=True,
    )
    joined_df = salted_join(first_join_df, codes, ["code"], ["id"], within=salting_plan)
    expected_df = facts.join(lookup, ["code", "id"], "right").join(codes, "code")
    assert joined_df.columns == expected_df.columns
    assert_same_rows(joined_df, expected_df)


@pytest.mark.parametrize("marks", [3_000_000, 30_000_000])
def test_partition_count_scales_with_mark_count(spark, school, marks):
    extra_marks = spark.range(marks, numPartitions=4).selectExpr(
        "id AS student_id",
        "2022 AS file_year",
        "2 AS file_semester",
        "string(id div 100) AS class_code",
    )
    large_school = school.replacing(
        student_results=school.student_results.unionByName(
            extra_marks, allowMissingColumns=True
        )
    )
    plan = results.assessment_results(large_school)._jdf.queryExecution().executedPlan()
    assert marks / plan.outputPartitioning().numPartitions() <= 750_000
