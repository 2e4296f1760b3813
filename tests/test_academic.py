import re
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortflow import School
from cohortflow.plans.academic import grades, predictors, results, trends
from cohortflow.plans.academic.scales import normalize_scale
from cohortflow.plans.academic.trends import TrendSettings
from cohortflow.sources.layout import read_bucketed, write_bucketed
from tests.builders import TODAY, parse_decimals, term_grades
from tests.comparison import assert_same_rows, collect_sorted

ONE_STUDENT = {
    "community": [{"id": 1}],
    "student_years": [{"student_id": 1}],
    "subject_classes": [{}],
}


def test_marks_are_normalized_by_scale(frame):
    marks = {
        ("$Attribute", "meets "): ("Attribute", "66.6"),
        ("$mypcriteria ", "3"): ("MypCriteria", "37.5"),
        ("$IBD", "4"): ("Grade", "49.9"),
        ("$SACEGrade", "b+"): ("Grade", "78.6"),
        ("0-7", "0"): ("Grade", "0"),
        ("OHCCDNYE", "HC"): ("Grade", "75"),
        ("$IBD", " 4"): ("Grade", "-"),
        ("$IBD", "04"): ("Grade", "-"),
        (None, None): ("Grade", "-"),
    }
    scored_df = normalize_scale(frame("result_type string, result string", marks))
    expected = [
        (*mark, category, *parse_decimals(score))
        for mark, (category, score) in marks.items()
    ]
    assert_same_rows(
        scored_df.select("result_type", "result", "category", "score"), expected
    )


def test_term_is_derived_from_result_group_or_start_date(school_of):
    terms = {
        "$T2W9": 2,
        "$t4w1": 4,
        "$T5W1": 5,
        "$TXW1": None,
        "$T1": 3,
        "$SEM": 3,
        None: 3,
    }
    school = school_of(
        **ONE_STUDENT,
        student_classes=[{"student_id": 1, "start_date": datetime(2022, 7, 20)}],
        student_results=[{"student_id": 1, "result_group": group} for group in terms],
    )
    assert (
        dict(collect_sorted(results.assessment_results(school), "result_group", "term"))
        == terms
    )


def test_tutor_group_comments_list_activities(school_of):
    students = {1: (8, ["Chess", None, "", "Choir"]), 2: (8, [None]), 3: (6, ["Chess"])}
    school = school_of(
        community=[{"id": 0, "surname": "Nobody"}]
        + [{"id": student} for student in students],
        student_years=[
            {"student_id": s, "year_level": level, "activities": a}
            for s, (level, a) in students.items()
        ],
        subject_classes=[{"learning_area_code": "tg ", "staff_id": 0}],
        student_classes=[
            {"student_id": student, "report_comment": "Fine"}
            for student in [*students, 4]
        ],
    )
    actual = collect_sorted(
        results.assessment_results(school),
        "student_id",
        "assessment_comment",
        "staff_surname",
        "result",
    )
    assert actual == [
        (1, "Chess, , Choir.", None, None),
        (2, None, None, None),
        (3, "Fine", None, None),
    ]


def test_overall_average_is_computed_over_marks_not_categories(school_of):
    marks = [("$SACEGrade", "A+")] * 2 + [
        ("$Attribute", "Unsatisfactory"),
        ("$MYPCriteria", "9"),
        ("$SACEGrade", "U"),
    ]
    school = school_of(
        **ONE_STUDENT,
        student_classes=[{"student_id": 1}],
        student_results=[
            {"student_id": 1, "result_group": "$T3W9", "result_type": t, "result": r}
            for t, r in marks
        ],
    )
    assert collect_sorted(
        grades.term_averages(school),
        "category",
        "date_rank",
        "result_count",
        "average_result",
    ) == [
        ("Attribute", 27, 1, Decimal(0)),
        ("Grade", 27, 2, Decimal(100)),
        ("MypCriteria", 27, 1, None),
        ("Overall", 27, 4, Decimal("66.67")),
    ]


def test_refresh_overwrites_only_target_year_partition(school_of, out):
    tables = term_grades({1: "C C C C C C C C"})
    store = results.refresh_results_store(school_of(**tables), out, run=1)
    earlier_partitions = [
        folder for folder in store.current_folders() if "file_year=2022" not in folder
    ]
    for _ in range(2):
        results.refresh_results_store(
            school_of(**term_grades({1: "A A A A A A A A"})), out, run=2, year=2022
        )
    counts_df = store.read().groupBy("file_year", "result", "written_in_run").count()
    assert collect_sorted(counts_df) == [
        (2020, "C", 1, 2),
        (2021, "C", 1, 4),
        (2022, "A", 2, 2),
    ]

    results.refresh_results_store(school_of(), out, run=3, year=2022)
    assert store.current_folders() == earlier_partitions


@pytest.fixture
def four_students(school_of):
    histories = {
        1: "B B+ B B+ B B+ E",
        2: "E D C- C+ B A- A+",
        3: "A+ A- B - C D E E-",
        4: "C C C",
    }
    return school_of(**term_grades(histories))


def test_trend_flags_detect_sudden_drop_and_upward_and_downward_trends(four_students):
    flags_df = trends.academic_trend_flags(four_students, TrendSettings(TODAY)).where(
        "category = 'Overall'"
    )
    assert flags_df.count() == 3 * 26
    target_rows = collect_sorted(
        flags_df.where("date_rank = 26"), "student_id", "trend_flag", "margin_flag"
    )
    assert target_rows == [(1, None, "LOW"), (2, "HIGH", None), (3, "LOW", None)]


def test_single_student_result_matches_filtered_full_result(four_students):
    full_df = trends.academic_trend_flags(
        four_students, TrendSettings(TODAY), detailed=True
    )
    student_df = trends.academic_trend_flags(
        four_students, TrendSettings(TODAY), student_id=1, detailed=True
    )
    assert len(student_df.columns) == 30
    assert_same_rows(student_df, full_df.where("student_id = 1"))


def test_trend_settings_control_target_term_and_cohort(four_students):
    settings = TrendSettings(TODAY, target=(2022, 1), first_year=2021, min_points=2)
    targets_df = trends.term_series(four_students, settings).where(
        "category = 'Grade' and role = 'target'"
    )
    assert collect_sorted(
        targets_df, "student_id", "date_rank", "file_year", "term"
    ) == [(s, 5, 2022, 1) for s in (1, 2, 3, 4)]
    assert trends.term_series(
        four_students, replace(settings, min_year_level=9)
    ).isEmpty()


@pytest.mark.parametrize(
    "bad", [{"target": (2022, 5)}, {"target": (2015, 4)}, {"critical": 0}]
)
def test_invalid_trend_settings_are_rejected(bad):
    with pytest.raises(ValueError):
        TrendSettings(TODAY, **bad)


def test_progress_level_is_parsed_from_last_token(school_of):
    def make_test_result(level, percentile, year=2022):
        return {
            "test_level": level,
            "percentile": Decimal(percentile),
            "date_complete": year and datetime(year, 3, 1),
        }

    tests = [
        make_test_result("Maths 07 ", 10),
        make_test_result("7", 21),
        make_test_result("Maths 100", 30),
        make_test_result(None, 50),
        None,
    ]
    tests += [
        make_test_result("Maths 6", 99, year=2021),
        make_test_result("Maths 5", 99, year=None),
    ]
    averages_df = predictors.latest_test_averages(
        school_of(student_years=[{"student_id": 1, "progress_tests": tests}])
    )
    assert_same_rows(
        averages_df,
        [(1, "progress", 7, 2022, 2, 15.5), (1, "progress", None, 2022, 2, 40.0)],
    )


def test_excluded_student_flags_match_leave_one_out(spark, data_root):
    school = School(spark, f"{data_root}/sf0.001")
    leave_one_out_df = predictors.leave_one_out_flags(school, TODAY)
    student_id = (
        leave_one_out_df.dropna(subset=["interval_low"])
        .agg(F.min("student_id"))
        .first()[0]
    )
    flags_df = predictors.academic_predictor_flags(
        school, TODAY, excluded_student=student_id, detailed=True
    )
    assert {"sum_xy", "residual", "se_prediction"} < set(flags_df.columns)
    assert_same_rows(
        flags_df.where("excluded").select(leave_one_out_df.columns),
        leave_one_out_df.where(F.col("student_id") == student_id),
    )


def test_predictor_flags_use_previous_semester_grades(school_of):
    tables = term_grades({1: "E- E- A+ A+"})
    tables["student_years"][0]["national_tests"] = [
        {"year_level": 7, "scaled_score": Decimal(500)}
    ]
    flags_df = predictors.academic_predictor_flags(
        school_of(**tables), date(2022, 6, 30)
    )
    assert collect_sorted(
        flags_df, "average_grade", "composite_z", "n", "predicted"
    ) == [(0.0, 0.0, 1, None)]


def test_bucketed_marks_aggregate_to_series_without_shuffle(spark, data_root, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.requireAllClusterKeysForCoPartition": "true",
        }
    )
    school = School(spark, f"{data_root}/sf0.001")
    expected = collect_sorted(trends.prediction_intervals(school, TrendSettings(TODAY)))
    write_bucketed(school, "default", buckets=4)
    intervals_df = trends.prediction_intervals(
        read_bucketed(school, "default"), TrendSettings(TODAY)
    )
    plan = intervals_df._jdf.queryExecution().executedPlan().toString()
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    assert shuffle_keys and not any(
        re.search("student_id.*(class_code|term|category)", key) for key in shuffle_keys
    )
    assert_same_rows(intervals_df, expected)


def test_backtest_and_t_intervals_match_trend_flags(four_students):
    settings = TrendSettings(TODAY, categories=("Overall",))
    flags_df = trends.academic_trend_flags(four_students, settings).where(
        "date_rank = 26"
    )
    backtest_df = trends.trend_flag_backtest(four_students, settings).where(
        "date_rank = 26"
    )
    assert_same_rows(backtest_df, flags_df.select(backtest_df.columns))
    t_intervals_df = trends.trend_flags_t_intervals(four_students, settings).where(
        "student_id = 1"
    )
    assert collect_sorted(
        t_intervals_df, "n", "critical", "margin_flag", "fixed_flag"
    ) == [(6, Decimal("4.60"), "LOW", "LOW")]
