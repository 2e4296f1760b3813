"""Holdout accuracy and data leakage tests for the wellbeing models."""

import random
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow import School
from cohortflow.catalog import QUERIES
from cohortflow.definitions import build_sql
from cohortflow.operators.learning import LinearScorer, area_under_roc, train
from cohortflow.plans.academic.trends import TrendSettings
from cohortflow.plans.wellbeing import anomalies, forecast, leavers
from tests.builders import TODAY, term_grades
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted


def test_model_recovers_linear_coefficients_and_round_trips(spark, frame, out):
    examples = frame(
        "x double, y double", [(x / 100, 3 * x / 100 + 1) for x in range(-500, 500)]
    )
    train(examples.limit(0), ["x"], "y").save(spark, out)
    model = train(examples, ["x"], "y")
    model.save(spark, out)
    assert LinearScorer.load(spark, out) == model
    assert (model.intercept, model.weights["x"]) == pytest.approx((1, 3), abs=0.01)


def test_area_under_roc_counts_ties_as_half(frame):
    predictions = frame(
        "p double, hit boolean", [(0.1, False), (0.4, False), (0.4, True), (0.9, True)]
    )
    assert area_under_roc(predictions, "p", "hit") == 0.875
    assert area_under_roc(predictions.where("hit"), "p", "hit") is None


def test_forecast_outperforms_per_student_linear_baseline(spark, data_root):
    forecasts = QUERIES["grade_forecast"](spark, f"{data_root}/sf0.1")
    rmse = forecast.compute_forecast_rmse(forecasts)
    assert (
        forecasts.where(F.col("forecast").between(0, 100)).count()
        == forecasts.count()
        >= 2000
    )
    assert rmse["forecast"] < rmse["line_forecast"]


def test_forecast_covers_every_target_without_leakage(spark, data_dir, duck, out):
    school = School(spark, data_dir)
    forecasts = QUERIES["grade_forecast"](spark, data_dir)
    targets_sql = (
        "SELECT student_id, average_result AS actual, predicted AS line_forecast "
        f"FROM ({build_sql('prediction_intervals')}) WHERE category = 'Overall' AND role = 'target' AND n > 1"
    )
    assert_matches_sql(forecasts.drop("forecast"), duck, targets_sql)
    rmse = forecast.compute_forecast_rmse(forecasts)
    assert rmse["forecast"] <= 1.05 * rmse["line_forecast"]

    is_holdout = (
        (F.col("file_year") == 2022)
        & F.col("result_group").rlike(r"^\$T[234]W")
        & (F.col("result") == "Meets")
    )
    altered = school.student_results.withColumn(
        "result", F.when(is_holdout, "Excels").otherwise(F.col("result"))
    )
    recomputed = forecast.grade_forecast(
        school.replacing(student_results=altered.repartition(3)),
        TrendSettings(TODAY),
        out,
    )
    before, after = (
        collect_sorted(df, "student_id", "forecast", "actual")
        for df in (forecasts, recomputed)
    )
    assert [row[:2] for row in after] == [row[:2] for row in before] and after != before


def test_forecast_falls_back_to_student_mean_without_training_data(school_of, out):
    school = school_of(**term_grades({1: "? ? ? ? C A+ B", 2: "? ? ? ? ? C B"}))
    assert collect_sorted(
        forecast.grade_forecast(school, TrendSettings(TODAY), out),
        "student_id",
        "forecast",
    ) == [(1, 75.0)]


def test_leaver_risk_is_calibrated_and_discriminative(spark, data_root):
    risks = QUERIES["leaver_risk"](spark, f"{data_root}/sf0.1")
    is_leaver, scores = map(
        np.array, zip(*risks.select("left_next_year", "risk").collect())
    )
    negative_scores = np.sort(scores[~is_leaver])
    auc = np.searchsorted(negative_scores, scores[is_leaver]).mean() / len(
        negative_scores
    )
    assert (
        is_leaver.sum() >= 500
        and auc >= 0.65
        and abs(scores.mean() - is_leaver.mean()) <= 0.02
    )
    assert leavers.compute_holdout_metrics(risks)["auc"] == pytest.approx(auc, abs=1e-3)


def test_student_label_does_not_leak_into_own_risk(school_of, out):
    def compute_risks(is_leaver):
        tables = term_grades(
            {student: "ABCDE"[student % 5] + " C C" for student in range(40)}
        )
        for row in tables["student_years"]:
            if row["file_year"] == 2022:
                row["status"] = (
                    "lef "
                    if is_leaver(row["student_id"])
                    else None if row["student_id"] == 0 else "CUR"
                )
        school = school_of(**tables)
        return school, {
            row.student_id: row.risk
            for row in leavers.leaver_risk(school, out).collect()
        }

    _, before = compute_risks(lambda student: student % 5 == 4)
    school, after = compute_risks(lambda student: student % 5 == 4 or student == 1)
    assert before.keys() == set(range(1, 40)) and all(
        0 < risk < 1 for risk in before.values()
    )
    assert after[1] == before[1] and after != before

    saved_model_risks = leavers.current_leaver_risk(school, TODAY, out)
    assert saved_model_risks.count() == 30
    assert_same_rows(saved_model_risks, leavers.current_leaver_risk(school, TODAY))


def test_current_risk_ignores_data_after_as_of_date(school_of):
    def make_tables(term_2_grade):
        tables = term_grades(
            {
                student: f"{'ABCDE'[student % 5]} C {term_2_grade}"
                for student in range(20)
            }
        )
        for row in tables["student_years"]:
            if row["file_year"] == 2022 and row["student_id"] % 5 == 4:
                row.update(status="LEF", leaving_date=date(2022, 2, 1))
        return tables

    def make_absence(student, day, recorded_at, **fields):
        return dict(
            student_id=student,
            event_type="AllDayAbsence",
            event_date=day,
            recorded_at=recorded_at,
            **fields,
        )

    as_of = date(2022, 5, 15)
    before = datetime(2022, 5, 2)
    after = datetime(2022, 5, 16)
    past_events = [
        make_absence(student, date(2021, 11, 2), before) for student in (4, 9)
    ]
    baseline = school_of(
        **make_tables("C"),
        absence_events=[*past_events, make_absence(1, before.date(), before)],
    )

    updated_tables = make_tables("E-")
    later_test = {"date_complete": after, "percentile": Decimal(1)}
    updated_tables["student_years"][1].update(
        status="LEF", leaving_date=after.date(), progress_tests=[later_test]
    )
    superseded = make_absence(1, before.date(), before, superseded_by_seq=4)
    updated_events = [
        *past_events,
        superseded,
        make_absence(2, before.date(), after),
        make_absence(3, after.date(), before),
    ]
    assert_same_rows(
        leavers.current_leaver_risk(
            school_of(**updated_tables, absence_events=updated_events), as_of
        ),
        leavers.current_leaver_risk(baseline, as_of),
    )


def test_anomalies_are_deviations_from_per_student_baseline(school_of):
    rng = random.Random(8)
    histories = {
        s: " ".join(rng.choices(["C-", "C", "C+"], k=8)) for s in range(10, 70)
    }
    histories |= {
        1: "A A- A A+ A A- A C",
        2: "E E+ E- E E+ E E- E",
        3: "C C+ C- C C+ C - C",
        4: "C",
    }
    baseline_absences = [
        {
            "student_id": student,
            "event_type": "AllDayAbsence",
            "event_date": date(year, month, day),
        }
        for student in histories
        for year, month in ((2021, 8), (2021, 11), (2022, 2), (2022, 5))
        for day in range(1, rng.randint(2, 4))
    ]
    absence_spike = [
        {
            "student_id": 3,
            "event_type": "AllDayAbsence",
            "event_date": date(2022, 6, day),
        }
        for day in range(1, 25)
    ]
    invalid_events = [{"student_id": 999, "event_type": None}]
    school = school_of(
        **term_grades(histories),
        absence_events=baseline_absences + absence_spike + invalid_events,
    )
    scores = anomalies.detect_wellbeing_anomalies(school, TODAY)
    flagged = collect_sorted(
        scores.where("anomalous"), "student_id", "file_year", "term", "main_signal"
    )
    assert flagged == [(1, 2022, 2, "grades"), (3, 2022, 2, "absent_days")]


def test_anomaly_scores_are_calibrated(spark, data_dir):
    scores = QUERIES["wellbeing_anomaly_model"](spark, data_dir)
    stddev_exprs = (F.stddev(f"{signal}_z") for signal in anomalies.SIGNALS)
    anomaly_rate, *stddevs = scores.agg(
        F.avg(F.col("anomalous").cast("int")), *stddev_exprs
    ).first()
    assert 0 < anomaly_rate < 0.05
    assert all(0.8 < stddev < 1.25 for stddev in stddevs)
