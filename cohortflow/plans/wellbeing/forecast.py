"""Forecast a term's overall average with a regression model pooled across all students.

A per-student trend line overfits a few noisy terms. This model trains on every student's earlier terms to learn how
much of the projected trend, and of recent deviations from the student's mean, carries over into the next term.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.logic import present
from cohortflow.operators.columns import evaluate_once
from cohortflow.operators.learning import LinearScorer, train
from cohortflow.operators.regression import fit_series
from cohortflow.operators.series import holdout_expanding_window
from cohortflow.plans.academic.grades import OVERALL, term_averages
from cohortflow.plans.academic.trends import (
    TrendSettings,
    current_cohort,
    flag_targets,
    pack_term_averages,
    qualifying_series,
)
from cohortflow.sources.school import School
from cohortflow.workspace import materialize

FEATURES = ["level", "drift", "trusted_drift", "last_gap", "recent_gap"]
MIN_PRIOR_TERMS = 4

# Per-term exponential decay factor for a student's recency-weighted mean.
_RECENCY_DECAY = 0.7
# Slope shrinkage: the sum of squared term deviations (about a dozen terms) at which a slope gets half weight.
_HALF_WEIGHT_SPREAD = 150.0


def _with_features(series: DataFrame) -> DataFrame:
    """Add features from each series' `train` points, relative to the target term. The target value is never read."""

    def sum_over_history(func: Callable[[Column, Column], Column]) -> Column:
        return F.aggregate(
            "history",
            F.lit(0.0),
            lambda acc, point: acc + func(point["age"], point["y"]),
        )

    def to_history_point(point: Column) -> Column:
        return F.struct(
            (F.col("target.x") - point["x"]).alias("age"),
            point["y"].cast("double").alias("y"),
        )

    def recency_weight(age: Column) -> Column:
        return F.pow(F.lit(_RECENCY_DECAY), age)

    means = evaluate_once(
        series.withColumn("history", F.transform("train", to_history_point)),
        own_mean=F.try_divide(sum_over_history(lambda age, y: y), F.size("history")),
        mean_age=F.try_divide(sum_over_history(lambda age, y: age), F.size("history")),
        recent_mean=F.try_divide(
            sum_over_history(lambda age, y: recency_weight(age) * y),
            sum_over_history(lambda age, y: recency_weight(age)),
        ),
    )
    mean = F.col("own_mean")
    mean_age = F.col("mean_age")
    regression_stats = evaluate_once(
        means,
        spread=sum_over_history(lambda age, y: (age - mean_age) * (age - mean_age)),
        promise=-mean_age
        * sum_over_history(lambda age, y: (age - mean_age) * (y - mean)),
    )
    return regression_stats.withColumns(
        {
            "level": mean - 50,
            "drift": F.coalesce(F.try_divide("promise", "spread"), F.lit(0.0)),
            "trusted_drift": F.col("promise") / (F.col("spread") + _HALF_WEIGHT_SPREAD),
            "last_gap": F.try_element_at("history", F.lit(-1))["y"] - mean,
            "recent_gap": F.col("recent_mean") - mean,
        }
    )


def grade_forecast(
    school: School, settings: TrendSettings, model_dir: str
) -> DataFrame:
    """Train on the terms before the target, save the model, and forecast the target with the reloaded model."""
    overall = materialize(term_averages(school, settings.first_year, [OVERALL]))
    history = pack_term_averages(
        overall.where(F.col("date_rank") < settings.target_rank).where(
            present("average_result")
        )
    )
    examples = _with_features(holdout_expanding_window(history, MIN_PRIOR_TERMS + 1))
    deviation = F.col("target.y").cast("double") - F.col("own_mean")
    examples = materialize(examples.select(*FEATURES, deviation.alias("departure")))
    train(examples, FEATURES, "departure").save(school.spark, model_dir)

    model = LinearScorer.load(school.spark, model_dir)
    cohort_averages = overall.join(
        current_cohort(school, settings), "student_id", "left_semi"
    )
    # A linear fit requires at least two points.
    series = qualifying_series(cohort_averages, settings).where(F.size("train") >= 2)
    forecast = F.least(
        F.greatest(F.col("own_mean") + model.prediction(), F.lit(0.0)), F.lit(100.0)
    )
    return _with_features(flag_targets(fit_series(series), settings.critical)).select(
        "student_id",
        F.col("average_result").alias("actual"),
        F.col("predicted").alias("line_forecast"),
        forecast.alias("forecast"),
    )


def compute_forecast_rmse(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the root mean square error of the model's `forecast` and of the `line_forecast` baseline."""

    def rmse(name: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(name) - F.col("actual"), 2))).alias(name)

    return forecasts.agg(rmse("forecast"), rmse("line_forecast")).first().asDict()
