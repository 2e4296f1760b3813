"""Entry points that run the pastoral-care jobs on a folder of tables. Models are saved to a new work folder."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cohortflow.plans.academic.trends import TrendSettings
from cohortflow.plans.wellbeing import anomalies, closures, forecast, leavers, watchlist
from cohortflow.sources.school import EXTRACT_TIME, School
from cohortflow.workspace import materialize, new_work_folder

logger = logging.getLogger(__name__)


def wellbeing_watchlist(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the students who need follow-up, based on academic flags and absences."""
    return watchlist.build_wellbeing_watchlist(School(spark, data_dir), as_of.date())


def grade_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Forecast the latest term's average with the pooled model and the per-student trend line, and log both RMSEs."""
    model_dir = new_work_folder(spark, "forecast_model")
    forecasts = materialize(
        forecast.grade_forecast(
            School(spark, data_dir), TrendSettings(as_of), model_dir
        )
    )
    logger.info(
        "root mean square errors: %s", forecast.compute_forecast_rmse(forecasts)
    )
    return forecasts


def leaver_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each past student-year's out-of-fold risk of leaving the next year, and log the holdout metrics."""
    risks = leavers.leaver_risk(
        School(spark, data_dir), new_work_folder(spark, "leaver_model")
    )
    logger.info("held-out quality: %s", leavers.compute_holdout_metrics(risks))
    return risks


def current_leaver_risk(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Predict each current student's risk of leaving next year with a model trained on the earlier years."""
    return leavers.current_leaver_risk(School(spark, data_dir), as_of.date())


def wellbeing_anomaly_model(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Score each term's marks, absences, sick-bay visits and staff comments against the student's own baseline."""
    return anomalies.detect_wellbeing_anomalies(School(spark, data_dir), as_of.date())


def episodes_over_closures(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the pastoral concerns that stayed open through holidays and other long closures, for staff follow-up."""
    return closures.find_episodes_overlapping_closures(
        School(spark, data_dir), as_of.date()
    )
