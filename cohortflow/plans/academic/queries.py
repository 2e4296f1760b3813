"""Entry points for running the academic jobs on a directory of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.dates import in_semester, get_semester
from cohortflow.operators import regression
from cohortflow.operators.statistics import approx_quantiles
from cohortflow.plans.academic import grades, predictors, results, standing, trends
from cohortflow.plans.academic.scales import normalize_scale
from cohortflow.plans.academic.trends import TrendSettings
from cohortflow.sources.schemas import CLASS_KEY, ENROLMENT_KEY
from cohortflow.sources.school import EXTRACT_TIME, School, register_view
from cohortflow.workspace import new_work_folder


def assessment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide fact table for report cards and academic analytics, and register the `assessment_results` view."""
    return register_view(
        results.assessment_results(School(spark, data_dir)), "assessment_results"
    )


def report_card_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results fact table with the additional report card fields: full names, headings and criteria."""
    return results.assessment_results(School(spark, data_dir), detailed=True)


def assessment_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the faculty heading and criterion text for each class and assessment area."""
    return results.assessment_criteria(School(spark, data_dir))


def assessment_store_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Write the results fact table without the current semester, refresh the current year, and return class counts."""
    school = School(spark, data_dir)
    path = new_work_folder(spark, "results")
    initial_snapshot = school.replacing(
        student_classes=school.student_classes.where(~in_semester(*get_semester(as_of)))
    )
    results.refresh_results_store(initial_snapshot, path, run=1)
    stored = results.refresh_results_store(school, path, run=2, year=as_of.year).read()
    return stored.groupBy(*CLASS_KEY).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("student_id").alias("student_count"),
        F.count("result").alias("result_count"),
        F.max("written_in_run").alias("written_in_run"),
    )


def result_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every mark with its category and a score normalised to a 0-100 scale."""
    return normalize_scale(School(spark, data_dir).student_results).select(
        *ENROLMENT_KEY, "area_seq", "result_type", "result", "category", "score"
    )


def result_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable and excluded marks per class, by exclusion reason."""
    return results.result_screening(School(spark, data_dir))


def term_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's mean score per term, by category and overall."""
    return grades.term_averages(School(spark, data_dir))


def semester_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's mean subject grade per semester."""
    return grades.semester_grades(School(spark, data_dir))


def linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression to all term averages for each student and category."""
    return regression.linear_model(
        term_averages(spark, data_dir), trends.SERIES_KEY, "date_rank", "average_result"
    )


def term_series(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return eligible term averages as regular time series, with explicit gaps and the latest term held out."""
    return trends.term_series(School(spark, data_dir), TrendSettings(as_of))


def prediction_intervals(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Compute fitted values and 99% prediction intervals for every term of every modelled series."""
    return trends.prediction_intervals(School(spark, data_dir), TrendSettings(as_of))


def academic_trend_flags(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = EXTRACT_TIME,
    student: int | None = None,
    target: tuple[int, int] | None = None,
) -> DataFrame:
    """Flag students whose latest term deviates from their history, or whose trend is an outlier among their peers."""
    return trends.academic_trend_flags(
        School(spark, data_dir), TrendSettings(as_of, target), student
    )


def academic_trend_details(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = EXTRACT_TIME,
    student: int | None = None,
    target: tuple[int, int] | None = None,
) -> DataFrame:
    """Return the trend flags with their underlying sums, deviations and residuals."""
    return trends.academic_trend_flags(
        School(spark, data_dir), TrendSettings(as_of, target), student, detailed=True
    )


def trend_flags_t_intervals(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Flag latest-term outliers using Student's t prediction intervals, which are wider for short histories."""
    return trends.trend_flags_t_intervals(School(spark, data_dir), TrendSettings(as_of))


def trend_flag_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the trend model on every past term."""
    return trends.trend_flag_backtest(
        School(spark, data_dir), TrendSettings(EXTRACT_TIME)
    )


def approx_slope_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentile slopes per category, over all series long enough to model."""
    models = linear_model(spark, data_dir).where(F.col("n") >= TrendSettings.min_points)
    quantiles = {"beta_low": 0.05, "beta_median": 0.5, "beta_high": 0.95}
    return approx_quantiles(
        models, ["category"], "beta", quantiles, count="series", rank_error=0.001
    )


def approx_grade_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of term averages per cohort, for benchmarking individual students."""
    cohort_cols = ["file_year", "term", "year_level", "category"]
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    averages = term_averages(spark, data_dir)
    return approx_quantiles(
        averages,
        cohort_cols,
        "average_result",
        quantiles,
        count="students",
        rank_error=0.002,
    )


def latest_test_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's average per level for their latest year of each standardised test."""
    return predictors.latest_test_averages(School(spark, data_dir))


def composite_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the two standardised tests into one ability score per student."""
    return predictors.composite_scores(School(spark, data_dir))


def academic_predictor_flags(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = EXTRACT_TIME,
    student: int | None = None,
) -> DataFrame:
    """Flag students whose grades are far above or below what their test scores predict."""
    return predictors.academic_predictor_flags(School(spark, data_dir), as_of, student)


def academic_predictor_details(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = EXTRACT_TIME,
    student: int | None = None,
) -> DataFrame:
    """Return the predictor flags with their underlying sums, residuals and standard errors."""
    return predictors.academic_predictor_flags(
        School(spark, data_dir), as_of, student, detailed=True
    )


def leave_one_out_flags(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Compare each student's grades with the prediction from a model fitted without that student."""
    return predictors.leave_one_out_flags(School(spark, data_dir), as_of)


def learning_area_models(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Regress mathematics grades on numeracy scores and English grades on reading scores, per year level."""
    return predictors.learning_area_models(School(spark, data_dir), as_of)


def class_standing_flags(
    spark: SparkSession, data_dir: str, low: float = 0.05, high: float = 0.95
) -> DataFrame:
    """Flag students whose marks deviate most from their classmates', using exact percentiles across all classes."""
    return standing.class_standing_flags(School(spark, data_dir), low, high)
