"""Flag students whose latest term deviates from their own history or whose trend is an outlier in their cohort.

A linear regression is fitted to each student's earlier term averages, per result category. The target term is held
out and compared with the model's prediction interval.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.dates import (
    TERMS_PER_YEAR,
    last_completed_term,
    term_from_rank,
    term_rank,
)
from cohortflow.functions.numeric import (
    FIXED_DECIMAL_TYPE,
    to_fixed_decimal,
    t_quantile,
)
from cohortflow.operators.bloom import possibly_among
from cohortflow.operators.regression import (
    SUM_COLUMNS,
    fit_series,
    interval_bounds,
    margin_flag,
    add_prediction_interval,
    squared,
)
from cohortflow.operators.series import (
    densify_periods,
    filter_eligible_series,
    holdout_expanding_window,
    holdout_latest,
    pack_series,
)
from cohortflow.operators.statistics import add_percentile_flags
from cohortflow.plans.academic.grades import (
    ALL_CATEGORIES,
    FIRST_RELIABLE_YEAR,
    OVERALL,
    term_averages,
)
from cohortflow.plans.people import has_left, students_in_year
from cohortflow.sources.school import School
from cohortflow.workspace import materialize_as_table

SERIES_KEY = ["student_id", "category"]
TERM_COLUMNS = [
    *SERIES_KEY,
    "date_rank",
    "file_year",
    "term",
    "year_level",
    "average_result",
]
INTERVAL_COLUMNS = ["interval_low", "interval_high"]


@dataclass(frozen=True)
class TrendSettings:
    """Cohort selection criteria and flagging thresholds for the trend model.

    The cohort is the students of the as-of year. `target` is the `(year, term)` to test and defaults to the last
    completed term. `min_points` includes the target. `critical` is 2.58 for a 99% interval and 1.96 for a 95% one.
    """

    as_of: date
    target: tuple[int, int] | None = None
    first_year: int = FIRST_RELIABLE_YEAR
    min_points: int = 7
    min_year_level: int = 7
    critical: float = 2.58
    low_percentile: float = 0.05
    high_percentile: float = 0.95
    categories: tuple[str, ...] = ALL_CATEGORIES

    def __post_init__(self):
        if self.target is not None and not 1 <= self.target[1] <= TERMS_PER_YEAR:
            raise ValueError(f"the target term must be 1 to {TERMS_PER_YEAR}")
        if self.target_rank < 1:
            raise ValueError("the target term lies before the first year")
        if self.critical <= 0:
            raise ValueError("the critical value must be positive")

    @property
    def target_rank(self) -> int:
        return term_rank(
            *(self.target or last_completed_term(self.as_of)), self.first_year
        )


def pack_term_averages(averages: DataFrame) -> DataFrame:
    """Pack term averages into one row per student and category, with at most one point per term at the school."""
    return pack_series(
        averages, SERIES_KEY, "date_rank", "average_result", carry=["year_level"]
    )


def current_cohort(school: School, settings: TrendSettings) -> DataFrame:
    """Return the IDs of students in the as-of year who meet the minimum year level and haven't left."""
    students = students_in_year(school, settings.as_of.year)
    return students.where(
        (F.col("year_level") >= settings.min_year_level) & ~has_left()
    ).select("student_id")


def qualifying_series(averages: DataFrame, settings: TrendSettings) -> DataFrame:
    """Return the packed series of term averages with enough points to model, holding out the target term."""
    history = pack_term_averages(
        averages.where(F.col("date_rank") <= settings.target_rank)
    )
    return holdout_latest(
        filter_eligible_series(history, settings.min_points, settings.target_rank)
    )


def cohort_series(school: School, settings: TrendSettings) -> DataFrame:
    """Return the current cohort's qualifying series. A Bloom filter prunes other students' marks at scan time."""
    cohort = current_cohort(school, settings)
    filtered_school = school.replacing(
        community=school.community.join(cohort.toDF("id"), "id", "left_semi"),
        student_results=possibly_among(school.student_results, cohort, ["student_id"]),
    )
    averages = term_averages(filtered_school, settings.first_year, settings.categories)
    return qualifying_series(averages, settings)


def _densify_terms(series: DataFrame, settings: TrendSettings) -> DataFrame:
    role = F.when(F.col("x") == settings.target_rank, "target").when(
        F.col("point.y").isNotNull(), "train"
    )
    return densify_periods(series, 1, settings.target_rank).withColumns(
        {
            "date_rank": F.col("x"),
            **term_from_rank("x", settings.first_year),
            "year_level": F.col("point.year_level"),
            "average_result": F.col("point.y"),
            "role": role.otherwise("gap"),
        }
    )


def term_series(school: School, settings: TrendSettings) -> DataFrame:
    """Return one row per qualifying series and term up to the target, with `role` 'train', 'gap' or 'target'."""
    return _densify_terms(cohort_series(school, settings), settings).select(
        *TERM_COLUMNS, "role"
    )


def prediction_intervals(school: School, settings: TrendSettings) -> DataFrame:
    """Return the term series with regression coefficients and each term's prediction and prediction interval."""
    terms = _densify_terms(fit_series(cohort_series(school, settings)), settings)
    return add_prediction_interval(terms, "date_rank", settings.critical).select(
        *TERM_COLUMNS,
        "role",
        "n",
        "mean_x",
        "alpha",
        "beta",
        "rho",
        "predicted",
        "se_estimate",
        "se_prediction",
        *INTERVAL_COLUMNS,
    )


def flag_slopes(series: DataFrame, settings: TrendSettings) -> DataFrame:
    """Fit the series and add `trend_flag` for slopes at or beyond their category's percentiles.

    The percentiles are weighted to match the published output, where each slope appears once per term.
    """
    return add_percentile_flags(
        materialize_as_table(fit_series(series).drop("train")),
        ["category"],
        "beta",
        settings.low_percentile,
        settings.high_percentile,
        flag="trend_flag",
        weight=settings.target_rank,
    )


def flag_targets(fitted_series: DataFrame, critical_value: float) -> DataFrame:
    """Add the target's `date_rank`, `average_result`, prediction interval and `margin_flag` to fitted series."""
    targets = fitted_series.withColumns(
        {"date_rank": F.col("target.x"), "average_result": F.col("target.y")}
    )
    return add_prediction_interval(targets, "date_rank", critical_value).withColumn(
        "margin_flag", margin_flag("average_result")
    )


def academic_trend_flags(
    school: School,
    settings: TrendSettings,
    student_id: int | None = None,
    detailed: bool = False,
) -> DataFrame:
    """Return one row per modelled series and term, with `trend_flag` on all rows and `margin_flag` on the target.

    Filtering by `student_id` still fits the whole cohort, because the percentiles depend on it. `detailed` adds the
    sums, deviations and residuals underlying the flags.
    """
    series = flag_slopes(cohort_series(school, settings), settings)
    if student_id is not None:
        series = series.where(F.col("student_id") == student_id)
    terms = add_prediction_interval(
        _densify_terms(series, settings), "date_rank", settings.critical
    )
    detail_columns = [
        "mean_x",
        "mean_y",
        *SUM_COLUMNS,
        to_fixed_decimal(F.col("date_rank") - F.col("mean_x")).alias("deviation_x"),
        to_fixed_decimal(F.col("average_result") - F.col("mean_y")).alias(
            "deviation_y"
        ),
        squared(F.col("average_result") - F.col("predicted")).alias("squared_residual"),
        "se_estimate",
    ]
    return terms.select(
        *TERM_COLUMNS,
        "n",
        "alpha",
        "beta",
        "rho",
        "predicted",
        "se_prediction",
        *INTERVAL_COLUMNS,
        "beta_low",
        "beta_high",
        "trend_flag",
        F.when(F.col("role") == "target", margin_flag("average_result")).alias(
            "margin_flag"
        ),
        *(detail_columns if detailed else []),
    )


def trend_flags_t_intervals(
    school: School, settings: TrendSettings, confidence: float = 0.99
) -> DataFrame:
    """Flag target terms using both a t-interval, which is wider for short histories, and the fixed interval."""
    quantiles = [
        f"{t_quantile((1 + confidence) / 2, dof):.2f}"
        for dof in range(1, settings.target_rank + 1)
    ]
    critical_value = F.element_at(
        F.lit(quantiles).cast(f"array<{FIXED_DECIMAL_TYPE}>"),
        (F.col("n") - 2).cast("int"),
    )
    # A linear fit on fewer than three points has no residual degrees of freedom.
    series = cohort_series(school, settings).where(F.size("train") >= 3)
    return (
        flag_targets(fit_series(series), settings.critical)
        .withColumns({"fixed_flag": F.col("margin_flag"), "critical": critical_value})
        .withColumns(interval_bounds(F.col("critical")))
        .select(
            *SERIES_KEY,
            "n",
            "average_result",
            "predicted",
            "critical",
            *INTERVAL_COLUMNS,
            margin_flag("average_result").alias("margin_flag"),
            "fixed_flag",
        )
    )


def trend_flag_backtest(school: School, settings: TrendSettings) -> DataFrame:
    """Backtest the model on every student's overall term averages, using an expanding window."""
    overall_averages = term_averages(school, settings.first_year, [OVERALL])
    splits = holdout_expanding_window(
        pack_term_averages(overall_averages), settings.min_points
    )
    return flag_targets(fit_series(splits), settings.critical).select(
        "student_id",
        "date_rank",
        "average_result",
        "n",
        "beta",
        "predicted",
        *INTERVAL_COLUMNS,
        "margin_flag",
    )
