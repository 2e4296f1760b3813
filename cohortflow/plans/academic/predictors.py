"""Compare students' grades with predictions from their standardised test scores."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.dates import get_previous_semester
from cohortflow.functions.logic import first_match, present
from cohortflow.functions.numeric import composite_score
from cohortflow.functions.text import code_in, whole_number
from cohortflow.operators.regression import (
    SUM_COLUMNS,
    score_against_group,
    score_leave_one_out,
    fit_unrounded_model,
)
from cohortflow.operators.statistics import (
    ZScore,
    add_group_zscores,
    latest_period_average,
)
from cohortflow.plans.academic.grades import mean_score, subject_grades
from cohortflow.sources.school import School
from cohortflow.workspace import materialize, materialize_as_table

CRITICAL_95 = 1.96

# Maps each national test domain to the learning area whose grades it should predict.
DOMAIN_AREAS = {"Numeracy": "MA", "Reading": "EN"}

_STUDENT_COLUMNS = [
    "student_id",
    "national_level",
    "progress_level",
    "year_level",
    "composite_z",
    "average_grade",
]
_FLAG_COLUMNS = ["predicted", "interval_low", "interval_high", "margin_flag"]


def latest_test_averages(school: School) -> DataFrame:
    """Average each student's national and progress test scores per level, using their latest year for each test."""

    def build_result(test: str, level: Column, year: Column, value: Column) -> Column:
        return F.struct(
            F.lit(test).alias("test"),
            level.alias("level"),
            year.alias("test_year"),
            value.alias("value"),
        )

    def parse_national(entry: Column) -> Column:
        return build_result(
            "national", entry["year_level"], F.col("file_year"), entry["scaled_score"]
        )

    def parse_progress(entry: Column) -> Column:
        level = whole_number(
            F.substring_index(F.rtrim(entry["test_level"]), " ", -1), max_digits=2
        )
        return build_result(
            "progress", level, F.year(entry["date_complete"]), entry["percentile"]
        )

    result_arrays = F.array(
        F.transform("national_tests", parse_national),
        F.transform("progress_tests", parse_progress),
    )
    test_results = school.student_years.select(
        "student_id", F.inline(F.flatten(F.array_compact(result_arrays)))
    )
    return latest_period_average(
        test_results, ["student_id", "test"], "test_year", "value", by=["level"]
    )


def composite_scores(school: School) -> DataFrame:
    """Compute within-cohort z-scores for both tests and average them into a composite ability score."""
    averages = latest_test_averages(school)
    national, progress = (
        averages.where(F.col("test") == test).select(
            "student_id",
            F.col("level").alias(f"{test}_level"),
            F.col("average").alias(f"{test}_score"),
        )
        for test in ("national", "progress")
    )
    test_scores = national.join(progress, "student_id", "full").select(
        "student_id",
        "national_level",
        "progress_level",
        F.coalesce("national_level", "progress_level").alias("test_level"),
        "national_score",
        "progress_score",
    )
    return add_group_zscores(
        materialize(test_scores),
        national_z=ZScore(
            "national_score", centre_by="national_level", scale_by="test_level"
        ),
        progress_z=ZScore(
            "progress_score", centre_by="progress_level", scale_by="test_level"
        ),
    ).withColumn("composite_z", composite_score("national_z", "progress_z"))


def _join_tests_and_grades(school: School, as_of: date) -> DataFrame:
    grades = (
        subject_grades(school, get_previous_semester(as_of))
        .groupBy("student_id", "year_level")
        .agg(mean_score().alias("average_grade"))
    )
    return materialize_as_table(
        composite_scores(school).join(grades, "student_id").select(*_STUDENT_COLUMNS)
    )


def academic_predictor_flags(
    school: School,
    as_of: date,
    excluded_student: int | None = None,
    critical_value: float = CRITICAL_95,
    detailed: bool = False,
) -> DataFrame:
    """Regress last semester's grades on test scores per year level and flag those outside the prediction interval.

    An `excluded_student` is held out of the fit but still scored, and an `excluded` column identifies their rows.
    `detailed` adds the regression sums, residuals, standard errors and student name.
    """
    df = _join_tests_and_grades(school, as_of)
    train_filter = None
    extra_cols = []
    if detailed:
        residual = (F.col("average_grade") - F.col("predicted")).alias("residual")
        extra_cols += [
            "mean_y",
            *SUM_COLUMNS,
            residual,
            "se_estimate",
            "se_prediction",
            "preferred",
            "surname",
        ]
    if excluded_student is not None:
        train_filter = F.col("student_id") != excluded_student
        extra_cols.append((~train_filter).alias("excluded"))
    scored = score_against_group(
        df, ["year_level"], "composite_z", "average_grade", critical_value, train_filter
    )
    if detailed:
        scored = scored.join(
            school.community.select("id", "preferred", "surname"),
            F.col("student_id") == F.col("id"),
        )
    return scored.select(
        *_STUDENT_COLUMNS,
        "n",
        "mean_x",
        "alpha",
        "beta",
        "rho",
        *_FLAG_COLUMNS,
        *extra_cols,
    )


def leave_one_out_flags(
    school: School, as_of: date, critical_value: float = CRITICAL_95
) -> DataFrame:
    """Compute predictor flags with leave-one-out regression, so outliers aren't masked by their effect on the fit."""
    df = _join_tests_and_grades(school, as_of)
    return score_leave_one_out(
        df, ["year_level"], "student_id", "composite_z", "average_grade", critical_value
    ).select(*_STUDENT_COLUMNS, "n", "alpha", "beta", *_FLAG_COLUMNS)


def learning_area_models(school: School, as_of: date) -> DataFrame:
    """Regress last semester's learning area grades on the matching test domain's latest scores, per year level."""
    test_domain = first_match(
        (code_in("domain", domain), domain) for domain in DOMAIN_AREAS
    )
    grade_domain = first_match(
        (code_in("learning_area_code", area), domain)
        for domain, area in DOMAIN_AREAS.items()
    )
    test_results = (
        school.student_years.select(
            "student_id", "file_year", F.inline("national_tests")
        )
        .withColumn("domain", test_domain)
        .where(present("domain", "scaled_score"))
    )
    latest_scores = latest_period_average(
        test_results, ["student_id", "domain"], "file_year", "scaled_score"
    )
    grades = (
        subject_grades(school, get_previous_semester(as_of))
        .groupBy("student_id", grade_domain.alias("domain"), "year_level")
        .agg(mean_score().alias("average_grade"))
        .where(present("domain", "year_level"))
    )
    observations = latest_scores.join(grades, ["student_id", "domain"])
    return fit_unrounded_model(
        observations, ["domain", "year_level"], "average", "average_grade"
    )
