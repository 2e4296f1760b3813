"""Predict which students are likely to leave next year from this year's grades, tests and absences."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.dates import last_completed_term, get_semester
from cohortflow.functions.logic import first_match, present
from cohortflow.operators.joins import join_on_nullable_key
from cohortflow.operators.learning import LinearScorer, area_under_roc, train
from cohortflow.plans.academic.grades import mean_score, score_totals
from cohortflow.plans.academic.results import aggregate_academic_marks
from cohortflow.plans.academic.scales import ATTRIBUTE
from cohortflow.plans.attendance.absences import ALL_DAY, is_event, filter_active_events
from cohortflow.plans.people import CURRENT, has_left
from cohortflow.sources.schemas import STUDENT_YEAR_KEY
from cohortflow.sources.school import School
from cohortflow.workspace import concurrently, materialize

FEATURES = ["marks", "effort_gap", "test_rank", "has_absences", "absences"]
FOLDS = 4


def _scaled(value: Column, centre: float, scale: float) -> Column:
    """Centre and scale a value, returning 0 for null. The constants are fixed to avoid leakage between students."""
    return F.coalesce((value.cast("double") - centre) / scale, F.lit(0.0))


def _snapshot_as_of(school: School, as_of: date) -> School:
    """Return a snapshot of students and absences, excluding tests, departures, events and corrections after `as_of`."""
    student_years = school.student_years.where(
        F.col("file_year") <= as_of.year
    ).withColumns(
        {
            "status": F.when(
                has_left() & (F.col("leaving_date") > as_of), CURRENT
            ).otherwise(F.col("status")),
            "progress_tests": F.filter(
                "progress_tests",
                lambda test: test["date_complete"].cast("date") <= as_of,
            ),
        }
    )
    events = school.absence_events
    is_recorded = F.col("recorded_at").cast("date") <= as_of
    later_events = events.where(~is_recorded).select(
        F.col("event_seq").alias("id"), F.lit(True).alias("corrected_later")
    )
    past_events = events.where(is_recorded & (F.col("event_date") <= as_of))
    snapshot_events = join_on_nullable_key(
        past_events, "superseded_by_seq", later_events, spread_by=["event_seq"]
    )
    superseded_by = F.when(F.isnull("corrected_later"), F.col("superseded_by_seq"))
    return school.replacing(
        student_years=student_years,
        absence_events=snapshot_events.withColumn("superseded_by_seq", superseded_by),
    )


def build_student_year_features(school: School, as_of: date | None = None) -> DataFrame:
    """Build `FEATURES` for each student-year in which the student did not leave, using only that year's records.

    For the year of `as_of`, only marks from completed terms are included, and absences are annualised.
    """
    totals = aggregate_academic_marks(
        school,
        score_totals() | score_totals("effort_", ATTRIBUTE),
        by_term=as_of is not None,
    )
    year_fraction = F.lit(1.0)
    if as_of is not None:
        is_prior_year, (year, term) = F.col(
            "file_year"
        ) < as_of.year, last_completed_term(as_of)
        semester_started = F.col("file_semester") <= get_semester(as_of)[1]
        totals = totals.where(
            is_prior_year
            | (
                (F.col("file_year") == year)
                & semester_started
                & (F.col("term") <= term)
            )
        )
        year_fraction = F.when(is_prior_year, 1.0).otherwise(
            min(1.0, as_of.timetuple().tm_yday / 365)
        )
    marks = totals.groupBy(*STUDENT_YEAR_KEY).agg(
        mean_score().alias("mean_score"), mean_score("effort_").alias("mean_effort")
    )
    absences = (
        filter_active_events(school.absence_events)
        .where(is_event(ALL_DAY))
        .groupBy("student_id", F.year("event_date").alias("file_year"))
        .agg(F.count_distinct("event_date").alias("absent_days"))
    )
    completed_tests = F.filter(
        "progress_tests",
        lambda test: F.year(test["date_complete"]) <= F.col("file_year"),
    )
    percentiles = F.array_compact(completed_tests["percentile"])
    mean_percentile = F.try_divide(
        F.aggregate(percentiles, F.lit(0.0), lambda acc, x: acc + x),
        F.size(percentiles),
    )
    return (
        school.student_years.where(~has_left())
        .join(marks, STUDENT_YEAR_KEY, "left")
        .join(absences, STUDENT_YEAR_KEY, "left")
        .select(
            *STUDENT_YEAR_KEY,
            _scaled(F.col("mean_score"), 60, 15).alias("marks"),
            _scaled(F.col("mean_effort") - F.col("mean_score"), 0, 10).alias(
                "effort_gap"
            ),
            _scaled(mean_percentile, 50, 25).alias("test_rank"),
            F.isnotnull("absent_days").cast("double").alias("has_absences"),
            _scaled(F.sqrt(F.col("absent_days") / year_fraction), 2.5, 1).alias(
                "absences"
            ),
        )
    )


def _with_labels(school: School, features: DataFrame) -> DataFrame:
    labels = school.student_years.where(present("status")).select(
        "student_id",
        (F.col("file_year") - 1).alias("file_year"),
        has_left().alias("left_next_year"),
    )
    return materialize(features.join(labels, STUDENT_YEAR_KEY))


def _train(examples: DataFrame) -> LinearScorer:
    return train(examples, FEATURES, "left_next_year", logistic=True)


def leaver_risk(school: School, model_dir: str) -> DataFrame:
    """Return the out-of-fold risk for each labelled student-year, with folds grouped by student.

    Also trains a final model on all examples and saves it for `current_leaver_risk`.
    """
    examples = _with_labels(school, build_student_year_features(school))
    fold = F.pmod(F.xxhash64("student_id"), F.lit(FOLDS))
    training_sets = [
        examples,
        *(examples.where(fold != holdout_fold) for holdout_fold in range(FOLDS)),
    ]
    final_model, *fold_models = concurrently(
        school.spark, *(partial(_train, df) for df in training_sets)
    )
    final_model.save(school.spark, model_dir)
    risk = first_match(
        (fold == holdout_fold, model.prediction())
        for holdout_fold, model in enumerate(fold_models)
    )
    return examples.select(*STUDENT_YEAR_KEY, "left_next_year", risk.alias("risk"))


def compute_holdout_metrics(risks: DataFrame) -> dict[str, float | None]:
    """Return the observed leaver rate, the mean predicted risk (which should be close to it) and the ROC AUC."""
    leaver_rate, mean_risk = risks.agg(
        F.avg(F.col("left_next_year").cast("int")), F.avg("risk")
    ).first()
    return {
        "leaver_share": leaver_rate,
        "mean_risk": mean_risk,
        "auc": area_under_roc(risks, "risk", "left_next_year"),
    }


def current_leaver_risk(
    school: School, as_of: date, model_dir: str | None = None
) -> DataFrame:
    """Predict each student's risk of leaving next year, using the data available on `as_of`.

    Loads the model from `model_dir` if given; otherwise trains one on the earlier years.
    """
    school = _snapshot_as_of(school, as_of)
    year = as_of.year
    features = build_student_year_features(school, as_of)
    if model_dir is None:
        features = materialize(features)
        model = _train(_with_labels(school, features.where(F.col("file_year") < year)))
    else:
        model = LinearScorer.load(school.spark, model_dir)
    return features.where(F.col("file_year") == year).select(
        *STUDENT_YEAR_KEY, model.prediction().alias("risk")
    )
