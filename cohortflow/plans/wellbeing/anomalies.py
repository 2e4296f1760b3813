"""Detect terms that deviate from a student's baseline across several wellbeing signals.

Each signal is modelled as a term effect shared by all students (e.g. a hard exam period or a flu season), plus a
student baseline, plus noise. Baseline and noise variances are estimated from all students. Each student's baseline
and variance are then estimated from their prior terms, with shrinkage towards the population when history is short.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.dates import TERMS_PER_YEAR, last_completed_term, term_rank
from cohortflow.functions.logic import is_true
from cohortflow.functions.text import has_text
from cohortflow.plans.academic.grades import FIRST_RELIABLE_YEAR, term_averages
from cohortflow.plans.academic.scales import ATTRIBUTE, GRADE
from cohortflow.plans.attendance.absences import ALL_DAY, is_event, filter_active_events
from cohortflow.sources.school import School
from cohortflow.workspace import materialize

# Mark-based signals and their result categories. Low values are adverse; for count signals, high values are.
MARK_SIGNALS = {"grades": GRADE, "effort": ATTRIBUTE}
COUNT_SIGNALS = ["absent_days", "sick_bay_visits", "staff_comments"]
SIGNALS = [*MARK_SIGNALS, *COUNT_SIGNALS]

ANOMALY_THRESHOLD = 3.5

# Weight of the population prior in a student's noise variance, as an equivalent number of terms.
_PRIOR_TERMS = 8
_TERM_KEY = ["student_id", "file_year", "term"]


def _term_columns(date_column: str) -> list[Column]:
    return [
        F.year(date_column).alias("file_year"),
        F.quarter(date_column).alias("term"),
    ]


def build_term_signals(school: School, as_of: date) -> DataFrame:
    """Return one row per student, completed term at school and `signal`, dropping null values."""
    rank = term_rank(F.col("file_year"), F.col("term"), FIRST_RELIABLE_YEAR)
    student_terms = (
        school.student_years.withColumn(
            "term", F.explode(F.sequence(F.lit(1), F.lit(TERMS_PER_YEAR)))
        )
        .where(
            rank.between(1, term_rank(*last_completed_term(as_of), FIRST_RELIABLE_YEAR))
        )
        .where(
            ~is_true(
                rank > term_rank(*_term_columns("leaving_date"), FIRST_RELIABLE_YEAR)
            )
        )
        .select(*_TERM_KEY)
    )
    marks = (
        term_averages(school, categories=MARK_SIGNALS.values())
        .groupBy(*_TERM_KEY)
        .agg(
            *(
                F.max(F.when(F.col("category") == category, F.col("average_result")))
                .cast("double")
                .alias(name)
                for name, category in MARK_SIGNALS.items()
            )
        )
    )
    event_counts = (
        filter_active_events(school.absence_events)
        .groupBy("student_id", *_term_columns("event_date"))
        .agg(
            F.count_distinct(F.when(is_event(ALL_DAY), F.col("event_date"))).alias(
                "absent_days"
            ),
            F.count_if(is_event("SickBay")).alias("sick_bay_visits"),
            F.count_if(has_text("event_comment")).alias("staff_comments"),
        )
    )
    # The square-root (Anscombe) transform stabilizes the variance across small and large counts.
    stabilized_counts = {
        name: F.sqrt(F.coalesce(name, F.lit(0)) + 0.375) for name in COUNT_SIGNALS
    }
    wide = (
        student_terms.join(marks, _TERM_KEY, "left")
        .join(event_counts, _TERM_KEY, "left")
        .withColumns(stabilized_counts)
    )
    return wide.unpivot(_TERM_KEY, SIGNALS, "signal", "value").dropna()


def compute_student_zscores(signals: DataFrame) -> DataFrame:
    """Compute each value's z-score, `z`, relative to the prediction from the student's prior terms."""
    # Both summaries are safe to broadcast: one row per signal, or per signal and term, regardless of student count.
    term_effects = (
        signals.groupBy("signal", "file_year", "term")
        .agg(
            F.avg("value").alias("term_effect"),
            (F.min("value") < F.max("value")).alias("recorded"),
        )
        .where("recorded")
    )
    residuals = signals.join(
        F.broadcast(term_effects), ["signal", "file_year", "term"]
    ).withColumn("gap", F.col("value") - F.col("term_effect"))
    student_stats = residuals.groupBy("signal", "student_id").agg(
        F.count("*").alias("terms"),
        F.avg("gap").alias("level"),
        F.var_pop("gap").alias("variance"),
    )
    term_count = F.col("terms")
    noise_variance = F.try_divide(
        F.sum(term_count * F.col("variance")), F.sum(term_count - 1)
    )
    baseline_variance = F.greatest(
        F.var_pop("level") - noise_variance * F.avg(1 / term_count),
        noise_variance / 100,
    )
    population_stats = student_stats.groupBy("signal").agg(
        noise_variance.alias("noise"),
        F.try_divide(noise_variance, baseline_variance).alias("pull"),
    )

    student_window = Window.partitionBy("student_id", "signal").orderBy(
        "file_year", "term"
    )
    history_window = student_window.rowsBetween(Window.unboundedPreceding, -1)
    history_count = F.count("*").over(history_window)
    effective_count = history_count + F.col("pull")
    student_variance = (
        history_count * F.var_pop("gap").over(history_window)
        + _PRIOR_TERMS * F.col("noise")
    ) / (history_count - 1 + _PRIOR_TERMS)
    z = F.try_divide(
        F.col("gap") - F.sum("gap").over(history_window) / effective_count,
        F.sqrt(student_variance * (1 + 1 / effective_count)),
    )
    return (
        residuals.join(F.broadcast(population_stats), "signal")
        .select(*_TERM_KEY, "signal", z.alias("z"))
        .dropna()
    )


def detect_wellbeing_anomalies(
    school: School, as_of: date, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return a z-score per signal and an overall `anomaly_score` for each of a student's terms after their first.

    The score is the Euclidean norm of the z-scores in the adverse direction; `main_signal` names the largest of them.
    """
    scores = compute_student_zscores(
        materialize(build_term_signals(school, as_of))
    ).withColumn("z", F.round("z", 4))
    adverse_z = F.greatest(
        F.when(F.col("signal").isin(COUNT_SIGNALS), F.col("z")).otherwise(-F.col("z")),
        F.lit(0.0),
    )
    return (
        scores.groupBy(*_TERM_KEY)
        .agg(
            *(
                F.max(F.when(F.col("signal") == name, F.col("z"))).alias(f"{name}_z")
                for name in SIGNALS
            ),
            F.round(F.sqrt(F.sum(adverse_z * adverse_z)), 4).alias("anomaly_score"),
            F.max_by(
                "signal", F.when(adverse_z > 0, F.struct(adverse_z, "signal"))
            ).alias("main_signal"),
        )
        .withColumn("anomalous", F.col("anomaly_score") >= threshold)
    )
