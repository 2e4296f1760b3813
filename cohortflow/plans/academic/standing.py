"""Student scores relative to the class mean, which controls for differences in marking strictness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.logic import first_match, present
from cohortflow.operators.joins import salted_join
from cohortflow.operators.selection import select_percentiles
from cohortflow.plans.academic.grades import mean_score, score_totals
from cohortflow.plans.academic.results import aggregate_academic_marks
from cohortflow.plans.academic.scales import CATEGORIES
from cohortflow.sources.schemas import CLASS_KEY, ENROLMENT_KEY
from cohortflow.sources.school import School
from cohortflow.workspace import materialize_as_table

# Treat ratios this close to a cutoff as equal to it, to allow for floating-point rounding.
_TIE_TOLERANCE = 1e-9


def class_standings(school: School) -> DataFrame:
    """Return the `mean_score` per student, class and category, its class average, and the `ratio` of the two."""
    totals = {
        name: total
        for category in CATEGORIES
        for name, total in score_totals(category, category).items()
    }
    category_means = (
        F.struct(
            F.lit(category).alias("category"), mean_score(category).alias("mean_score")
        )
        for category in CATEGORIES
    )
    student_means = materialize_as_table(
        aggregate_academic_marks(school, totals, only=present("score_hundredths"))
        .groupBy(*ENROLMENT_KEY)
        .agg(F.array(*category_means).alias("means"))
        .select(*ENROLMENT_KEY, F.inline("means"))
        .where(present("mean_score"))
    )
    # Sum as decimals so the result does not depend on row order.
    group_key = [*CLASS_KEY, "category"]
    score_sum = F.sum(F.col("mean_score").cast("decimal(18,15)"))
    class_means = student_means.groupBy(*group_key).agg(
        (score_sum.cast("double") / F.count("*")).alias("class_mean")
    )
    joined = salted_join(
        student_means,
        class_means.where(F.col("class_mean") != 0),
        group_key,
        spread_by=["student_id"],
    )
    return joined.select(
        *student_means.columns,
        "class_mean",
        (F.col("mean_score") / F.col("class_mean")).alias("ratio")
    )


def class_standing_flags(
    school: School, low: float = 0.05, high: float = 0.95
) -> DataFrame:
    """Return standings at or beyond their category's exact `low` or `high` percentile over all classes and years."""
    if low > high:
        raise ValueError("the low percentile lies above the high one")
    standings = materialize_as_table(class_standings(school))
    ratio = F.col("ratio")
    cutoffs = select_percentiles(
        standings, ["category"], "ratio", {"low_cut": low, "high_cut": high}
    )
    flag = first_match(
        [
            (ratio <= F.col("low_cut") + _TIE_TOLERANCE, "LOW"),
            (ratio >= F.col("high_cut") - _TIE_TOLERANCE, "HIGH"),
        ]
    )
    # The cutoffs are small enough to broadcast: one row for each of a few categories.
    flagged = standings.join(F.broadcast(cutoffs), "category").withColumn("flag", flag)
    return flagged.where(present("flag")).select(
        *standings.columns, "low_cut", "high_cut", "flag"
    )
