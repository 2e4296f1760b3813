"""Students' mean scores per term and per semester."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.dates import TERMS_PER_YEAR, in_semester, term_rank
from cohortflow.functions.logic import present
from cohortflow.functions.numeric import fixed_ratio
from cohortflow.functions.text import code_in
from cohortflow.plans.academic.results import aggregate_academic_marks
from cohortflow.plans.academic.scales import CATEGORIES, GRADE
from cohortflow.sources.schemas import SEMESTER_KEY
from cohortflow.sources.school import School

OVERALL = "Overall"
ALL_CATEGORIES = (*CATEGORIES, OVERALL)
FIRST_RELIABLE_YEAR = 2016
TERM_KEY = ["student_id", "category", "file_year", "term"]
TOTAL_COLUMNS = ["result_count", "score_count", "score_hundredths"]


def score_totals(prefix: str = "", category: str = OVERALL) -> dict[str, Column]:
    """Return aggregate expressions for a category's mark count, score count and score sum, keyed by prefixed name."""
    in_category = F.lit(True) if category == OVERALL else F.col("category") == category
    score = F.when(in_category, F.col("score_hundredths"))
    agg_exprs = F.count_if(in_category), F.count(score), F.sum(score)
    return {prefix + name: expr for name, expr in zip(TOTAL_COLUMNS, agg_exprs)}


def term_totals(
    school: School,
    first_year: int = FIRST_RELIABLE_YEAR,
    categories: Collection[str] = ALL_CATEGORIES,
) -> DataFrame:
    """Compute counts and score sums per student, term and category, with an 'Overall' rollup across categories.

    The totals are additive, so results from separate batches of marks can be summed.
    """
    pivot_aggs = {
        name: expr
        for category in categories
        for name, expr in score_totals(category, category).items()
    }
    marks = aggregate_academic_marks(school, pivot_aggs, by_term=True)
    marks = marks.where(
        (F.col("file_year") >= first_year) & F.col("term").between(1, TERMS_PER_YEAR)
    )

    def sum_category_totals(category: str) -> Column:
        sums = (F.sum(category + name).alias(name) for name in TOTAL_COLUMNS)
        return F.struct(F.lit(category).alias("category"), *sums)

    # Keep categories pivoted to shuffle one row per student and term instead of one per category.
    category_totals = F.array(*map(sum_category_totals, categories))
    group_cols = ["student_id", "file_year", "term", "year_level"]
    terms = marks.groupBy(*group_cols).agg(category_totals.alias("totals"))
    return terms.select(*group_cols, F.inline("totals")).where(
        F.col("result_count") > 0
    )


def with_average(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "average_result", fixed_ratio("score_hundredths", F.col("score_count") * 100)
    )


def term_averages(
    school: School,
    first_year: int = FIRST_RELIABLE_YEAR,
    categories: Collection[str] = ALL_CATEGORIES,
) -> DataFrame:
    """Compute each student's mean score per term and category. 'Overall' averages marks, not category means."""
    rank = term_rank(F.col("file_year"), F.col("term"), first_year)
    return with_average(term_totals(school, first_year, categories)).select(
        *TERM_KEY,
        rank.alias("date_rank"),
        "year_level",
        "result_count",
        "average_result",
    )


def subject_grades(
    school: School, semester: tuple[int, int] | None = None
) -> DataFrame:
    """Compute `score_totals` per enrolment, excluding effort marks, criteria and exams.

    Covers all semesters unless `semester` is given as `(year, semester)`.
    """
    if semester is not None:
        # The optimiser pushes this predicate down through the joins to the other table scans.
        school = school.replacing(
            student_classes=school.student_classes.where(in_semester(*semester))
        )
    is_subject_grade = (
        (F.col("category") == GRADE)
        & present("score_hundredths")
        & ~code_in("heading", "Exam Grade")
    )
    return aggregate_academic_marks(school, score_totals(), only=is_subject_grade)


def mean_score(prefix: str = "") -> Column:
    """Return an aggregate expression for the unrounded mean from `score_totals` columns, independent of row order."""
    return F.try_divide(
        F.sum(f"{prefix}score_hundredths"), F.sum(f"{prefix}score_count") * 100
    )


def semester_grades(school: School) -> DataFrame:
    """Compute each student's mean subject grade per semester."""
    return (
        subject_grades(school)
        .groupBy("student_id", *SEMESTER_KEY, "year_level")
        .agg(
            F.sum("result_count").alias("grade_count"),
            F.count_distinct("class_code").alias("class_count"),
            mean_score().alias("average_grade"),
        )
    )
