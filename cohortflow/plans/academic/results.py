"""The results fact table of assessed enrolments and their marks, and the rules for excluding non-academic marks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.logic import (
    all_of,
    first_match,
    is_true,
    nullify_placeholder_id,
)
from cohortflow.functions.text import code_like, has_text, is_any, code_in, like_any
from cohortflow.operators.joins import SaltingPlan, join_on_nullable_key, salted_join
from cohortflow.plans.academic.scales import normalize_scale
from cohortflow.plans.people import person_details
from cohortflow.sources.schemas import (
    CLASS_KEY,
    ENROLMENT_KEY,
    SEMESTER_KEY,
    STUDENT_YEAR_KEY,
)
from cohortflow.sources.school import School
from cohortflow.sources.store import StoredTable, partition_by_columns

FACT_COLUMNS = """
    student_id preferred surname file_year file_semester year_level school_level status house tutor
    class_code description assessment_code learning_area_code normal_year_level summary staff_id staff_surname
    start_date stop_date term area_seq heading result_group result_type result assessment_comment
""".split()

# Maps each school level to its first year level.
SCHOOL_LEVELS = {"Reception": 0, "Junior": 1, "Middle": 6, "Senior": 10}

# Number of assessment areas that precede the first criterion for assessment code $MYP.
MYP_AREAS_BEFORE_CRITERIA = 5

# Reasons for excluding a mark from academic results, in order of precedence.
EXCLUSION_REASONS = ["no_result", "incomplete", "music", "not_academic", "ungraded"]

# Fact rows are wide, so limit the number of enrolments and marks in each salt bucket of a large class.
_CLASS_ROWS_PER_SALT_BUCKET = 100_000


def _assessed_classes(school: School, with_teacher: bool) -> DataFrame:
    classes = school.subject_classes.where(has_text("assessment_code")).drop("campus")
    if with_teacher:
        teachers = person_details(
            school.community, "staff", "title", "preferred", "surname"
        )
        classes = join_on_nullable_key(
            classes,
            nullify_placeholder_id("staff_id"),
            teachers,
            spread_by=["class_seq"],
        )
    return classes


def _enrolled_students(school: School) -> DataFrame:
    names = school.community.select(
        F.col("id").alias("student_id"), "given1", "preferred", "surname"
    )
    return school.student_classes.join(
        school.student_years.join(names, "student_id"), STUDENT_YEAR_KEY
    )


def assessed_enrolments(school: School, with_teacher: bool = False) -> DataFrame:
    """Return enrolments in assessed classes, joined to class, student and student-year attributes.

    Spark prunes unused columns but not unused joins, so the teacher lookup is opt-in.
    """
    enrolments = _enrolled_students(school)
    classes = _assessed_classes(school, with_teacher)
    # Join classes last to avoid shuffling their long text columns. Courses shared by all campuses skew the join key.
    sample, sample_fraction = school.probe("student_classes")
    return salted_join(
        enrolments,
        classes,
        CLASS_KEY,
        ["student_id"],
        counted_in=sample,
        counted_share=sample_fraction,
    )


def _parse_result_group_term() -> dict[str, Column]:
    """Return expressions for whether `result_group` encodes a term (e.g. $T2W9) and for the parsed term number."""
    result_group = F.col("result_group")
    has_term = is_true(
        result_group.substr(1, 2).isin("$T", "$t")
        & result_group.substr(4, 1).isin("W", "w")
    )
    digit = F.ascii(result_group.substr(3, 1)) - ord("0")
    return {"states_term": has_term, "stated_term": F.when(digit.between(0, 9), digit)}


def _resolve_term() -> Column:
    """Return the parsed term if the result group encodes one, otherwise the term in which the enrolment starts."""
    return F.when(F.col("states_term"), F.col("stated_term")).otherwise(
        F.quarter("start_date")
    )


def _sample_class_keys(school: School) -> tuple[DataFrame, float]:
    """Sample class keys from enrolments and marks at the same rate, and return the sample and sampling fraction."""
    samples = [school.probe(name) for name in ("student_classes", "student_results")]
    min_fraction = min(fraction for _, fraction in samples)
    enrolments, marks = (
        df.select(*CLASS_KEY).sample(min_fraction / fraction, seed=1)
        for df, fraction in samples
    )
    return enrolments.union(marks), min_fraction


def _join_enrolments_to_marks(
    school: School,
    extra_cols: Sequence[str | Column] = (),
    with_teacher: bool = False,
    by_semester: bool = False,
) -> DataFrame:
    """Left-join assessed enrolments to their marks, adding `term`, class attributes and `extra_cols`.

    `extra_cols` are selected from the enrolment and student. Marks and enrolments are co-partitioned by class, so marks
    are shuffled only once and the class's long text columns are never shuffled with its enrolments.

    AQE can't split skewed partitions on the nullable side of an outer join, so a few files are sampled to detect
    skewed enrolment keys.
    """
    enrolments = _enrolled_students(school).select(
        *ENROLMENT_KEY, "start_date", *extra_cols
    )
    (marks_sample, marks_fraction), (class_sample, class_fraction) = school.probe(
        "student_results"
    ), _sample_class_keys(school)
    class_salting = SaltingPlan(
        class_sample, CLASS_KEY, _CLASS_ROWS_PER_SALT_BUCKET, class_fraction
    )
    salt_cols = ["area_seq", "heading", "result_group", "result"]
    enrolment_marks = salted_join(
        school.student_results,
        enrolments,
        ENROLMENT_KEY,
        salt_cols,
        "right",
        counted_in=marks_sample,
        counted_share=marks_fraction,
        within=class_salting,
        keep_packed=not by_semester,
    )
    joined = salted_join(
        enrolment_marks,
        _assessed_classes(school, with_teacher),
        CLASS_KEY,
        ["student_id", *salt_cols],
        counted_in=class_sample,
        counted_share=class_fraction,
        within=class_salting,
    )
    return joined.withColumns(_parse_result_group_term()).withColumn(
        "term", _resolve_term()
    )


def assessment_results(
    school: School, detailed: bool = False, by_semester: bool = False
) -> DataFrame:
    """Build the results fact table, with one row per enrolment and mark. An enrolment without marks keeps one row.

    `detailed` adds the remaining report card fields: full names, faculty heading and criterion text.
    Set `by_semester` when the output will be partitioned by semester, so that the extra sort this requires runs before
    the class text columns are joined.
    """
    level = F.col("year_level")
    school_level = first_match(
        (level >= first_level, name)
        for name, first_level in reversed(SCHOOL_LEVELS.items())
    )
    # For a secondary student's tutor group, the year's activities replace the report comment.
    activities = F.when(
        F.array_max("activities").isNotNull(),
        F.concat(F.array_join("activities", ", "), F.lit(".")),
    )
    is_secondary = level.between(7, 12)
    is_tutor_group = code_in("learning_area_code", "TG")
    comment = F.when(is_tutor_group & is_secondary, F.col("activities")).otherwise(
        F.col("report_comment")
    )
    personal_cols = ["given1", "campus", "leaving_date"] if detailed else []
    extra_cols = [
        "stop_date",
        "year_level",
        "status",
        "house",
        "tutor",
        *personal_cols,
        "preferred",
        "surname",
        F.when(is_secondary, activities).alias("activities"),
        "report_comment",
    ]
    detail_cols = [
        *personal_cols,
        "file_type",
        "staff_title",
        "staff_preferred",
        *_area_texts(),
    ]
    results = _join_enrolments_to_marks(
        school, extra_cols, with_teacher=True, by_semester=by_semester
    )
    results = results.withColumns(
        {"school_level": school_level, "assessment_comment": comment}
    )
    return results.select(*FACT_COLUMNS, *(detail_cols if detailed else []))


def _class_exclusions() -> dict[str, Column]:
    return {
        "incomplete": F.isnull("learning_area_code"),
        "music": code_in("learning_area_code", "MT")
        | code_like("assessment_code", "MusicTutor%"),
    }


def _mark_exclusions() -> dict[str, Column]:
    """Return predicates matching the school's codes for non-academic marks, keyed by exclusion reason."""
    return {
        "no_result": F.isnull("mark") | is_any("mark", "", "NA", "Abs", "Not Relevant"),
        "incomplete": F.isnull("scale") | F.isnull("heading"),
        "not_academic": is_any("scale", "ServiceLearning", "Instrument", "MTutMain")
        | like_any("scale", "WISE%", "Reception%")
        | code_in("heading", "Community Service Hours"),
        "ungraded": (is_any("scale", "OHCCDNYE") & is_any("mark", "M", "U", "A", "S"))
        | (is_any("scale", "$SACEGrade") & is_any("mark", "U")),
    }


def aggregate_academic_marks(
    school: School,
    agg_exprs: Mapping[str, Column],
    by_term: bool = False,
    only: Column | None = None,
) -> DataFrame:
    """Aggregate academic marks, optionally filtered by `only`, and join the totals to assessed enrolments.

    `agg_exprs` must be counts or sums, and may reference `category` and `score_hundredths`. Marks are pre-aggregated
    before the shuffle, per enrolment or per enrolment and term. Duplicate enrolments duplicate their totals, just as
    they duplicate their marks.
    """

    def matches_none(exclusions: Mapping[str, Column]) -> Column:
        return all_of(~is_true(predicate) for predicate in exclusions.values())

    marks = normalize_scale(school.student_results).where(
        matches_none(_mark_exclusions())
    )
    term_exprs = _parse_result_group_term() if by_term else {}
    aggregated = (
        (marks if only is None else marks.where(only))
        .groupBy(
            *ENROLMENT_KEY, *(expr.alias(name) for name, expr in term_exprs.items())
        )
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    joined = aggregated.join(
        assessed_enrolments(school).where(matches_none(_class_exclusions())),
        ENROLMENT_KEY,
    )
    return joined.withColumn("term", _resolve_term()) if by_term else joined


def result_screening(school: School) -> DataFrame:
    """Count fact rows and distinct students per class and exclusion reason, or 'usable' if no reason applies."""
    results = normalize_scale(_join_enrolments_to_marks(school))
    rule_sets = [_class_exclusions(), _mark_exclusions()]
    cases = [
        (rules[reason], reason)
        for reason in EXCLUSION_REASONS
        for rules in rule_sets
        if reason in rules
    ]
    return results.groupBy(
        *CLASS_KEY, first_match(cases, "usable").alias("reason")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("student_id").alias("student_count"),
    )


def _area_texts() -> list[Column]:
    area_seq = F.col("area_seq")
    criterion_index = first_match(
        [
            (
                code_in("assessment_code", "$MYP"),
                area_seq - MYP_AREAS_BEFORE_CRITERIA - 1,
            ),
            (code_in("assessment_code", "$MYPCriteria"), area_seq - 1),
        ]
    )
    return [
        F.when(code_like("assessment_code", "$MYP%"), F.col("faculty_heading")).alias(
            "myp_heading"
        ),
        F.when(code_like("assessment_code", "$DP%"), F.col("faculty_heading")).alias(
            "ib_heading"
        ),
        F.when(area_seq > 0, F.get("criteria", criterion_index)).alias("criteria_text"),
    ]


def assessment_criteria(school: School) -> DataFrame:
    """Return the report card's faculty heading and criterion text for each class and assessment area."""
    areas = school.student_results.select(*CLASS_KEY, "area_seq").distinct()
    assessed_classes = school.subject_classes.where(has_text("assessment_code"))
    return areas.join(assessed_classes, CLASS_KEY).select(
        *areas.columns, *_area_texts()
    )


def refresh_results_store(
    school: School, path: str, run: int, year: int | None = None
) -> StoredTable:
    """Write the results fact table, partitioned by year and semester, tagging each row with `run`.

    Performs a full refresh unless `year` is given, in which case only that year's partitions are overwritten.
    """
    store = StoredTable(
        school.spark, path, partition_by_columns(*SEMESTER_KEY), rebalance=False
    )
    stale_partitions = None
    if year is not None:
        yearly_tables = (
            "student_classes",
            "student_results",
            "student_years",
            "subject_classes",
        )
        school = school.replacing(
            **{
                name: school.table(name).where(F.col("file_year") == year)
                for name in yearly_tables
            }
        )
        stale_partitions = {
            partition for partition in store.partitions() if partition[0] == str(year)
        }
    store.replace(
        assessment_results(school, by_semester=True).withColumn(
            "written_in_run", F.lit(run)
        ),
        stale_partitions,
    )
    return store
