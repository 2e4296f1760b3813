"""Suggest fuzzy name matches for emergency teachers not matched by email, so the office can correct the directory."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.logic import is_true, present
from cohortflow.functions.text import normalize_code
from cohortflow.operators.similarity import edit_distance_join
from cohortflow.plans.reliefs.organiser import SCHOOL_DOMAIN, emergency_teachers
from cohortflow.sources.school import School
from cohortflow.workspace import concurrently, materialize_as_table

MAX_EDITS = 3
SUGGESTIONS = 5
ENTRY_KEY = ["code", "first_name", "last_name"]


def unidentified_teachers(
    school: School, records: DataFrame, school_domain: str = SCHOOL_DOMAIN
) -> DataFrame:
    """Return distinct emergency teacher entries that have no school email matching a community member."""
    entries = emergency_teachers(records, school_domain).select(
        *ENTRY_KEY, normalize_code("email").alias("email"), "school_email"
    )
    known_emails = school.community.select(
        normalize_code("occup_email").alias("known_email")
    )
    is_identified = F.col("school_email") & (F.col("email") == F.col("known_email"))
    return (
        entries.distinct()
        .join(known_emails, is_identified, "left_anti")
        .select(*ENTRY_KEY)
        .distinct()
    )


def rank_identity_candidates(
    school: School,
    entries: DataFrame,
    school_domain: str = SCHOOL_DOMAIN,
    max_edits: int = MAX_EDITS,
    max_suggestions: int = SUGGESTIONS,
) -> DataFrame:
    """Return the top non-student candidates for each entry by name edit distance, with `rank` starting at 1.

    Both given and preferred names are compared. Ties on `distance` favour people with a school email, then the
    lowest ID. The search is exhaustive within `max_edits`.
    """

    def select_top_candidates(
        df: DataFrame, partition_cols: list[str], *order_cols: str
    ) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(
                *order_cols, "is_outsider", "person_id"
            )
        )
        return df.withColumn("rank", rank).where(F.col("rank") <= max_suggestions)

    name_variants = F.array_distinct(
        F.array_compact(
            F.array(
                _normalize_full_name("given1", "surname"),
                _normalize_full_name("preferred", "surname"),
            )
        )
    )
    non_students = school.community.join(
        school.student_years, F.col("id") == F.col("student_id"), "left_anti"
    ).select(
        F.col("id").alias("person_id"),
        (
            ~is_true(
                normalize_code("occup_email").endswith(f"@{school_domain.lower()}")
            )
        ).alias("is_outsider"),
        F.explode(name_variants).alias("known"),
    )
    named_entries = entries.select(
        *ENTRY_KEY, _normalize_full_name("first_name", "last_name").alias("sought")
    ).where(present("sought"))
    # Only the top `max_suggestions` people with the same name can be suggested, so prune the rest before the join.
    named_entries, candidates = concurrently(
        school.spark,
        lambda: materialize_as_table(named_entries),
        lambda: materialize_as_table(
            select_top_candidates(non_students, ["known"]).drop("rank")
        ),
    )

    def find_nearest_matches(query_names: DataFrame, max_distance: int) -> DataFrame:
        matches = edit_distance_join(
            query_names.select("sought"), candidates.select("known"), max_distance
        ).join(candidates, "known")
        distances = matches.groupBy("sought", "person_id", "is_outsider").agg(
            F.min("distance").alias("distance")
        )
        return select_top_candidates(distances, ["sought"], "distance")

    # Common names need the most comparisons but have enough matches within one edit, so they skip the wider search.
    first_pass = materialize_as_table(
        find_nearest_matches(named_entries, min(1, max_edits))
    )
    completed_names = first_pass.where(F.col("rank") == max_suggestions).select(
        "sought"
    )
    second_pass = find_nearest_matches(
        named_entries.join(completed_names, "sought", "left_anti"), max_edits
    )
    ranked = first_pass.join(completed_names, "sought", "left_semi").unionByName(
        second_pass
    )
    return named_entries.join(ranked, "sought").select(
        *ENTRY_KEY, "person_id", "distance", "rank"
    )


def _normalize_full_name(first_name_col: str, last_name_col: str) -> Column:
    """Trim and lowercase both name parts and join them with a space. Return null if either is null or blank."""
    first_name, last_name = (
        F.nullif(F.lower(F.trim(column)), F.lit(""))
        for column in (first_name_col, last_name_col)
    )
    return F.concat(first_name, F.lit(" "), last_name)
