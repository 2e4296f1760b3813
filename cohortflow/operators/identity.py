"""Identity resolution on manually entered identifiers that may be missing, reused or shared."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.logic import all_of, first_match
from cohortflow.functions.text import normalize_code, has_text


def build_identity_lookup(people: DataFrame, match_rule: str, **keys: str) -> DataFrame:
    """Build a lookup with one row per normalised, non-empty key. Pass key columns as `output_name="source column"`.

    `<match_rule>_id` is the smallest `id` with that key and `<match_rule>_count` is the number of people sharing it.
    Keys are unique in the lookup, so a shared identifier cannot cause join fan-out.
    """
    valid_df = people.where(
        all_of(has_text(source_col) for source_col in keys.values())
    )
    return valid_df.groupBy(
        *(normalize_code(source_col).alias(name) for name, source_col in keys.items())
    ).agg(
        F.min("id").alias(f"{match_rule}_id"), F.count("*").alias(f"{match_rule}_count")
    )


def resolve_identity(*match_rules: str) -> dict[str, Column]:
    """Return `person_id` from the first matching rule, and that rule's name (or 'none') as `matched_by`."""
    return {
        "person_id": F.coalesce(*(f"{rule}_id" for rule in match_rules)),
        "matched_by": first_match(
            ((F.col(f"{rule}_id").isNotNull(), rule) for rule in match_rules), "none"
        ),
    }
