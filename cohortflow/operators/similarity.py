"""Edit-distance similarity join that uses blocking keys to find every match without a cross join.

If a string is split into k + m segments, k edits leave at least m of them intact, each shifted by the preceding
insertions and deletions (based on Li et al., 2011). Each string is indexed by every combination of m segments, and
query strings probe the index at every possible shift. Multi-segment keys are far more selective than single segments.
"""

import json
from itertools import accumulate, combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.bloom import possibly_among
from cohortflow.operators.joins import MEMBERS_PER_BLOCK, salted_join
from cohortflow.workspace import materialize_as_table

INTACT_SEGMENTS = 3

_SEGMENT_CHOICES_SCHEMA = (
    "array<struct<growth: int, segments: array<int>, shifts: array<int>>>"
)


def edit_distance_join(
    query_df: DataFrame,
    reference_df: DataFrame,
    max_distance: int,
    num_intact: int = INTACT_SEGMENTS,
    members_per_block: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Return all pairs of query (`sought`) and reference (`known`) strings within `max_distance` edits.

    `distance` is the Levenshtein distance in code points. Each input has one string column; duplicates and nulls are
    dropped. Query strings generate many more blocking keys, so pass the larger input as `reference_df`. Strings that
    share a key are compared in blocks of about `members_per_block`, distributed across tasks. Neither
    `members_per_block` nor `num_intact` affects the result.
    """
    if max_distance < 0 or num_intact < 1:
        raise ValueError(
            "the distance cannot be negative, and at least one segment must stay intact"
        )
    num_partitions = int(
        reference_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def explode_keys(df: DataFrame, text_col: str, max_shift: int) -> DataFrame:
        keys = _blocking_keys(
            F.col(text_col),
            max_distance + num_intact,
            _enumerate_segment_choices(max_distance, num_intact, max_shift),
        )
        # Set the partition count explicitly: AQE can't predict that a few strings will explode into many keys.
        deduplicated = (
            df.toDF(text_col).dropna().repartition(num_partitions, text_col).distinct()
        )
        return deduplicated.select(text_col, F.explode(keys).alias("key"))

    probes = materialize_as_table(explode_keys(query_df, "sought", max_distance))
    index = materialize_as_table(
        possibly_among(explode_keys(reference_df, "known", 0), probes, ["key"])
    )
    candidates = salted_join(
        index, probes, ["key"], spread_by=["known"], rows_per_slice=members_per_block
    )
    scored = candidates.select(
        "sought",
        "known",
        F.levenshtein("sought", "known", max_distance).alias("distance"),
    )
    return scored.where(F.col("distance") >= 0).distinct()


def _enumerate_segment_choices(
    num_edited: int, num_intact: int, max_shift: int
) -> list[dict]:
    """List each combination of intact segments with every shift and length change the edited segments can cause."""
    num_segments = num_edited + num_intact
    choices = set()
    delta_range = range(-max_shift, max_shift + 1)
    valid_deltas = [
        deltas
        for deltas in product(delta_range, repeat=num_edited)
        if sum(map(abs, deltas)) <= max_shift
    ]
    for segments, deltas in product(
        combinations(range(num_segments), num_intact), valid_deltas
    ):
        delta_iter = iter(deltas)
        shifts = list(
            accumulate(
                0 if segment in segments else next(delta_iter)
                for segment in range(num_segments)
            )
        )
        choices.add(
            (shifts[-1], segments, tuple(shifts[segment] for segment in segments))
        )
    return [
        dict(zip(("growth", "segments", "shifts"), choice))
        for choice in sorted(choices)
    ]


def _blocking_keys(text: Column, count: int, choices: list[dict]) -> Column:
    """Return the distinct hashes of reference string length, segment indices and segment contents over all choices."""

    def build_key(choice: Column) -> Column:
        reference_length = F.length(text) - choice["growth"]

        def extract_segment(segment: Column, shift: Column) -> Column:
            start, stop = (
                F.floor(boundary * reference_length / count).cast("int")
                for boundary in (segment, segment + 1)
            )
            return F.substring(text, start + shift + 1, stop - start)

        return F.xxhash64(
            reference_length,
            choice["segments"],
            F.zip_with(choice["segments"], choice["shifts"], extract_segment),
        )

    return F.array_distinct(
        F.transform(
            F.from_json(F.lit(json.dumps(choices)), _SEGMENT_CHOICES_SCHEMA), build_key
        )
    )
