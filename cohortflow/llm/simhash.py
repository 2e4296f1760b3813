"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002), compared 64 at a time using bit slicing.

Fingerprints are deduplicated, split into parts and bucketed by every combination of a few parts, so that any two within
the Hamming radius share a bucket (Manku, Jain and Das Sarma, 2007). Skewed buckets are split into tiles across tasks.
Instead of emitting all pairs, each task emits at most one edge per fingerprint, and Spark finds connected components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.batches import (
    Arrays,
    Batches,
    get_list_lengths,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    slices_by_size,
    rebatch_by_key,
)
from cohortflow.llm.bitslices import (
    ALL_LANES,
    LANES,
    LaneCounter,
    pack_lanes,
    unpack_lanes,
)
from cohortflow.llm.columns import let, map_windows, sanitize_text, split_words
from cohortflow.operators.bloom import certainly_not_among, possibly_among
from cohortflow.operators.graph import connected_components
from cohortflow.operators.joins import broadcast_if_small, salted_join
from cohortflow.workspace import materialize_as_table

BITS = 64

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PLANES_PER_CHECK = 8
_BLOCKS_AT_ONCE = 1 << 14


@dataclass(frozen=True)
class SimHashSettings:
    """Fingerprints use shingles of `shingle_words` words and match within a Hamming distance of `max_distance`.

    The other settings only affect performance. Increasing `matching_parts` gives more, smaller buckets. A bucket with
    more than `slice_rows` fingerprints is split into slices of that size, and each pair of slices forms a tile.
    """

    shingle_words: int = 3
    max_distance: int = 3
    matching_parts: int = 2
    slice_rows: int = 4096

    def __post_init__(self):
        if (
            min(
                self.shingle_words,
                self.matching_parts,
                self.slice_rows,
                self.max_distance + 1,
            )
            < 1
        ):
            raise ValueError("sizes must be positive, and the distance not negative")

    def bucket_masks(self) -> list[int]:
        """Return the bit masks used to derive bucket keys, as signed integers."""
        n_parts = self.max_distance + self.matching_parts
        part_masks = [
            sum(1 << bit for bit in range(part, BITS, n_parts))
            for part in range(n_parts)
        ]
        masks = [
            sum(combination)
            for combination in combinations(part_masks, self.matching_parts)
        ]
        return np.array(masks, np.uint64).view(np.int64).tolist()


def near_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    A text shorter than a shingle is treated as one shingle. A text that is null or has no words gets fingerprint 0,
    which is matched like any other. Duplicate rows are preserved. Rows with a null id are still matched, and
    `component_id` is null only if every id in the component is null. Texts are never truncated, empty input gives
    empty output, and other columns are ignored.
    """
    return _assign_components(documents, settings).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: the one with the smallest id, nulls last."""
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "variant")
    members = materialize_as_table(
        _assign_components(documents, settings).select("doc_id", "variant", "root")
    )
    canonical = members.groupBy("root").agg(F.min(sort_key).alias("first"))
    # A single key column lets the deduplication and the semi join share one shuffle.
    keys = materialize_as_table(
        canonical.select(F.concat_ws(" ", "first.doc_id", "first.variant").alias("key"))
    )
    to_drop = materialize_as_table(
        members.select(F.concat_ws(" ", "doc_id", "variant").alias("key")).exceptAll(
            keys
        )
    )
    # Prefilter with a Bloom filter so that only candidates for removal are shuffled.
    rows = documents.select(
        F.concat_ws(" ", *_row_key()).alias("key"), F.struct("*").alias("row")
    )
    deduplicated = (
        possibly_among(rows, to_drop, ["key"])
        .dropDuplicates(["key"])
        .join(keys, "key", "left_semi")
    )
    return (
        certainly_not_among(rows, to_drop, ["key"]).union(deduplicated).select("row.*")
    )


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's `doc_id`, a hash of its text as `variant`, and its `fingerprint` as a signed integer.

    A fingerprint bit is set if it is set in the XXH64 of more than half the shingles. Only A to Z are lowercased.
    """

    def hash_shingles(words: Column) -> Column:
        is_short = F.size(words).between(1, shingle_words - 1)
        shingle_hashes = map_windows(
            words, shingle_words, lambda shingle, _: F.xxhash64(shingle)
        )
        return F.when(
            is_short, F.array(F.xxhash64(F.array_join(words, " ")))
        ).otherwise(shingle_hashes)

    lowercased = F.translate(sanitize_text(), _CAPITALS, _CAPITALS.lower())
    hashed = documents.select(
        *_row_key(), let(split_words(lowercased), hash_shingles).alias("hashes")
    )
    return map_batches(
        hashed, _majority_bits, "doc_id long, variant long, fingerprint long"
    )


def link_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return `src`, `dst` edges over distinct `fingerprint`s, with the same connectivity as all matching pairs."""
    bucket_keys = [
        F.xxhash64(F.lit(mask_id), F.col("fingerprint").bitwiseAND(mask))
        for mask_id, mask in enumerate(settings.bucket_masks())
    ]
    bucketed = fingerprints.select(
        "fingerprint", F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    slice_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / settings.slice_rows).alias("slices")
    )

    n_slices = F.coalesce("slices", F.lit(1))
    salt = F.pmod(F.xxhash64("fingerprint"), n_slices)
    tiled = (
        bucketed.join(
            broadcast_if_small(slice_counts.where("slices > 1")), "bucket", "left"
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_slices - 1)))
        .select(
            "fingerprint",
            F.xxhash64(
                "bucket", F.least(salt, "other"), F.greatest(salt, "other")
            ).alias("tile"),
        )
    )
    sorted_tiles = tiled.repartition("tile").sortWithinPartitions("tile", "fingerprint")
    return map_batches(
        sorted_tiles,
        partial(_spanning_edges, settings.max_distance),
        "src long, dst long",
    )


def find_close_pairs(
    values: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs `i < j < ends[i]` whose fingerprints are within Hamming distance `radius`.

    Bit plane `p` holds bit `p` of every fingerprint, packed 64 per word. Each word operation updates the distances
    from a probe to a whole block, and a block is pruned once all of its distances exceed the radius.
    """
    bits = unpack_lanes(values[:, None]).T
    planes = pack_lanes(bits)
    probe_ids = np.flatnonzero(ends > np.arange(len(values)) + 1)
    first_blocks = (probe_ids + 1) // LANES
    n_blocks = (ends[probe_ids] - 1) // LANES - first_blocks + 1
    for part in slices_by_size(n_blocks, _BLOCKS_AT_ONCE):
        probes = np.repeat(probe_ids[part], n_blocks[part])
        blocks = concat_ranges(first_blocks[part], n_blocks[part])
        candidates = _lane_mask_from(probes + 1 - blocks * LANES) & ~_lane_mask_from(
            ends[probes] - blocks * LANES
        )
        distances = LaneCounter()
        for plane in range(BITS):
            distances.add(planes[plane][blocks] ^ bits[plane][probes] * ALL_LANES)
            if (plane + 1) % _PLANES_PER_CHECK == 0:
                candidates &= ~distances.exceeds(radius)
                active = np.flatnonzero(candidates)
                probes = probes[active]
                blocks = blocks[active]
                candidates = candidates[active]
                distances.keep(active)
                if not len(active):
                    break
        matches, lanes = np.nonzero(unpack_lanes(candidates[:, None]))
        yield probes[matches], blocks[matches] * LANES + lanes


def _lane_mask_from(start: np.ndarray) -> np.ndarray:
    return np.where(
        start < LANES,
        ALL_LANES << start.clip(0, LANES - 1).astype(np.uint64),
        np.uint64(0),
    )


def _row_key() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("variant"),
    ]


def _assign_components(documents: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Fingerprint each row and add its component's smallest fingerprint (`root`) and smallest id (`component_id`)."""
    rows = materialize_as_table(compute_fingerprints(documents, settings.shingle_words))
    fingerprints = materialize_as_table(
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    nodes = fingerprints.select(F.col("fingerprint").alias("id"), "first_id")
    components = connected_components(
        nodes, link_fingerprints(fingerprints, settings), first_id=F.min("first_id")
    )
    labels = components.select(
        F.col("id").alias("fingerprint"),
        F.col("component").alias("root"),
        F.col("first_id").alias("component_id"),
    )
    return salted_join(rows, labels, ["fingerprint"], spread_by=["doc_id"])


def _majority_bits(batches: Batches) -> Iterator[Arrays]:
    for batch in batches:
        counts = get_list_lengths(batch["hashes"])
        hashes = batch["hashes"].flatten().to_numpy()
        non_empty = np.flatnonzero(counts)
        starts = lengths_to_offsets(counts)[non_empty]
        votes = np.zeros((len(counts), BITS), np.int64)
        for byte, values in enumerate(
            np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
        ):
            for bit in range(8):
                votes[non_empty, 8 * byte + bit] = np.add.reduceat(
                    values >> bit & 1, starts, dtype=np.uint32
                )
        yield batch["doc_id"], batch["variant"], pack_lanes(
            2 * votes > counts[:, None]
        ).view(np.int64).ravel()


def _spanning_edges(radius: int, batches: Batches) -> Iterator[Arrays]:
    for batch in rebatch_by_key(batches, "tile"):
        fingerprints = batch["fingerprint"].to_numpy()
        tiles = batch["tile"].to_numpy()
        roots = np.arange(len(fingerprints))
        for left, right in find_close_pairs(
            fingerprints, np.searchsorted(tiles, tiles, "right"), radius
        ):
            roots = _union_roots(roots, left, right)
        non_roots = np.flatnonzero(fingerprints != fingerprints[roots])
        yield fingerprints[non_roots], fingerprints[roots[non_roots]]


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find: attach each pair's larger root to the smaller, compress paths, and repeat."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
