"""Pack tokenised documents into as few fixed-length sequences as possible.

Uses the minimum bin slack heuristic (Gupta and Ho, 1999), with a seed in every bin (Fleszar and Hindi, 2002).
Pieces are hash-partitioned into groups of bounded size, each with the corpus's length distribution, and the groups are
packed independently. This wastes less than one sequence per group. Packing operates on lengths only, not tokens.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortflow.llm.batches import (
    Arrays,
    Batches,
    binary_array,
    get_list_lengths,
    list_array,
    map_batches,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    slice_text_batches,
)
from cohortflow.llm.columns import sanitize_text
from cohortflow.llm.vocabulary import PieceCache, broadcast_file
from cohortflow.llm.words import Words
from cohortflow.workspace import materialize_as_table, ship_library

SEQUENCE_TOKENS = 2048
PIECES_PER_GROUP = 200_000
CACHE_BYTES = 48 << 20

_WORDS_PER_BATCH = 512
_SPACING_PROBE = "One  two,\n3 it 's\t. four "


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each `text` with a `tokenizers` file, append `end_id`, and split documents longer than `max_tokens`.

    Returns `doc_id`, the 0-based `piece` index, its `start` token offset in the document, its `length`, and its
    `token_ids` as little-endian unsigned 32-bit integers. Null or empty text yields only `end_id`. Rows with null or
    duplicate ids are still tokenised, and empty input gives an empty result. Other columns are ignored.
    """
    definition = broadcast_file(documents.sparkSession, tokenizer_path)

    def tokenize_partition(batches: Batches) -> Iterator[Arrays]:
        for batch in slice_text_batches(batches):
            ids, offsets = _build_tokenizer(definition.value)(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // max_tokens)
            doc_idx = lengths_to_segment_ids(piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            lengths = np.minimum(
                doc_lengths[doc_idx] - piece_idx * max_tokens, max_tokens
            )
            token_bytes = binary_array(
                ids.view(np.uint8), lengths_to_offsets(lengths) * ids.itemsize
            )
            yield batch["doc_id"].take(
                doc_idx
            ), piece_idx, piece_idx * max_tokens, lengths, token_bytes

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    return map_batches(
        texts,
        tokenize_partition,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def pack(
    pieces: DataFrame,
    max_tokens: int = SEQUENCE_TOKENS,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Bin-pack rows by `length`, assigning a `sequence_id` and `offset` so that each sequence's pieces are contiguous.

    All other columns are preserved, and duplicate rows are assigned separately. Both new columns are null if a row's
    length is null, not positive or above `max_tokens`. Assignment among rows of equal length depends on the input's
    partitioning. Empty input gives an empty result.
    """
    ship_library(pieces.sparkSession)
    row_structs = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row")
    )
    with_row_ids = materialize_as_table(
        row_structs.withColumn("number", F.monotonically_increasing_id())
    )
    num_groups = max(1, math.ceil(with_row_ids.count() / pieces_per_group))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "ascending"), ("number", "ascending")])
        bin_ids, offsets = _assign_bins(group["length"].to_numpy(), max_tokens)
        sequence_ids = bin_ids * num_groups + group["group"].to_numpy()
        return pa.table(
            {"number": group["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        with_row_ids.select(
            "number",
            "row.length",
            F.pmod(F.xxhash64("number"), F.lit(num_groups)).alias("group"),
        )
        .where(F.col("length").between(1, max_tokens))
        .groupBy("group")
        .applyInArrow(pack_group, "number long, sequence_id long, offset long")
    )
    return with_row_ids.join(assignments, "number", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with its `token_ids` and its pieces' `doc_ids` and `offsets`.

    Unassigned rows are dropped, null `doc_id`s are preserved, and other columns are ignored. Empty input gives an
    empty result.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences = (
        packed.where(F.isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
        ).alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def minimum_slack_bins(
    counts: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return a packing plan of (lengths in a bin, number of such bins) pairs, given piece counts by length.

    Each bin is seeded with the pieces that are hardest to place. That is usually the longest piece, but when long
    pieces or a single length dominate, they would be left over with nothing to fill their slack. Three seeding
    strategies are therefore tried, and the plan with the fewest bins is returned.
    """

    def seed_longest(remaining: Mapping[int, int], available: list[int]) -> list[int]:
        return available[-1:]

    def seed_pair(remaining: Mapping[int, int], available: list[int]) -> list[int]:
        longest = available[-1]
        num_fitting = bisect_right(
            available, capacity - longest, hi=len(available) - (remaining[longest] == 1)
        )
        return [longest, available[num_fitting - 1]] if num_fitting else [longest]

    def seed_max_slack(remaining: Mapping[int, int], available: list[int]) -> list[int]:
        length = max(
            available,
            key=lambda length: remaining[length]
            * (capacity % length)
            / (capacity // length),
        )
        return [length] * min(remaining[length], capacity // length)

    plans = (
        list(_fill_bins(Counter(counts), capacity, fn))
        for fn in (seed_longest, seed_pair, seed_max_slack)
    )
    return min(plans, key=lambda plan: sum(num_bins for _, num_bins in plan))


def _fill_bins(
    counts: Counter, capacity: int, seed_fn: Callable
) -> Iterator[tuple[list[int], int]]:
    """Yield (packing pattern, number of bins) pairs until `counts` is exhausted.

    A pattern stays optimal while enough of its pieces remain, so it is computed only once.
    """
    available = sorted(counts)
    while available:
        seed = seed_fn(counts, available)
        counts.subtract(seed)
        pattern = seed + find_fullest_combination(
            counts, available, capacity - sum(seed)
        )
        counts.update(seed)
        pattern_counts = Counter(pattern)
        num_bins = min(
            counts[length] // per_bin for length, per_bin in pattern_counts.items()
        )
        for length, per_bin in pattern_counts.items():
            counts[length] -= per_bin * num_bins
            if not counts[length]:
                available.remove(length)
        yield pattern, num_bins


def find_fullest_combination(
    counts: Mapping[int, int], available: list[int], capacity: int
) -> list[int]:
    """Return the lengths from `counts` with the largest sum that fits in `capacity` (bounded subset sum).

    `available` lists the lengths in ascending order. Bit `s` of a bitset records whether the sum `s` is reachable. Long
    pieces are tried first and the search stops at the first exact fit, saving short pieces for gaps only they can fill.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in reversed(available[: bisect_right(available, capacity)]):
        for _ in range(min(counts[length], capacity // length)):
            steps.append((length, reachable))
            reachable |= reachable << length & capacity_mask
        if reachable >> capacity:
            break
    selected = []
    remaining_sum = reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> remaining_sum & 1:
            selected.append(length)
            remaining_sum -= length
    return selected


def _assign_bins(
    sorted_lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    lengths, first_indices, _, counts = (
        array.tolist() for array in np.unique_all(sorted_lengths)
    )
    next_row = dict(zip(lengths, first_indices))
    next_bin = 0
    bin_ids, offsets = np.empty((2, len(sorted_lengths)), np.int64)
    for pattern, num_bins in minimum_slack_bins(dict(zip(lengths, counts)), capacity):
        for length, offset in zip(pattern, lengths_to_offsets(pattern)):
            rows = slice(next_row[length], next_row[length] + num_bins)
            bin_ids[rows], offsets[rows], next_row[length] = (
                np.arange(next_bin, next_bin + num_bins),
                offset,
                rows.stop,
            )
        next_bin += num_bins
    return bin_ids, offsets


@lru_cache(maxsize=1)
def _build_tokenizer(definition: bytes):
    """Return a function that encodes texts into a flat array of token ids and per-text offsets.

    If the tokenizer discards whitespace, a word's encoding is independent of context, so encodings are cached per word.
    """
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    full_text, *words = tokenizer.encode_batch(
        [_SPACING_PROBE, *_SPACING_PROBE.split()], add_special_tokens=False
    )
    if tokenizer.pre_tokenizer and full_text.ids == [
        token_id for word in words for token_id in word.ids
    ]:
        return partial(
            _encode_by_word, PieceCache(partial(_encode_words, tokenizer), CACHE_BYTES)
        )
    return partial(_encode_whole, tokenizer)


def _encode_whole(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.int32)
        for text in texts.to_pylist()
    ]
    return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))


def _encode_by_word(
    cache: PieceCache, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts)
    unique_words, indices = words.encoded()
    ids = cache.ids_of(unique_words).take(indices)
    return (
        ids.flatten().to_numpy(),
        lengths_to_offsets(get_list_lengths(ids))[words.offsets],
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    ids, token_counts = [], []
    for start in range(0, len(words), _WORDS_PER_BATCH):
        batch = words[start : start + _WORDS_PER_BATCH].cast(pa.string()).to_pylist()
        encoded = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoded.ids, np.int32))
        token_counts.append(
            np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
        )
    return list_array(
        np.concatenate(ids), lengths_to_offsets(np.concatenate(token_counts))
    )
