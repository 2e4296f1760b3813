"""Exact substring deduplication: remove passages that occur in an earlier document, using an FM-index per shard.

Querying every shard with every document would be quadratic in the corpus size, so shards are partitioned by content.
The *anchor* of a window of words is its minimizer: the smallest hash of its n-grams. Equal windows have equal anchors,
and adjacent windows usually share one, so a text splits into overlapping *passages* with one anchor each:

1. Shuffle only the anchors. Skip passages whose anchor occurs in no other document, as they can't be duplicates.
2. Extract the remaining passages from the texts and partition them into shards by anchor.
3. Index each shard and query the index with the shard's passages. Report matching statistics that reach the window
   length as intervals.

Hashes are only used for partitioning. Matching compares the actual words, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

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
    run_start_mask,
    slice_text_batches,
)
from cohortflow.llm.columns import sanitize_text
from cohortflow.llm.fm_index import FmIndex
from cohortflow.llm.words import Words
from cohortflow.operators.joins import broadcast_if_small
from cohortflow.workspace import materialize_and_release

WINDOW_WORDS = 13
PASSAGES_PER_ANCHOR = 8192

# A hash of the text distinguishes rows with the same id.
_ROW_KEY_COLUMNS = ["doc_id", "variant"]
_INTERVAL_SCHEMA = "doc_id long, variant int, start int, end int"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 2 << 20
_COPIES_TO_COMBINE = 3


def remove_repeats(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    passages_per_anchor: int = PASSAGES_PER_ANCHOR,
) -> DataFrame:
    """Remove from `text` every word covered by a window that also occurs in a document with a smaller `doc_id`.

    Windows are matched against the original input, ignoring whitespace differences. Words are removed along with their
    trailing whitespace; the rest of the text is unchanged. Returns one row per input row, with `n_words` and
    `n_removed` added or replaced and all other columns preserved. A null text stays null and has zero words. Rows with
    the same id are not deduplicated against each other, and rows with a null id are neither modified nor matched
    against. Texts are never truncated, and empty input gives empty output.
    """
    intervals = find_repeated_intervals(documents, window, passages_per_anchor)
    interval_set = F.collect_set(F.struct("start", "end")).alias("cuts")
    per_row = materialize_and_release(
        intervals.groupBy(*_ROW_KEY_COLUMNS).agg(interval_set)
    )
    base = documents.drop("n_words", "n_removed")
    rows = base.select(F.struct("*").alias("row"), *_row_key()).join(
        per_row.hint("merge"), _ROW_KEY_COLUMNS, "left"
    )
    schema = StructType(
        base.schema.toNullable().fields
        + StructType.fromDDL("n_words long, n_removed long").fields
    )
    return map_batches(rows.select("row", "cuts"), _remove_intervals, schema)


def find_repeated_intervals(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    passages_per_anchor: int = PASSAGES_PER_ANCHOR,
) -> DataFrame:
    """Return the word intervals `[start, end)` of each `doc_id` that occur in earlier documents. They may overlap.

    `variant` is the `hash` of the text. A skewed anchor with more than `passages_per_anchor` passages, such as a common
    phrase in many different contexts, is split into individual windows, each partitioned by the hash of all its words.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = documents.where(F.col("doc_id").isNotNull()).select(
        *_row_key(), sanitize_text().alias("text")
    )

    # In both passes over the texts, a row's shuffle key depends on the other rows in its slice. Sort the input so that
    # a task retried after executor loss sends every row to the same partition as the first attempt.
    ordered = texts.sortWithinPartitions(*_ROW_KEY_COLUMNS)
    anchored = map_batches(
        ordered,
        partial(_find_anchored_passages, window),
        f"anchor long, salt long, {_INTERVAL_SCHEMA}",
    )
    by_key = Window.partitionBy("anchor", "salt")
    is_shared = (F.min("doc_id").over(by_key) < F.max("doc_id").over(by_key)) | (
        F.min("end").over(by_key) == 0
    )
    flagged = anchored.withColumn("is_shared", is_shared)
    shared = materialize_and_release(
        flagged.where("is_shared AND end > 0").drop("salt", "is_shared")
    )

    skewed_anchors = (
        shared.groupBy("anchor").count().where(F.col("count") > passages_per_anchor)
    )
    candidates = (
        shared.join(broadcast_if_small(skewed_anchors), "anchor", "left")
        .repartition(*_ROW_KEY_COLUMNS)
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(
            F.collect_set(
                F.struct(
                    "anchor", "start", "end", F.isnotnull("count").alias("crowded")
                )
            ).alias("wanted")
        )
    )
    passages = map_batches(
        texts.join(candidates.hint("merge"), _ROW_KEY_COLUMNS).sortWithinPartitions(
            *_ROW_KEY_COLUMNS
        ),
        partial(_extract_passages, window),
        f"anchor long, passage string, {_INTERVAL_SCHEMA}",
    )
    shard_key = F.when(F.isnull("passage"), F.xxhash64(*_ROW_KEY_COLUMNS)).otherwise(
        F.coalesce("anchor", F.xxhash64("passage"))
    )
    shards = (
        passages.withColumn("anchor", shard_key)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id")
    )
    return map_batches(shards, partial(_search_shards, window), _INTERVAL_SCHEMA)


def _row_key() -> list:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash("text").alias("variant"),
    ]


def _find_anchored_passages(window: int, batches: Batches) -> Iterator[Arrays]:
    """Yield the anchor and word interval of each passage.

    An anchor found in several documents of one slice is known to be shared. Its passages get a per-slice salt, and an
    empty, unsalted marker row flags it as shared for other slices. This spreads frequent anchors across tasks.
    """
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        words = Words(batch["text"])
        n_windows = np.maximum(words.counts - window + 1, 0)
        row_ids = lengths_to_segment_ids(n_windows)
        window_starts = concat_ranges(words.offsets[:-1], n_windows)
        if not len(window_starts):
            continue
        anchors = _window_anchors(words, window)[window_starts]
        run_starts = np.flatnonzero(run_start_mask(anchors) | run_start_mask(row_ids))
        anchors = anchors[run_starts]
        row_ids = row_ids[run_starts]
        starts = window_starts[run_starts] - words.offsets[row_ids]
        ends = starts + np.diff(run_starts, append=len(window_starts)) + window - 1

        doc_ids = batch["doc_id"].to_numpy()[row_ids]
        unique_anchors, first_indices, anchor_ids, _ = np.unique_all(anchors)
        is_shared = (
            np.bincount(anchor_ids, doc_ids != doc_ids[first_indices][anchor_ids]) > 0
        )
        salts = np.where(is_shared[anchor_ids], (anchors.sum() ^ doc_ids[0]) | 1, 0)
        yield anchors, salts, *batch.select(_ROW_KEY_COLUMNS).take(
            row_ids
        ).columns, starts, ends
        yield unique_anchors[is_shared], *[np.zeros(is_shared.sum(), np.int64)] * 5


def _window_anchors(words: Words, window: int) -> np.ndarray:
    """Return the anchor of the window starting at each word, using n-grams of half the window length."""
    vocab, indices = words.encoded()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab.cast(pa.binary()).to_pylist()), np.uint64
    )[indices]
    ngram_size = max(1, window // 2)
    ngram_hashes = hashes
    for offset in range(1, ngram_size):
        ngram_hashes = ngram_hashes[:-1] * _HASH_MULTIPLIER + hashes[offset:]
    for _ in range(window - ngram_size):
        ngram_hashes = np.minimum(ngram_hashes[:-1], ngram_hashes[1:])
    return ngram_hashes.view(np.int64)


def _extract_passages(window: int, batches: Batches) -> Iterator[Arrays]:
    """Extract the text of candidate passages. Passages of skewed anchors become single windows with a null anchor.

    Passages with several copies in one slice are combined map-side: only the earliest copy keeps its text and is sent
    to the anchor's shard. Later copies are known duplicates and are emitted with a null passage.
    """
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        words = Words(batch["text"])
        fields = batch["wanted"].flatten().flatten()
        anchors, starts, ends, is_skewed = (
            field.to_numpy(zero_copy_only=False) for field in fields
        )
        n_splits = np.where(is_skewed, ends - starts - window + 1, 1)
        parents = lengths_to_segment_ids(n_splits)
        starts = concat_ranges(starts, n_splits)
        row_ids = lengths_to_segment_ids(get_list_lengths(batch["wanted"]))[parents]
        is_skewed = is_skewed[parents]
        ends = np.where(is_skewed, starts + window, ends[parents])

        tokens = words.strings.cast(pa.string()).take(
            concat_ranges(words.offsets[row_ids] + starts, ends - starts)
        )
        passages = pc.binary_join(
            list_array(tokens, lengths_to_offsets(ends - starts)), " "
        )
        doc_ids = batch["doc_id"].to_numpy()[row_ids]
        passage_ids = passages.dictionary_encode().indices.to_numpy()
        is_common = np.bincount(passage_ids)[passage_ids] >= _COPIES_TO_COMBINE
        is_duplicate = is_common & (
            doc_ids > _min_by_group(passage_ids, doc_ids)[passage_ids]
        )
        interval_columns = (
            *batch.select(_ROW_KEY_COLUMNS).take(row_ids).columns,
            starts,
            ends,
        )
        yield pa.array(anchors[parents], mask=is_skewed), pc.if_else(
            is_duplicate, None, passages
        ), *interval_columns


def _search_shards(window: int, batches: Batches) -> Iterator[Arrays]:
    """Search each batch as a shard. The last anchor may span batches, so its distinct passages are carried over."""
    carryover = []
    for batch in batches:
        yield batch.filter(batch["passage"].is_null()).select(
            [*_ROW_KEY_COLUMNS, "start", "end"]
        ).columns
        shard = pa.concat_batches([*carryover, batch.drop_null()])
        if shard.num_rows:
            yield _search_shard(shard, window)
            last_group = shard.filter(pc.equal(shard["anchor"], shard["anchor"][-1]))
            carryover = [
                last_group.take(
                    pc.index_in(
                        last_group["passage"].unique(), value_set=last_group["passage"]
                    )
                )
            ]


def _search_shard(shard: pa.RecordBatch, window: int) -> Arrays:
    encoded = shard["passage"].dictionary_encode()
    passage_ids = encoded.indices.to_numpy()
    words = Words(encoded.dictionary)
    _, symbols = words.encoded()
    _, doc_ranks = np.unique(shard["doc_id"].to_numpy(), return_inverse=True)
    min_ranks = _min_by_group(passage_ids, doc_ranks)
    index = FmIndex(symbols, words.counts, min_ranks)

    # Query each passage once for the first document that contains it, and once for all later documents.
    queries, query_ids = np.unique(
        passage_ids * 2 + (doc_ranks > min_ranks[passage_ids]), return_inverse=True
    )
    passages, is_later = np.divmod(queries, 2)
    n_windows = words.counts[passages] - window + 1
    window_queries = lengths_to_segment_ids(n_windows)
    window_starts = concat_ranges(0, n_windows)
    ends = words.offsets[passages][window_queries] + window_starts + window - 1
    match_lengths = index.matching_statistics(
        symbols, ends, (min_ranks[passages] + is_later)[window_queries], window
    )

    hits = np.flatnonzero(match_lengths >= window)
    run_starts = np.flatnonzero(
        run_start_mask(hits - np.arange(len(hits)))
        | run_start_mask(window_queries[hits])
    )
    lengths = np.diff(run_starts, append=len(hits)) + window - 1
    n_runs = np.bincount(window_queries[hits[run_starts]], minlength=len(queries))
    rows = lengths_to_segment_ids(n_runs[query_ids])
    runs = concat_ranges(lengths_to_offsets(n_runs)[query_ids], n_runs[query_ids])
    starts = shard["start"].to_numpy()[rows] + window_starts[hits[run_starts]][runs]
    return (
        *shard.select(_ROW_KEY_COLUMNS).take(rows).columns,
        starts,
        starts + lengths[runs],
    )


def _min_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    min_values = np.full(groups.max() + 1, values.max())
    np.minimum.at(min_values, groups, values)
    return min_values


def _remove_intervals(batches: Batches) -> Iterator[Arrays]:
    for batch in batches:
        rows = pa.RecordBatch.from_struct_array(batch["row"])
        words = Words(rows["text"].fill_null(""))
        starts, ends = (field.to_numpy() for field in batch["cuts"].flatten().flatten())
        is_removed = np.zeros(len(words.starts), bool)
        is_removed[
            concat_ranges(
                np.repeat(words.offsets[:-1], get_list_lengths(batch["cuts"])) + starts,
                ends - starts,
            )
        ] = True

        removed = np.flatnonzero(is_removed)
        row_ids = words.owners[removed]
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[removed + 1],
            words.text_offsets[row_ids + 1],
        )
        byte_lengths = byte_ends - words.starts[removed]
        n_removed = np.bincount(row_ids, minlength=rows.num_rows)
        offsets = (
            words.text_offsets
            - lengths_to_offsets(byte_lengths)[lengths_to_offsets(n_removed)]
        )
        texts = binary_array(
            np.delete(words.data, concat_ranges(words.starts[removed], byte_lengths)),
            offsets,
        )
        texts = pc.if_else(rows["text"].is_null(), None, texts.view(pa.large_string()))
        yield *rows.set_column(
            rows.schema.get_field_index("text"), "text", texts
        ).columns, words.counts, n_removed
