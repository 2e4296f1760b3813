"""Exact BM25 document ranking for text queries, using integer scores.

The index is partitioned by document. Each shard is one row with its own posting lists, so indexing and searching never
shuffle document text or postings, regardless of term skew. Queries are broadcast to the shards in blocks.

Within a shard, queries are evaluated with the hybrid algorithm of Fontoura et al. (2011). Short posting lists are
scored term-at-a-time. Their accumulators then act as one posting list with a single upper bound, while the long lists
are traversed document-at-a-time, pruning documents by their score upper bounds.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.batches import (
    Arrays,
    Batches,
    rows_to_columns,
    binary_array,
    get_string_buffers,
    list_array,
    map_batches,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    slice_text_batches,
)
from cohortflow.llm.columns import sanitize_text
from cohortflow.llm.words import Words
from cohortflow.workspace import materialize_and_release

SHARD_BYTES = 6 << 20
TERMS_PER_BLOCK = 500_000

# A posting references its document by a 16-bit index within the shard.
_SHARD_DOCUMENTS = 1 << 16
_SHARD_SCHEMA = """
    n_documents long, n_terms long, doc_ids array<long>, lengths array<long>,
    terms array<string>, list_sizes array<int>, places binary, frequencies binary
"""

# Terms are runs of ASCII letters, digits and non-ASCII code points. Only A-Z are lowercased.
_CASE_FOLD_TABLE = np.array(
    [
        byte if byte >= 0x80 or chr(byte).isalnum() else 0x20
        for byte in bytes(range(256)).lower()
    ],
    "u1",
)


@dataclass(frozen=True)
class SearchSettings:
    """BM25 search settings: `top` results per query, with k1 in tenths and b in hundredths.

    A posting list is long if it covers more than `long_share` of its shard's documents. `long_share` and
    `terms_per_block` (the number of query terms per broadcast) affect performance only, never the results.
    """

    top: int = 10
    k1_tenths: int = 8
    b_hundredths: int = 90
    long_share: float = 0.25
    terms_per_block: int = TERMS_PER_BLOCK

    def __post_init__(self):
        if (
            min(self.top, self.terms_per_block) < 1
            or self.k1_tenths < 0
            or not 0 <= self.b_hundredths <= 100
        ):
            raise ValueError("sizes must be positive, k1 at least 0, and b from 0 to 1")


class LexicalIndex:
    """An inverted index of all terms. Save `shards` to persist it, or union the shards of several corpora to merge."""

    def __init__(self, shards: DataFrame):
        self.shards = shards
        totals = shards.agg(F.sum("n_documents"), F.sum("n_terms")).first()
        self.n_documents, self.n_terms = (total or 0 for total in totals)

    @classmethod
    def build(
        cls, documents: DataFrame, shard_bytes: int = SHARD_BYTES
    ) -> "LexicalIndex":
        """Index the full `text` of each document by `doc_id`.

        Rows with a null id or no terms (including null and empty texts) are excluded from both results and corpus
        statistics. Duplicate rows are indexed as separate documents. A very long text only enlarges its shard, empty
        input produces an empty index, and other columns are ignored.
        """
        valid_df = documents.select(
            F.col("doc_id").cast("long"), sanitize_text().alias("text")
        ).where(F.isnotnull("doc_id"))
        shards = map_batches(
            valid_df,
            lambda batches: map(
                _build_inverted_index, _rebatch_into_shards(batches, shard_bytes)
            ),
            _SHARD_SCHEMA,
        )
        return cls(materialize_and_release(shards))

    def search(
        self, items: DataFrame, settings: SearchSettings = SearchSettings()
    ) -> DataFrame:
        """Return the top `doc_id`s with a positive `score` for each `item_id`'s `text`, with a 1-based `rank`.

        Each distinct query term contributes its weight (in thousandths) times its saturated term frequency (in
        millionths). Ties are broken by ascending `doc_id`. Rows with the same `item_id`, including null, are merged
        into one query. Items with no indexed terms and empty input produce no rows. Other columns are ignored.
        """
        weighted_terms = materialize_and_release(self.term_weights(items))
        n_blocks = max(1, math.ceil(weighted_terms.count() / settings.terms_per_block))
        block_id = F.pmod(F.xxhash64("item_id"), F.lit(n_blocks))
        results = (
            self._search_block(weighted_terms.where(block_id == block), settings)
            for block in range(n_blocks)
        )
        return reduce(DataFrame.union, results)

    def term_weights(self, items: DataFrame) -> DataFrame:
        """Return each item's distinct indexed terms with their IDF as `weight`, keeping only positive weights."""

        def tokenize_batch(texts: pa.Array) -> Arrays:
            terms = _tokenize(texts)
            return [list_array(terms.strings.cast(pa.string()), terms.offsets)]

        tokenized = map_texts(
            items.select("item_id", "text"), tokenize_batch, "terms array<string>"
        )
        query_terms = materialize_and_release(
            tokenized.select("item_id", F.explode("terms").alias("term")).distinct()
        )
        list_sizes = self.shards.select(
            F.inline(F.arrays_zip("terms", "list_sizes"))
        ).toDF("term", "size")
        idf = F.floor(
            1000 * F.ln(F.lit(2.0 * self.n_documents + 2) / (2 * F.sum("size") + 1))
        )
        weights = (
            list_sizes.join(query_terms.select("term"), "term", "left_semi")
            .groupBy("term")
            .agg(idf.alias("weight"))
        )
        return query_terms.join(weights.where(F.col("weight") > 0), "term").select(
            "item_id", "term", "weight"
        )

    def _search_block(
        self, weighted_terms: DataFrame, settings: SearchSettings
    ) -> DataFrame:
        broadcast_terms = weighted_terms.sparkSession.sparkContext.broadcast(
            weighted_terms.toArrow()
        )
        corpus_size = self.n_documents, self.n_terms

        def search_partition(batches: Batches) -> Iterator[tuple]:
            terms = broadcast_terms.value["term"].combine_chunks().dictionary_encode()
            queries: dict[object, _Query] = {}
            item_ids, weights = (
                broadcast_terms.value[name].to_pylist()
                for name in ("item_id", "weight")
            )
            for item_id, term_id, weight in zip(
                item_ids, terms.indices.to_pylist(), weights
            ):
                queries.setdefault(item_id, _Query(settings.top)).terms.append(
                    (term_id, weight)
                )
            for batch in batches:
                for i in range(len(batch)):
                    shard = _Shard(
                        batch[i : i + 1], terms.dictionary, *corpus_size, settings
                    )
                    for query in queries.values():
                        shard.evaluate(query)
            for item_id, query in queries.items():
                yield from (
                    (item_id, -negated_id, score) for score, negated_id in query.best
                )

        schema = f"item_id {weighted_terms.schema['item_id'].dataType.simpleString()}, doc_id long, score long"
        candidates = map_batches(
            self.shards,
            lambda batches: rows_to_columns(search_partition(batches)),
            schema,
        )
        rank = F.row_number().over(
            Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
        )
        ranked = candidates.select("item_id", rank.alias("rank"), "doc_id", "score")
        top_results = materialize_and_release(
            ranked.where(F.col("rank") <= settings.top)
        )
        broadcast_terms.unpersist()
        return top_results


def _tokenize(texts: pa.Array) -> Words:
    data, offsets = get_string_buffers(texts)
    return Words(binary_array(_CASE_FOLD_TABLE[data], offsets))


def _rebatch_into_shards(batches: Batches, shard_bytes: int) -> Batches:
    buffer, n_bytes, n_rows = [], 0, 0
    for batch in slice_text_batches(batches, shard_bytes):
        for start in range(0, len(batch), _SHARD_DOCUMENTS):
            chunk = batch[start : start + _SHARD_DOCUMENTS]
            if n_bytes >= shard_bytes or n_rows + len(chunk) > _SHARD_DOCUMENTS:
                yield pa.concat_batches(buffer)
                buffer, n_bytes, n_rows = [], 0, 0
            buffer = [*buffer, chunk]
            n_bytes = n_bytes + chunk.nbytes
            n_rows = n_rows + len(chunk)
    if buffer:
        yield pa.concat_batches(buffer)


def _build_inverted_index(documents: pa.RecordBatch) -> Arrays:
    """Build a shard row, with posting lists concatenated in term order and frequencies in the smallest usable dtype."""
    terms = _tokenize(documents["text"])
    vocabulary, term_ids = terms.encoded()
    term_doc_keys = np.sort(term_ids * np.int64(_SHARD_DOCUMENTS) + terms.owners)
    run_starts = np.flatnonzero(run_start_mask(term_doc_keys))
    frequencies = np.diff(run_starts, append=len(term_doc_keys))
    term_ids, doc_indices = np.divmod(term_doc_keys[run_starts], _SHARD_DOCUMENTS)
    arrays = (
        documents["doc_id"],
        terms.counts,
        vocabulary.cast(pa.string()),
        np.bincount(term_ids).astype(np.int32),
    )
    return (
        [np.count_nonzero(terms.counts)],
        [len(term_doc_keys)],
        *(list_array(values, [0, len(values)]) for values in arrays),
        [doc_indices.astype("<u2").tobytes()],
        [
            frequencies.astype(
                f"<u{np.min_scalar_type(frequencies.max(initial=0)).itemsize}"
            ).tobytes()
        ],
    )


class _Query:
    """An item's (term id, weight) pairs and its top-k heap across the shards a task has processed."""

    def __init__(self, top: int):
        self.top = top
        self.terms: list[tuple[int, int]] = []
        self.best: list[tuple[int, int]] = []
        self.threshold = 1

    def offer(self, score: int, doc_id: int) -> None:
        """Update the top-k heap and `threshold`, the minimum competitive score. A tie may still win on `doc_id`."""
        (heapq.heappush if len(self.best) < self.top else heapq.heappushpop)(
            self.best, (score, -doc_id)
        )
        if len(self.best) == self.top:
            self.threshold = max(self.threshold, self.best[0][0])


class _PostingCursor:
    """A forward-only cursor over a posting list. `bound` is an upper bound on the list's contribution to any score."""

    __slots__ = ("_at", "_impacts", "_places", "_weight", "bound", "place")

    def __init__(
        self, doc_indices: np.ndarray, impacts: np.ndarray, weight: int, bound: int
    ):
        self._places = memoryview(doc_indices)
        self._impacts = memoryview(impacts)
        self._weight = weight
        self.bound = bound
        self._at, self.place = 0, self._places[0]

    def take(self, doc_index: int) -> int:
        """Advance past `doc_index` and return this list's contribution to that document's score."""
        if self.place > doc_index:
            return 0
        doc_indices, contribution = self._places, 0
        pos = (
            self._at
            if self.place == doc_index
            else bisect_left(doc_indices, doc_index, self._at)
        )
        if pos < len(doc_indices) and doc_indices[pos] == doc_index:
            contribution = self._weight * self._impacts[pos]
            pos = pos + 1
        self._at, self.place = pos, (
            doc_indices[pos] if pos < len(doc_indices) else _SHARD_DOCUMENTS
        )
        return contribution


class _Shard:
    """A shard's posting lists for the terms in a query block. A posting's impact is its saturated term frequency."""

    def __init__(
        self,
        row: pa.RecordBatch,
        terms: pa.Array,
        n_documents: int,
        n_terms: int,
        settings: SearchSettings,
    ):
        self._doc_ids = row["doc_ids"].flatten().to_pylist()
        self._longest_short = settings.long_share * len(self._doc_ids)
        term_ids = (
            pc.index_in(row["terms"].flatten(), value_set=terms)
            .fill_null(-1)
            .to_numpy()
        )
        sizes = row["list_sizes"].flatten().to_numpy()
        is_query_term = term_ids >= 0
        postings = concat_ranges(
            lengths_to_offsets(sizes)[:-1][is_query_term], sizes[is_query_term]
        )
        offsets = lengths_to_offsets(sizes[is_query_term])

        doc_indices, frequencies = (
            np.frombuffer(row["places"][0].as_buffer(), "<u2"),
            row["frequencies"][0].as_buffer(),
        )
        itemsize = len(frequencies) // len(doc_indices) if len(doc_indices) else 1
        doc_indices, frequencies = doc_indices[postings], np.frombuffer(
            frequencies, f"<u{itemsize}"
        )[postings].astype(np.int64)
        b = settings.b_hundredths
        lengths = row["lengths"].flatten().to_pylist()
        norms = np.array(
            [
                100 - b + b * length * n_documents // max(n_terms, 1)
                for length in lengths
            ],
            np.int64,
        )
        impacts = (
            10**9
            * frequencies
            // (1000 * frequencies + settings.k1_tenths * norms[doc_indices])
        )

        max_impacts = np.maximum.reduceat(impacts, offsets[:-1]).tolist()
        spans = map(slice, offsets[:-1].tolist(), offsets[1:].tolist())
        self._lists = {
            term_id: (doc_indices[span], impacts[span], max_impact)
            for term_id, span, max_impact in zip(
                term_ids[is_query_term].tolist(), spans, max_impacts
            )
        }

    def evaluate(self, query: _Query) -> None:
        """Update the query's top-k heap with every competitive document in this shard."""
        partial_scores = np.zeros(len(self._doc_ids), np.int64)
        cursors = []
        for term_id, weight in query.terms:
            if term_id in self._lists:
                doc_indices, impacts, max_impact = self._lists[term_id]
                if len(doc_indices) > self._longest_short:
                    cursors.append(
                        _PostingCursor(
                            doc_indices, impacts, weight, weight * max_impact
                        )
                    )
                else:
                    partial_scores[doc_indices] += weight * impacts

        # Partial scores are lower bounds on final scores, so they can raise the threshold before the traversal starts.
        if len(partial_scores) >= query.top:
            query.threshold = max(
                query.threshold,
                int(np.partition(partial_scores, -query.top)[-query.top]),
            )
        cursors.sort(key=lambda cursor: cursor.bound)
        candidates = np.flatnonzero(
            partial_scores
            >= max(1, query.threshold - sum(cursor.bound for cursor in cursors))
        )
        if len(candidates):
            cursors.append(
                _PostingCursor(
                    candidates, partial_scores[candidates], 1, int(partial_scores.max())
                )
            )
        self._walk(cursors, query)

    def _walk(self, cursors: list[_PostingCursor], query: _Query) -> None:
        """Run MaxScore. Non-essential lists (combined bounds below the threshold) are probed but add no candidates."""
        cumulative_bounds = list(accumulate(cursor.bound for cursor in cursors))
        threshold = None
        while True:
            if threshold != query.threshold:
                threshold = query.threshold
                pivot = bisect_left(cumulative_bounds, threshold)
                essential, non_essential = (
                    cursors[pivot:],
                    list(zip(cursors[:pivot], cumulative_bounds))[::-1],
                )
            doc_index = min(
                [cursor.place for cursor in essential], default=_SHARD_DOCUMENTS
            )
            if doc_index == _SHARD_DOCUMENTS:
                return
            score = sum([cursor.take(doc_index) for cursor in essential])
            for cursor, remaining_bound in non_essential:
                if score + remaining_bound < threshold:
                    break
                score += cursor.take(doc_index)
            if score >= threshold:
                query.offer(score, self._doc_ids[doc_index])
