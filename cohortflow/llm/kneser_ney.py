"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) with counts stored in Spark tables.

The model operates on UTF-8 bytes, so it needs no tokenizer or vocabulary, supports any script, and packs each n-gram
into a single integer. N-grams are never pruned.

Scoring joins each text's n-grams to the count tables, which are sharded by context. The most frequent n-grams would be
hot keys that skew this join, so their probabilities are precomputed and broadcast.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortflow.llm.batches import (
    Arrays,
    Batches,
    get_string_buffers,
    list_array,
    map_batches,
    lengths_to_offsets,
    run_start_mask,
    slice_text_batches,
)
from cohortflow.llm.columns import sanitize_text
from cohortflow.workspace import materialize_and_release

ORDER = 5

# An n-gram is hot if its relative frequency in the trusted corpus exceeds 1 / HOT_ONE_IN, so at most this many are hot.
HOT_ONE_IN = 2_000_000

# Start padding and end-of-text markers. Neither byte occurs in valid UTF-8.
START, END = 0xFF, 0xFE

# Fallback discounts for counts of 1, 2 and 3+, used when an order has too few n-grams to estimate them.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

_SLICE_BYTES = 1 << 20
_POSTINGS_PER_BATCH = 1 << 19
_OCCURRENCES_SCHEMA = (
    "n_symbols long, hot_log double, gram long, rows array<long>, times array<int>"
)


@dataclass(frozen=True)
class KneserNeyModel:
    """A byte-level Kneser-Ney model backed by two DataFrames.

    `counts` holds the `count` of each `gram` at every `order`: raw occurrences at the highest order, and continuation
    counts (distinct predecessors) at lower orders.

    `contexts` holds, for each `order` and `context`, the discounted next-byte probabilities (`shares`, at most 256
    entries) and the `backoff` weight that discounting reserves for the shorter context.
    """

    order: int
    counts: DataFrame
    contexts: DataFrame

    @classmethod
    def train(cls, trusted: DataFrame, order: int = ORDER) -> "KneserNeyModel":
        """Train on the full `text` of every row. Nulls are treated as empty, and empty input gives a uniform model."""
        if not 1 <= order <= 7:
            raise ValueError("the order must be from 1 to 7")
        texts_df = trusted.select(sanitize_text().alias("text"))
        partial_counts_df = map_batches(
            texts_df, partial(_count_ngrams, order), "gram long, count long"
        )
        levels = [
            materialize_and_release(
                partial_counts_df.groupBy("gram").agg(F.sum("count").alias("count"))
            )
        ]
        for lower_order in range(order - 1, 0, -1):
            levels.append(
                levels[-1].groupBy(_ngram_suffix(lower_order).alias("gram")).count()
            )
        counts_by_order = (
            level.withColumn("order", F.lit(order - i))
            for i, level in enumerate(levels)
        )
        counts_df = materialize_and_release(reduce(DataFrame.union, counts_by_order))

        counts_of_counts = (
            counts_df.where(F.col("count") <= 4)
            .groupBy("order", F.col("count").alias("times"))
            .count()
            .collect()
        )
        discounts = [
            estimate_discounts(
                {
                    freq: n
                    for gram_order, freq, n in counts_of_counts
                    if gram_order == level
                }
            )
            for level in range(1, order + 1)
        ]
        discount = F.lit(list(map(list, discounts)))[F.col("order") - 1][
            F.least("count", F.lit(3)) - 1
        ]
        contexts_df = counts_df.groupBy(
            "order", F.shiftright("gram", 8).alias("context")
        ).agg(
            F.sum("count").alias("total"),
            (F.sum(discount) / F.sum("count")).alias("backoff"),
            F.map_from_entries(
                F.collect_list(F.struct(_ngram_suffix(1), F.col("count") - discount))
            ).alias("left"),
        )
        discounted_probs = F.transform_values(
            "left", lambda _, count: count / F.col("total")
        ).alias("shares")
        return cls(
            order,
            counts_df,
            materialize_and_release(
                contexts_df.select("order", "context", "backoff", discounted_probs)
            ),
        )

    def log_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Given distinct `gram` values, return the natural log probability (`log`) of each last byte in its context."""
        probs_df = ngrams.select("gram", F.lit(1 / 256).alias("chance"))
        for order in range(1, self.order + 1):
            contexts_df = self.contexts.where(F.col("order") == order)
            discounted_prob = F.coalesce(
                F.try_element_at("shares", _ngram_suffix(1)), F.lit(0.0)
            )
            interpolated_prob = discounted_prob + F.coalesce(
                "backoff", F.lit(1.0)
            ) * F.col("chance")
            # Broadcast the two lowest orders, which have at most 1 and 256 contexts.
            probs_df = probs_df.join(
                F.broadcast(contexts_df) if order <= 2 else contexts_df,
                F.shiftright(_ngram_suffix(order), 8) == F.col("context"),
                "left",
            ).select("gram", interpolated_prob.alias("chance"))
        return probs_df.select("gram", F.log("chance").alias("log"))

    def perplexities(
        self, documents: DataFrame, hot_one_in: int = HOT_ONE_IN
    ) -> DataFrame:
        """Replace each row's `text` with its per-byte `perplexity`. Other columns pass through, so keep them small.

        The end-of-text marker is also scored, so null or empty text still has a perplexity.
        """
        top_order_df = self.counts.where(F.col("order") == self.order)
        total = top_order_df.agg(F.sum("count")).first()[0] or 0
        hot_table = self.log_probabilities(
            top_order_df.where(F.col("count") > total / hot_one_in)
        ).toArrow()
        shared_hot = documents.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in hot_table.columns]
        )

        texts_df = documents.select(
            F.monotonically_increasing_id().alias("row"),
            F.struct("*")
            .withField("perplexity", F.lit(0.0))
            .dropFields("text")
            .alias("others"),
            sanitize_text().alias("text"),
        )
        schema = StructType(
            [
                *texts_df.drop("text").schema.toNullable(),
                *StructType.fromDDL(_OCCURRENCES_SCHEMA),
            ]
        )
        occurrences_df = materialize_and_release(
            map_batches(
                texts_df, partial(_emit_occurrences, self.order, shared_hot), schema
            )
        )
        postings_df = occurrences_df.where(F.isnotnull("gram")).select(
            "gram", "rows", "times"
        )
        cold_scores_df = (
            postings_df.join(
                materialize_and_release(
                    self.log_probabilities(postings_df.select("gram").distinct())
                ),
                "gram",
            )
            .select("log", F.inline(F.arrays_zip("rows", "times")))
            .groupBy(F.col("rows").alias("row"))
            .agg(F.sum(F.col("log") * F.col("times")).alias("rest_log"))
        )
        mean_log_prob = (F.col("hot_log") + F.coalesce("rest_log", F.lit(0.0))) / F.col(
            "n_symbols"
        )
        scored_df = occurrences_df.where(F.isnotnull("row")).join(
            cold_scores_df, "row", "left"
        )
        output_struct = F.col("others").withField(
            "perplexity", F.round(F.exp(-mean_log_prob), 6)
        )
        return scored_df.select(output_struct.alias("whole")).select("whole.*")


def estimate_discounts(counts_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    if not all(counts_of_counts.get(count) for count in (1, 2, 3, 4)):
        return DEFAULT_DISCOUNTS
    scale = counts_of_counts[1] / (counts_of_counts[1] + 2 * counts_of_counts[2])
    discounts = tuple(
        count
        - (count + 1) * scale * counts_of_counts[count + 1] / counts_of_counts[count]
        for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else DEFAULT_DISCOUNTS


def _ngram_suffix(n_bytes: int) -> Column:
    return F.col("gram").bitwiseAND(256**n_bytes - 1)


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end-of-text marker, plus each text's offset into that array."""
    data, offsets = get_string_buffers(texts)
    separator = np.array([END] + [START] * 7, np.uint8)
    delimited = np.insert(
        data, np.repeat(offsets[1:], len(separator)), np.tile(separator, len(texts))
    )
    padded = np.concatenate([separator[1:], delimited])
    byte_windows = np.ndarray(len(delimited), ">i8", padded, strides=1)
    return (byte_windows & 256**order - 1)[delimited != START], lengths_to_offsets(
        np.diff(offsets) + 1
    )


def _count_ngrams(order: int, batches: Batches) -> Iterator[Arrays]:
    for batch in slice_text_batches(batches):
        yield np.unique(_extract_ngrams(batch["text"], order)[0], return_counts=True)


def _emit_occurrences(
    order: int, shared_hot: Broadcast, batches: Batches
) -> Iterator[Arrays]:
    """Yield one row per text with the summed log probability of its hot n-grams, and postings for all other n-grams."""
    hot_ngrams = pd.Index(shared_hot.value[0])
    hot_log_probs = np.append(shared_hot.value[1], 0.0)
    buffer = []
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        ngrams, offsets = _extract_ngrams(batch["text"], order)
        hot_idx = hot_ngrams.get_indexer(ngrams)
        hot_log_sums = np.add.reduceat(hot_log_probs[hot_idx], offsets[:-1])
        yield *batch.drop_columns("text").columns, np.diff(offsets), hot_log_sums, *[
            pa.nulls(batch.num_rows)
        ] * 3

        cold_positions = np.flatnonzero(hot_idx < 0)
        buffer.append(
            (
                ngrams[cold_positions],
                batch["row"].to_numpy()[
                    np.searchsorted(offsets, cold_positions, "right") - 1
                ],
            )
        )
        if sum(len(row_ids) for _, row_ids in buffer) >= _POSTINGS_PER_BATCH:
            yield _build_postings(buffer)
            buffer = []
    if buffer:
        yield _build_postings(buffer)


def _build_postings(occurrences: list[tuple[np.ndarray, np.ndarray]]) -> Arrays:
    """Build one posting list per n-gram, with the ids of the rows that contain it and its count in each."""
    ngrams, row_ids = map(np.concatenate, zip(*occurrences))
    sort_idx = np.argsort(ngrams, kind="stable")
    run_starts = np.flatnonzero(
        run_start_mask(ngrams[sort_idx]) | run_start_mask(row_ids[sort_idx])
    )
    ngrams, row_ids, counts = (
        ngrams[sort_idx[run_starts]],
        row_ids[sort_idx[run_starts]],
        np.diff(run_starts, append=len(ngrams)),
    )
    offsets = np.append(np.flatnonzero(run_start_mask(ngrams)), len(ngrams))
    return (
        *[pa.nulls(len(offsets) - 1)] * 4,
        ngrams[offsets[:-1]],
        list_array(row_ids, offsets),
        list_array(counts, offsets),
    )
