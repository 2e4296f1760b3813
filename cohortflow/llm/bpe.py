"""Byte-level BPE encoding and decoding of a text column, using a ranks file in tiktoken format.

Encoding and decoding each run in a single pass with no shuffle. A task holds the vocabulary, a bounded cache and about
1 MB of text in memory at a time.
"""

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from cohortflow.llm.batches import (
    Arrays,
    Batches,
    binary_array,
    get_string_buffers,
    get_list_lengths,
    list_array,
    map_batches,
    map_texts,
    lengths_to_offsets,
)
from cohortflow.llm.pretokenize import find_piece_starts
from cohortflow.llm.vocabulary import PieceCache, broadcast_file

SLICE_BYTES = 1 << 20
CACHE_BYTES = 6 << 20

# Vectorized merging needs one pass per merge, so longer pieces use a heap instead.
_MAX_VECTORIZED_BYTES = 96
_NO_MERGE = np.iinfo(np.int32).max


def encode(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Replace `text` with `token_ids` and `token_offsets`, the starting byte offset of each token in the text.

    No special tokens are used. Null or empty text produces no tokens, and long text is never truncated. Each input row
    produces one output row, so empty input gives empty output. Other columns pass through, except that existing
    `token_ids` and `token_offsets` columns are replaced.
    """
    ranks = broadcast_file(documents.sparkSession, ranks_path)
    token_schema = "token_ids array<int>, token_offsets array<int>"
    return map_texts(
        documents,
        lambda texts: encoder_for(ranks.value).encode(texts),
        token_schema,
        SLICE_BYTES,
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, replacing any existing column of that name.

    The output is binary because a slice of tokens can end mid-character; such a slice decodes to the original bytes
    between its token offsets. Null lists, null ids and unknown ids all decode to empty bytes.
    """
    ranks = broadcast_file(encoded.sparkSession, ranks_path)
    input_df = encoded.drop("decoded")

    def decode_batches(batches: Batches) -> Iterator[Arrays]:
        tokens = _load_tokens_by_rank(ranks.value)
        for batch in batches:
            ids = batch["token_ids"].flatten().fill_null(-1).to_numpy()
            data, offsets = get_string_buffers(
                tokens.take(
                    pa.array(ids, mask=(ids < 0) | (ids >= len(tokens)))
                ).fill_null(b"")
            )
            yield *batch.columns, binary_array(
                data, offsets[lengths_to_offsets(get_list_lengths(batch["token_ids"]))]
            )

    return map_batches(
        input_df,
        decode_batches,
        StructType([*input_df.schema, StructField("decoded", BinaryType())]),
    )


class Encoder:
    """Batch BPE encoder. A token's id is its rank, and the pair with the lowest merged rank is merged first."""

    def __init__(self, tokens: pa.Array):
        self._tokens = tokens
        self._token_bytes = pc.binary_length(tokens).fill_null(0).to_numpy()
        self._ranks = ranks = {
            token: rank for rank, token in enumerate(tokens.to_pylist()) if token
        }
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._merged = np.array([*merges.values(), _NO_MERGE])
        self._cache = PieceCache(self._encode_pieces, CACHE_BYTES)

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the token ids of each text and their byte offsets within that text."""
        data, text_offsets = get_string_buffers(texts)
        pieces = binary_array(
            data, np.append(find_piece_starts(data, text_offsets), len(data))
        ).dictionary_encode()
        ids = (
            self._cache.ids_of(pieces.dictionary)
            .take(pieces.indices)
            .flatten()
            .to_numpy()
        )
        token_starts = lengths_to_offsets(self._token_bytes[ids])
        list_offsets = np.searchsorted(token_starts, text_offsets)
        relative_offsets = token_starts[:-1] - np.repeat(
            text_offsets[:-1], np.diff(list_offsets)
        )
        return list_array(ids, list_offsets), list_array(
            relative_offsets.astype(np.int32), list_offsets
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        vocab_ids = pc.index_in(pieces, value_set=self._tokens).fill_null(-1).to_numpy()
        is_long = pc.binary_length(pieces).to_numpy() > _MAX_VECTORIZED_BYTES
        exact_idx, short_idx, long_idx = map(
            np.flatnonzero,
            (vocab_ids >= 0, (vocab_ids < 0) & ~is_long, (vocab_ids < 0) & is_long),
        )
        parts = [
            list_array(vocab_ids[exact_idx], np.arange(len(exact_idx) + 1)),
            self._merge_in_lockstep(pieces.take(short_idx)),
            pa.array(
                map(self._merge_by_heap, pieces.take(long_idx).to_pylist()),
                pa.list_(pa.int32()),
            ),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.concatenate([exact_idx, short_idx, long_idx]))
        )

    def _merge_in_lockstep(self, pieces: pa.Array) -> pa.ListArray:
        """Apply vectorized BPE merges. Each pass merges every piece's lowest-ranked pair, until it has none left."""
        data, offsets = get_string_buffers(pieces)
        ids = self._byte_ids[data]
        positions = np.arange(len(data))
        lengths = np.diff(offsets)
        pair_ranks = self._rank_of_pairs(ids, np.roll(ids, -1))
        final_ids = np.full(len(data), -1, np.int32)
        while len(lengths):
            piece_offsets = lengths_to_offsets(lengths)
            pair_ranks[piece_offsets[1:] - 1] = _NO_MERGE
            best_pairs = np.minimum.reduceat(
                pair_ranks << 32 | np.arange(len(ids)), piece_offsets[:-1]
            )
            can_merge = best_pairs >> 32 != _NO_MERGE
            active = np.repeat(can_merge, lengths)
            final_ids[positions[~active]] = ids[~active]

            left = best_pairs[can_merge] & 0xFFFFFFFF
            ids[left] = pair_ranks[left]
            pair_ranks[left] = self._rank_of_pairs(
                ids[left], ids.take(left + 2, mode="wrap")
            )
            pair_ranks[left - 1] = self._rank_of_pairs(ids[left - 1], ids[left])
            active[left + 1] = False
            ids = ids[active]
            positions = positions[active]
            pair_ranks = pair_ranks[active]
            lengths = lengths[can_merge] - 1
        token_starts = np.flatnonzero(final_ids >= 0)
        return list_array(
            final_ids[token_starts], np.searchsorted(token_starts, offsets)
        )

    def _rank_of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.get_indexer(left << 32 | right)]

    def _merge_by_heap(self, piece: bytes) -> list[int]:
        """Apply BPE merges in O(n log n) over a linked list of byte positions, skipping stale heap entries."""
        size = len(piece)
        next_pos = memoryview(np.arange(1, size + 2))
        prev_pos = memoryview(np.arange(-1, size))

        def get_merge_candidate(start: int) -> int | None:
            if start < 0 or not start < next_pos[start] < size:
                return None
            rank = self._ranks.get(piece[start : next_pos[next_pos[start]]])
            return None if rank is None else rank * size + start

        heap = sorted(
            candidate
            for candidate in map(get_merge_candidate, range(size))
            if candidate is not None
        )
        while heap:
            best = heapq.heappop(heap)
            start = best % size
            if get_merge_candidate(start) == best:
                right = next_pos[start]
                next_pos[start], prev_pos[next_pos[right]] = next_pos[right], start
                next_pos[right] = 0
                for candidate in (
                    get_merge_candidate(start),
                    get_merge_candidate(prev_pos[start]),
                ):
                    if candidate is not None:
                        heapq.heappush(heap, candidate)
        return [
            self._ranks[piece[start : next_pos[start]]]
            for start in range(size)
            if next_pos[start]
        ]


@lru_cache(maxsize=1)
def encoder_for(ranks_file: bytes) -> Encoder:
    """Return this worker's encoder, whose piece cache is reused across tasks."""
    return Encoder(_load_tokens_by_rank(ranks_file))


@lru_cache(maxsize=1)
def _load_tokens_by_rank(ranks_file: bytes) -> pa.Array:
    fields = ranks_file.split()
    tokens = dict(zip(map(int, fields[1::2]), map(base64.b64decode, fields[::2])))
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())
