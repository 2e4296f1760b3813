import math
import zlib
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortflow.llm import packing, queries
from cohortflow.llm.vocabulary import tokenizer_file
from tests.comparison import assert_same_rows, collect_sorted
from tests.llm.texts import EDGE_CASE_TEXTS, prose


def reference_pieces(rows, tokenizer_name, max_tokens):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(token_ids), max_tokens):
            piece = np.array(token_ids[start : start + max_tokens], "<u4")
            yield doc_id, start // max_tokens, start, len(piece), piece.tobytes()


def sequence_sizes(packed_df):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sizes = []
    for _, pieces in groupby(
        collect_sorted(packed_df, "sequence_id", "offset", "length"),
        lambda piece: piece[0],
    ):
        sizes.append(0)
        for _, offset, length in pieces:
            assert offset == sizes[-1]
            sizes[-1] += length
    return sizes


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_fullest_combination_matches_brute_force(lengths, capacity):
    selected = packing.find_fullest_combination(
        Counter(lengths), sorted(set(lengths)), capacity
    )
    sums = {
        sum(subset)
        for count in range(len(lengths) + 1)
        for subset in combinations(lengths, count)
    }
    assert Counter(selected) <= Counter(lengths) and sum(selected) == max(
        total for total in sums if total <= capacity
    )


def test_minimum_slack_uses_two_bins_where_best_fit_needs_three():
    assert list(packing.minimum_slack_bins({3: 2, 2: 4}, 7)) == [([3, 2, 2], 2)]


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_piece_token_ids_match_reference_tokenizer(name, documents):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, "ΟΔΟΣ é ́a", prose(1, 30_000)]
        ),
        (4, "one"),
        (None, "x"),
    ]
    pieces_df = packing.tokenize_into_pieces(
        documents(rows).withColumn("length", F.lit("old")), tokenizer_file(name), 64
    )
    assert_same_rows(pieces_df, reference_pieces(rows, name, 64))


def test_groups_pack_efficiently_with_skewed_lengths(spark):
    length = F.when(F.col("id") % 3 == 0, 700).otherwise(
        F.pmod(F.xxhash64("id"), F.lit(900)) + 1
    )
    sizes = sequence_sizes(
        packing.pack(
            spark.range(12_000).select(length.alias("length")), pieces_per_group=4_000
        )
    )
    assert max(sizes) == 2048 and len(sizes) <= 1.005 * sum(sizes) / 2048


def test_preserves_rows_that_cannot_be_packed(spark):
    pieces = [(size, "mine", 9) for size in (None, 0, 5, 5, 11)]
    pieces_df = spark.createDataFrame(pieces, "length int, number string, offset int")
    assert_same_rows(
        packing.pack(pieces_df, max_tokens=10),
        [
            *((size, "mine", None, None) for size in (None, 0, 11)),
            (5, "mine", 0, 0),
            (5, "mine", 0, 5),
        ],
    )


def test_pieces_round_trip_through_assembled_sequences(documents):
    rows = [(doc_id, prose(doc_id, doc_id)) for doc_id in range(40)]
    packed_df = packing.pack(
        packing.tokenize_into_pieces(
            documents(rows), tokenizer_file(queries.WORD_TOKENIZER), 64
        ),
        64,
    )
    actual = [
        (doc_id, tokens[4 * start : 4 * end])
        for _, tokens, doc_ids, offsets in packing.assemble_sequences(
            packed_df
        ).collect()
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 64])
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, ids)
            for doc_id, *_, ids in reference_pieces(rows, queries.WORD_TOKENIZER, 64)
        ],
    )


def test_empty_input_returns_no_rows(documents):
    assert queries.packing_plan(documents([])).isEmpty()


def test_corpus_sequence_count_is_near_lower_bound(spark, data_dir, corpus):
    plan_df = queries.packed_documents(spark, data_dir)
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in reference_pieces(
            corpus.items(), queries.WORD_TOKENIZER, 2048
        )
    ]
    assert_same_rows(plan_df.drop("sequence_id", "offset"), expected)
    sizes = sequence_sizes(plan_df)
    assert max(sizes) == 2048 and len(sizes) <= math.ceil(sum(sizes) / 2048) + 1
