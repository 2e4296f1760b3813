import sys
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortflow.llm import bpe, queries
from cohortflow.llm.batches import get_string_buffers
from cohortflow.llm.pretokenize import find_piece_starts
from cohortflow.llm.vocabulary import PieceCache
from tests.comparison import assert_same_rows, collect_sorted
from tests.llm.texts import EDGE_CASE_TEXTS, SPLIT_PATTERN, prose, sha256

TRICKY_TEXTS = st.lists(
    st.text("'stremvldS  \n\t \x1c1²!é中😀", max_size=14), max_size=6
)
LONG_PIECES = [
    "a" * 95,
    "a" * 97,
    "=" * 128,
    " " * 999,
    "é" * 500,
    prose(1, 9_000).replace(" ", ""),
]


@pytest.fixture(scope="module")
def encoder(ranks_path):
    return bpe.encoder_for(Path(ranks_path).read_bytes())


@settings(max_examples=1_000, deadline=None)
@given(TRICKY_TEXTS)
def test_pretokenizer_matches_split_regex(texts):
    sizes = [
        len(piece.encode())
        for text in texts
        for piece in regex.findall(SPLIT_PATTERN, text)
    ]
    assert (
        find_piece_starts(*get_string_buffers(pa.array(texts, pa.string()))).tolist()
        == [0, *accumulate(sizes)][:-1]
    )


def test_encoding_matches_tiktoken_for_all_code_points(encoder, library_encoding):
    chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{char}'s1" for char in chars[start : start + 4096])
        for start in range(0, len(chars), 4096)
    ]
    for text in texts:
        token_ids, _ = encoder.encode(pa.array([text]))
        assert (
            token_ids.flatten().to_numpy().tolist()
            == library_encoding.encode_ordinary(text)
        )


@pytest.mark.parametrize("piece", LONG_PIECES, ids=len)
def test_encoding_matches_tiktoken_for_long_pieces(piece, encoder, library_encoding):
    assert encoder.encode(pa.array([piece]))[0].to_pylist() == [
        library_encoding.encode_ordinary(piece)
    ]


def test_edge_case_and_long_texts_round_trip(documents, ranks_path, library_encoding):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(2, 300_000)]),
        (4, "one"),
        (None, "no id"),
    ]
    conflicting_df = documents(rows).withColumns(
        {"token_ids": F.lit("old"), "decoded": F.lit(1), "extra": F.lit(7)}
    )
    result_df = bpe.decode(bpe.encode(conflicting_df, ranks_path), ranks_path).select(
        "doc_id", "extra", "token_ids", "decoded"
    )
    expected = [
        (doc_id, 7, library_encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(result_df, expected)


def test_byte_offsets_match_token_boundaries(documents, ranks_path, library_encoding):
    for doc_id, token_ids, offsets in bpe.encode(
        documents(enumerate(EDGE_CASE_TEXTS)), ranks_path
    ).collect():
        text_bytes = (EDGE_CASE_TEXTS[doc_id] or "").encode()
        tokens = [
            text_bytes[start:end] for start, end in zip(offsets, [*offsets[1:], None])
        ]
        assert tokens == library_encoding.decode_tokens_bytes(token_ids)


def test_invalid_utf8_bytes_are_replaced(spark, ranks_path):
    invalid_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert (
        bpe.decode(bpe.encode(invalid_df, ranks_path), ranks_path).first().decoded
        == "a�b".encode()
    )


def test_decode_skips_null_and_unknown_ids(spark, ranks_path):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [64, None, -1, 10**6, 65])], "id int, token_ids array<int>"
    )
    assert collect_sorted(bpe.decode(encoded_df, ranks_path), "id", "decoded") == [
        (1, b""),
        (2, b"ab"),
    ]


def test_empty_input_returns_no_rows(documents, ranks_path):
    assert bpe.decode(bpe.encode(documents([]), ranks_path), ranks_path).isEmpty()


def test_cache_retains_hot_pieces_and_evicts_cold_pieces():
    cache_misses = []

    def encode(pieces):
        cache_misses.extend(pieces.to_pylist())
        return pa.array(
            [[int(piece)] for piece in pieces.to_pylist()], pa.list_(pa.int32())
        )

    cache = PieceCache(encode, max_bytes=200)
    for token_id in [*range(1, 100), 1]:
        assert cache.ids_of(pa.array([b"0", b"%d" % token_id])).to_pylist() == [
            [0],
            [token_id],
        ]
    assert (cache_misses.count(b"0"), cache_misses.count(b"1")) == (1, 2)


def test_corpus_encoding_matches_tiktoken(spark, data_dir, corpus, library_encoding):
    token_ids = {
        doc_id: library_encoding.encode_ordinary(text)
        for doc_id, text in corpus.items()
    }
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(corpus[doc_id]))
        for doc_id, ids in token_ids.items()
    ]
    assert_same_rows(queries.token_round_trip(spark, data_dir), expected)
