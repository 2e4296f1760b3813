import math
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from cohortflow.definitions import build_sql
from cohortflow.llm import lexical_search
from cohortflow.llm.lexical_search import LexicalIndex, SearchSettings
from cohortflow.llm.queries import benchmark_search
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, prose

ITEM_SCHEMA = "item_id long, text string"


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").encode().lower().decode(),
    )


def brute_force_scores(documents, items, settings):
    term_freqs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in documents
        if doc_id is not None and extract_terms(text)
    ]
    n_docs = len(term_freqs)
    total_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    for item_id in {item_id for item_id, _ in items}:
        query_terms, hits = {
            term
            for row_id, text in items
            if row_id == item_id
            for term in extract_terms(text)
        }, []
        for doc_id, tf in term_freqs:
            length_norm = (
                100
                - settings.b_hundredths
                + settings.b_hundredths * tf.total() * n_docs // total_terms
            )
            score = sum(
                math.floor(
                    1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
                )
                * (
                    10**9
                    * tf[term]
                    // (1000 * tf[term] + settings.k1_tenths * length_norm)
                )
                for term in query_terms & tf.keys()
            )
            hits += [(-score, doc_id)] * (score > 0)
        for rank, (score, doc_id) in enumerate(sorted(hits)[: settings.top], start=1):
            yield item_id, rank, doc_id, -score


def skewed_prose(seed, length):
    """Generate text in which half of the words are drawn from the 12 most frequent terms."""
    return f"{prose(seed, length, 12)}, {prose(-seed, length, 900)}."


def test_benchmark_search_matches_sql(spark, data_dir, corpus_views):
    assert (
        assert_matches_sql(
            benchmark_search(spark, data_dir),
            corpus_views,
            build_sql("benchmark_search"),
        )
        > 0
    )


@pytest.mark.parametrize(
    "chosen",
    [
        SearchSettings(),
        SearchSettings(top=3, long_share=0, terms_per_block=150),
        SearchSettings(top=40, k1_tenths=0, b_hundredths=100, long_share=1),
    ],
)
def test_search_matches_brute_force_bm25(documents, frame, tiny_batches, chosen):
    rows = [(1_000 - i, skewed_prose(i % 260, 3 + i % 260 % 40)) for i in range(300)]
    rows += [(-i, "Tied, TIED!") for i in range(30)] + [
        (-1, "Tied, TIED!"),
        (None, "tied"),
        (7, "la " * 70_000),
    ]
    rows += list(enumerate(EDGE_CASE_TEXTS, start=2_000))
    items = [(i, skewed_prose(i * 17, 8)) for i in range(12)] + list(
        enumerate(EDGE_CASE_TEXTS, start=20)
    )
    items += [
        (None, "tied école ÉCOLE"),
        (40, "tied"),
        (40, "one"),
        (41, "unheard-of"),
        (42, prose(1, 9, 12)),
    ]
    index = LexicalIndex.build(
        documents(rows).selectExpr("*", "1 AS terms"), shard_bytes=9_000
    )
    result_df = index.search(
        frame(ITEM_SCHEMA, items).selectExpr("*", "1 AS terms", "2 AS weight"), chosen
    )
    assert_same_rows(result_df, brute_force_scores(rows, items, chosen))


def test_skips_most_entries_in_long_posting_lists(spark, monkeypatch):
    texts = [skewed_prose(seed, 30) for seed in range(1, 2_001)]
    columns = StructType.fromDDL(lexical_search._SHARD_SCHEMA).names
    batch = pa.record_batch(
        list(
            lexical_search._build_inverted_index(
                pa.record_batch({"doc_id": range(2_000), "text": texts})
            )
        ),
        columns,
    )
    doc_freqs = Counter(term for text in texts for term in set(extract_terms(text)))
    terms = sorted(set(extract_terms(texts[77])))
    query = lexical_search._Query(10)
    query.terms = [
        (i, math.floor(1000 * math.log(4_002 / (2 * doc_freqs[term] + 1))))
        for i, term in enumerate(terms)
    ]

    calls = []
    original_take = lexical_search._PostingCursor.take
    monkeypatch.setattr(
        lexical_search._PostingCursor,
        "take",
        lambda *args: calls.append(1) or original_take(*args),
    )
    lexical_search._Shard(
        batch, pa.array(terms), 2_000, 120_000, SearchSettings()
    ).evaluate(query)
    assert max(query.best)[1] == -77
    assert (
        len(calls)
        < sum(doc_freqs[term] for term in terms if doc_freqs[term] > 500) / 10
    )


def test_persisted_indexes_can_be_merged(spark, documents, frame, out):
    rows = [(i, skewed_prose(i, 10)) for i in range(60)]
    items = [(1, skewed_prose(5, 10))]
    for batch in (rows[:25], rows[25:]):
        LexicalIndex.build(documents(batch)).shards.write.mode("append").parquet(out)
    result_df = LexicalIndex(spark.read.parquet(out)).search(frame(ITEM_SCHEMA, items))
    assert_same_rows(result_df, brute_force_scores(rows, items, SearchSettings()))


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a")]), ([(1, None), (2, "?")], [(1, "a")]), ([(1, "a")], [])],
)
def test_empty_index_or_query_set_returns_no_rows(documents, frame, rows, items):
    assert (
        LexicalIndex.build(documents(rows)).search(frame(ITEM_SCHEMA, items)).isEmpty()
    )
