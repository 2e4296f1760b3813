import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortflow.definitions import build_sql
from cohortflow.llm import queries
from cohortflow.llm.fm_index import FmIndex
from cohortflow.llm.substrings import remove_repeats, find_repeated_intervals
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted
from tests.llm.texts import EDGE_CASE_TEXTS, prose, split_words


def reference_removal(rows, window):
    def enumerate_ngrams(text):
        words = split_words(text)
        return enumerate(
            tuple(words[i : i + window]) for i in range(len(words) - window + 1)
        )

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids |= {ngram: doc_id for _, ngram in enumerate_ngrams(text)}
    for doc_id, text in rows:
        repeat_starts = [
            i
            for i, ngram in enumerate_ngrams(text)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            i + offset for i in repeat_starts for offset in range(window)
        }
        remaining_words = [
            word
            for i, word in enumerate(split_words(text))
            if i not in removed_positions
        ]
        yield doc_id, remaining_words, len(remaining_words) + len(
            removed_positions
        ), len(removed_positions)


def assert_removal_matches_reference(docs_df, rows, window, **options):
    actual = (
        remove_repeats(docs_df, window, **options)
        .select("doc_id", "text", "n_words", "n_removed")
        .collect()
    )
    assert_same_rows(
        [(doc_id, split_words(text), *counts) for doc_id, text, *counts in actual],
        reference_removal(rows, window),
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.text("012", min_size=1, max_size=40), st.integers(0, 4)),
        min_size=1,
        max_size=6,
    ),
    st.text("0129", min_size=5, max_size=30),
    st.integers(0, 5),
)
def test_matching_statistics_match_brute_force(passages, query, source_cutoff):
    texts, sources = zip(*passages)
    index = FmIndex(
        np.array(list("".join(texts)), int),
        np.array(list(map(len, texts))),
        np.array(sources),
    )
    ends = np.arange(4, len(query))
    actual = index.matching_statistics(
        np.array(list(query), int), ends, np.full(len(ends), source_cutoff), 5
    )
    prior_text = " ".join(text for text, source in passages if source < source_cutoff)
    assert actual.tolist() == [
        max(n for n in range(6) if query[end + 1 - n : end + 1] in prior_text)
        for end in ends
    ]


@pytest.mark.parametrize(
    "window, passages_per_anchor", [(13, 8192), (13, 3), (1, 5), (4, 40)]
)
def test_removes_dense_repeats_across_shards(
    window, passages_per_anchor, documents, tiny_batches
):
    rng = random.Random(window)
    vocab_size = 2 if window > 4 else 5
    rows = [
        (rng.randrange(-20, 40), prose(seed, rng.randrange(60), vocab_size))
        for seed in range(60)
    ]
    assert_removal_matches_reference(
        documents(rows), rows, window, passages_per_anchor=passages_per_anchor
    )


def test_handles_edge_case_long_and_duplicate_rows(documents):
    long_text = prose(1, 150_000)
    passage = prose(2, 60)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (30, long_text),
        (31, f"{prose(3, 9)} {long_text[5_000:700_000]} {prose(4, 9)}"),
    ]
    rows += [
        (40, passage),
        (40, passage),
        (41, f"{passage} {passage}"),
        (41, prose(5, 200)),
        (None, passage),
    ]
    colliding_df = documents(rows).withColumns(
        {name: F.lit("old") for name in ("n_words", "variant", "cuts", "row")}
    )
    assert_removal_matches_reference(colliding_df, rows, 13)


def test_preserves_remaining_text_and_extra_columns(documents):
    rows = [
        (1, "a b c"),
        (2, " x\ta\nb  c \n y\n"),
        (3, "a b"),
        (4, None),
        (5, "p q r p q r"),
        (6, "a b c"),
    ]
    cleaned_df = remove_repeats(
        documents(rows).withColumn("variant", F.lit("mine")), window=3
    )
    assert cleaned_df.columns == ["doc_id", "text", "variant", "n_words", "n_removed"]
    assert collect_sorted(cleaned_df, "doc_id", "text") == [
        rows[0],
        (2, " x\ty\n"),
        *rows[2:5],
        (6, ""),
    ]


def test_passage_shared_by_all_documents_does_not_cause_partition_skew(
    documents, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (doc_id, f"{prose(doc_id, 10)} {prose(-1, 13)} {prose(doc_id + 5_000, 10)}")
        for doc_id in range(2, 1_000)
    ]
    intervals_df = find_repeated_intervals(documents(rows), passages_per_anchor=50)
    partition_sizes = [
        row["count"]
        for row in intervals_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) >= len(rows) - 1 and max(partition_sizes) < 0.25 * sum(
        partition_sizes
    )


def test_empty_input_returns_no_rows(documents):
    assert remove_repeats(documents([])).isEmpty()


def test_corpus_results_match_reference_sql(spark, data_dir, corpus_views):
    result_df = queries.repeated_passage_removal(spark, data_dir)
    assert assert_matches_sql(
        result_df, corpus_views, build_sql("repeated_passage_removal")
    )
