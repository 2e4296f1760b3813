import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow.llm import queries
from cohortflow.llm.kneser_ney import (
    DEFAULT_DISCOUNTS,
    KneserNeyModel,
    estimate_discounts,
)
from cohortflow.llm.quality_model import (
    QualitySettings,
    filter_by_perplexity,
    score_quality,
)
from tests.comparison import assert_same_rows, collect_sorted
from tests.llm.texts import EDGE_CASE_TEXTS, prose

SCHEMA = "doc_id long, lang string, text string"


def extract_ngrams(text, order):
    data = b"\xff" * (order - 1) + (text or "").encode() + b"\xfe"
    return [data[i : i + order] for i in range(len(data) - order + 1)]


def reference_perplexities(training_texts, texts, order):
    counts = {
        order: Counter(
            ngram for text in training_texts for ngram in extract_ngrams(text, order)
        )
    }
    for lower_order in range(order - 1, 0, -1):
        counts[lower_order] = Counter(ngram[1:] for ngram in counts[lower_order + 1])
    discounts = {
        n: (0, *estimate_discounts(Counter(ngram_counts.values())))
        for n, ngram_counts in counts.items()
    }
    totals = Counter()
    backoff_mass = defaultdict(float)
    for n, ngram_counts in counts.items():
        for ngram, count in ngram_counts.items():
            totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += discounts[n][min(count, 3)]

    def compute_prob(ngram):
        if not ngram:
            return 1 / 256
        count = counts[len(ngram)][ngram]
        context = ngram[:-1]
        backoff_prob = compute_prob(ngram[1:])
        if not totals[context]:
            return backoff_prob
        return (
            count
            - discounts[len(ngram)][min(count, 3)]
            + backoff_mass[context] * backoff_prob
        ) / totals[context]

    for ngrams in (Counter(extract_ngrams(text, order)) for text in texts):
        yield math.exp(
            -sum(freq * math.log(compute_prob(ngram)) for ngram, freq in ngrams.items())
            / ngrams.total()
        )


@pytest.fixture(scope="module")
def trusted_texts(corpus):
    return [*(corpus[doc_id] for doc_id in range(30)), *EDGE_CASE_TEXTS[:6]]


@pytest.fixture(scope="module")
def model(spark, trusted_texts):
    return KneserNeyModel.train(
        spark.createDataFrame(
            [(text,) for text in trusted_texts], "text string"
        ).coalesce(2)
    )


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts({1: 100, 2: 50, 3: 30, 4: 15}) == pytest.approx(
        (0.5, 1.1, 2.0)
    )
    assert (
        estimate_discounts({1: 100, 2: 50})
        == estimate_discounts({1: 100, 2: 1, 3: 90, 4: 1})
        == DEFAULT_DISCOUNTS
    )


@pytest.mark.parametrize("hot_one_in", [1, 20_000])
def test_perplexities_match_reference_for_any_hot_key_threshold(
    hot_one_in, model, trusted_texts, corpus, documents
):
    texts = [
        *(corpus[doc_id] for doc_id in range(25, 45)),
        *EDGE_CASE_TEXTS * 2,
        prose(1, 200_000),
    ]
    df = documents(enumerate(texts)).withColumns(
        {"perplexity": F.lit("old"), "gram": F.lit(0.5), "row": F.lit(1)}
    )
    actual = [
        value
        for _, value in collect_sorted(
            model.perplexities(df, hot_one_in), "doc_id", "perplexity"
        )
    ]
    assert actual == pytest.approx(
        list(reference_perplexities(trusted_texts, texts, 5)), rel=1e-6
    )


def test_conditional_probabilities_sum_to_one(spark, model):
    contexts = F.lit(
        [
            int.from_bytes(context)
            for context in (b" the", b"\xff" * 4, b"zzth", b"\1\2\3\4")
        ]
    )
    ngrams_df = spark.range(256).select("id", F.explode(contexts).alias("context"))
    log_probs_df = model.log_probabilities(
        ngrams_df.select((F.col("context") * 256 + F.col("id")).alias("gram"))
    )
    totals = (
        log_probs_df.groupBy(F.shiftright("gram", 8)).agg(F.sum(F.exp("log"))).collect()
    )
    assert [total for _, total in totals] == pytest.approx([1] * 4)


def test_filters_edge_case_rows_by_their_own_text(spark):
    # The garbled texts are deliberately corrupted test data.
    clean = [
        (doc_id, [None, "aa"][doc_id % 2], prose(doc_id, 80)) for doc_id in range(300)
    ]
    clean += [clean[0], (None, "rare", prose(1_000, 80))]
    garbled = [
        (7, "aa", prose(7, 80).upper()),
        (None, None, "qz@ " * 50),
        (400, "rare", "中文"),
    ]
    df = (
        spark.createDataFrame(clean + garbled, SCHEMA)
        .coalesce(2)
        .withColumn("kept", F.lit("mine"))
    )
    trusted_df = spark.createDataFrame(
        [(doc_id,) for doc_id in [None, 9, 9, 5_000, *range(10, 300)]], "doc_id long"
    )
    assert_same_rows(
        filter_by_perplexity(df, trusted_df, QualitySettings(order=3)),
        [(*row, "mine") for row in clean],
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "aa", "some text")]])
def test_keeps_all_rows_when_trusted_set_is_empty(rows, spark):
    docs_df = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    scored_df = score_quality(docs_df, docs_df.limit(0), QualitySettings(order=2))
    assert collect_sorted(scored_df) == [
        (doc_id, lang, 256.0, None, True) for doc_id, lang, _ in rows
    ]


def test_perplexity_threshold_is_inclusive(spark):
    docs_df = spark.createDataFrame([(1, "aa", "some text")], SCHEMA).coalesce(1)
    scored_df = score_quality(
        docs_df, docs_df, QualitySettings(order=1, holdout_one_in=1, tolerance=1.0)
    )
    assert collect_sorted(scored_df) == [(1, "aa", 256.0, 256.0, True)]


def test_generalizes_to_unseen_labelled_documents(spark, data_root):
    labels_df = queries.read_table(spark, f"{data_root}/sf0.1", "labels")
    docs_df = queries.read_table(spark, f"{data_root}/sf0.1", "documents")
    scored_df = score_quality(
        docs_df, labels_df.where("quality = 1 AND doc_id % 3 > 0")
    )
    unseen_df = scored_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id")
    keep_rates = dict(
        unseen_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.3
    assert (
        scored_df.select("threshold").distinct().count()
        == docs_df.select("lang").distinct().count()
    )


def test_filters_small_table_using_shrunk_quantile_thresholds(spark, data_root):
    docs_df, labels_df = (
        queries.read_table(spark, f"{data_root}/sf0.001", name)
        for name in ("documents", "labels")
    )
    split_df = docs_df.select(
        "doc_id", (F.pmod(F.xxhash64("text"), F.lit(5)) == 0).alias("held_out")
    )
    df = (
        queries.perplexity_verdicts(spark, f"{data_root}/sf0.001")
        .join(labels_df, "doc_id")
        .join(split_df, "doc_id")
    )
    positives, negatives = (
        [row for row in df.collect() if row.quality == quality] for quality in (1, 0)
    )
    assert (
        all(row.kept for row in positives)
        and sum(row.kept for row in negatives) < len(negatives) / 2
    )

    held_out = [row for row in positives if row.held_out]
    global_p95 = np.quantile([row.perplexity for row in held_out], 0.95)
    for row in positives + negatives:
        lang_scores = [other.perplexity for other in held_out if other.lang == row.lang]
        shrunk_p95 = (
            len(lang_scores) * np.quantile(lang_scores or [0], 0.95) + 3 * global_p95
        ) / (len(lang_scores) + 3)
        assert row.threshold == pytest.approx(
            shrunk_p95 * 2 ** (1 + 1 / len(held_out)), abs=0.03
        )
