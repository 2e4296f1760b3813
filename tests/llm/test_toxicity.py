"""Toxicity model tests. The synthetic texts use nonsense words in place of real insults."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow.llm import queries, toxicity
from cohortflow.llm.toxicity import (
    ToxicityModel,
    ToxicitySettings,
    fit_positive_unlabelled,
    train_toxicity_model,
)
from tests.comparison import assert_same_rows, collect_sorted
from tests.llm.texts import EDGE_CASE_TEXTS, prose, split_words


def make_toxic_text(seed, suffix):
    return f"{prose(seed, 30)} Zork{suffix}! {prose(-seed, 30)} zork{suffix}"


def test_model_learns_from_partial_labels_and_generalises_to_unseen_inflections(
    spark, documents
):
    rows = [
        (
            key,
            make_toxic_text(key, "aeiou"[key % 5]) if key % 8 == 0 else prose(key, 60),
        )
        for key in range(1, 801)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 1_000),
        rows[7],
        (None, make_toxic_text(0, "a")),
    ]
    positives_df = spark.createDataFrame(
        [(key,) for key in [None, 8, 5_000, *range(8, 400, 8)]], "doc_id long"
    )
    docs_df = documents(rows).withColumns(
        {"toxic": F.lit("mine"), "score": F.lit("old")}
    )
    model = train_toxicity_model(
        docs_df,
        positives_df,
        prior=1 / 8,
        settings=ToxicitySettings(max_unlabelled=600),
    )

    flagged_df = model.score(docs_df).where("score >= 0.3")
    assert_same_rows(
        flagged_df.select("doc_id", "toxic"),
        [(key, "mine") for key, text in rows if "zork" in (text or "")],
    )
    assert (
        model.score(documents([(1, make_toxic_text(1, "ishness"))])).first().score > 0.5
    )


def reference_features(text):
    words = [word.strip(toxicity._PUNCTUATION).lower() for word in split_words(text)]
    stems = [
        word[:length]
        for word in words
        for length in toxicity._STEM_LENGTHS
        if len(word) >= length
    ]
    return Counter([*(f"{word} " for word in words), *stems])


def test_all_informative_features_are_selected_and_scores_match_reference(
    documents, monkeypatch
):
    insults = [
        " ".join(f"Z{word}!" for word in prose(seed, 400).split()) for seed in range(5)
    ]
    texts = [
        f"{prose(key, 9)} {insults[key % 5] * (key < 30)}" for key in range(300)
    ] + [prose(1, 100_000)]
    matrices = []
    fit = toxicity.fit_positive_unlabelled
    monkeypatch.setattr(
        toxicity,
        "fit_positive_unlabelled",
        lambda *args: matrices.append(args[0]) or fit(*args),
    )
    docs_df = documents(enumerate(texts))
    model = train_toxicity_model(docs_df, docs_df.where("doc_id < 30"), prior=0.1)

    toxic_counts, total_counts = (
        Counter(name for text in corpus for name in reference_features(text))
        for corpus in (texts[:30], texts)
    )
    counts = [
        (observed, (total_counts[name] + 0.5) * 30 / len(texts))
        for name, observed in toxic_counts.items()
    ]
    num_informative = sum(
        observed >= 2 * expected
        and observed * math.log(observed / expected) - observed + expected >= 2
        for observed, expected in counts
    )
    assert len(np.unique(matrices[0][1])) == num_informative > 2_000

    def reference_score(text):
        length = len(split_words(text)) + 50
        terms = (
            model.weights.get(name, 0) * math.tanh(100 * n / length)
            for name, n in reference_features(text).items()
        )
        return 1 / (1 + math.exp(-model.bias - sum(terms)))

    eval_texts = [*texts[25:35], insults[0][:500], *EDGE_CASE_TEXTS]
    assert_same_rows(
        model.score(documents(enumerate(eval_texts))),
        enumerate(map(reference_score, eval_texts)),
    )


def test_long_texts_are_scored_without_truncation(documents):
    texts = [None, "", prose(1, 200_000), f"{prose(1, 200_000)} {'zork ' * 5_000}"]
    scores = [
        score
        for _, score in collect_sorted(
            ToxicityModel({"zork ": 9.0}, -4.0).score(documents(enumerate(texts)))
        )
    ]
    assert scores[:3] == pytest.approx([0.018] * 3, abs=1e-3) and scores[3] > 0.99


def test_prior_corrects_for_unlabelled_positives():
    """10% of the unlabelled rows share the positives' feature, so a 5% prior implies half of those are positive."""
    is_positive = np.arange(11_000) < 1_000
    matrix = np.arange(2_000), np.zeros(2_000, int), np.ones(2_000)
    for prior, expected_probability in [(0.05, 0.5), (0.09, 0.9)]:
        margin = fit_positive_unlabelled(
            matrix, is_positive, ~is_positive, prior, ToxicitySettings()
        ).sum()
        assert 1 / (1 + np.exp(-margin)) == pytest.approx(
            expected_probability, abs=0.02
        )


def test_risk_stays_non_negative_when_features_overfit():
    is_positive = np.arange(220) < 20
    matrix = (np.arange(20), np.arange(20), np.ones(20))
    unpenalised = ToxicitySettings(lasso=0, ridge=0)
    *weights, bias = fit_positive_unlabelled(
        matrix, is_positive, ~is_positive, 0.1, unpenalised
    )
    assert (
        np.logaddexp(0, bias) - 0.1 * np.logaddexp(0, bias + np.array(weights)).mean()
        > -0.01
    )


def test_cross_validation_estimates_true_error_without_negative_labels(spark):
    """Half of the unlabelled rows with the positives' only feature are toxic, so the minimum error is 0.1 * 0.25."""
    is_positive = np.arange(11_000) < 1_000
    matrix = (np.arange(2_000), np.zeros(2_000, int), np.ones(2_000))
    cv_settings = ToxicitySettings(strengths=(0.1, 1e6))
    risks = toxicity.cross_validate_penalties(
        spark, matrix, is_positive, ~is_positive, 0.05, cv_settings
    )
    assert risks == pytest.approx({0.1: 0.025, 1e6: 0.05 * 0.95}, abs=1e-3)


def test_training_succeeds_with_too_few_positives_to_cross_validate(documents):
    docs_df = documents([(1, make_toxic_text(1, "a")), (2, prose(2, 60)), (3, None)])
    model = train_toxicity_model(docs_df, docs_df.where("doc_id = 1"), prior=0.3)
    assert [
        score for _, score in collect_sorted(model.score(docs_df))
    ] == pytest.approx([0.3] * 3, abs=0.01)


def test_scores_equal_prior_for_empty_training_set(documents):
    model = train_toxicity_model(documents([]), documents([(1, "unknown")]), prior=0.2)
    assert model.score(documents([])).isEmpty()
    assert_same_rows(
        model.score(documents([(1, "anything"), (2, None)])), [(1, 0.2), (2, 0.2)]
    )


def test_held_out_accuracy(spark, data_root):
    labels_df = queries.read_table(spark, f"{data_root}/sf0.1", "labels")
    held_out_df = (
        queries.toxicity_scores(spark, f"{data_root}/sf0.1")
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    flag_rates = dict(held_out_df.groupBy("toxic").agg(F.avg("predicted")).collect())
    assert flag_rates[1] >= 0.9 and flag_rates[0] <= 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, data_dir, tmp_path):
    scores_df = queries.toxicity_scores(spark, data_dir)
    labels_df = queries.read_table(spark, data_dir, "labels").join(scores_df, "doc_id")
    flipped_label = F.when(F.col("held_out"), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.select("doc_id", flipped_label.alias("toxic")).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), scores_df)
