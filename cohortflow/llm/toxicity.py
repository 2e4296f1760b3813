"""A toxicity classifier trained with positive-unlabelled (PU) learning, which needs no labelled clean text.

Unlabelled text is a mixture with a known fraction of toxic texts, so the loss on clean texts can be estimated by
subtracting the toxic contribution. Keeping that estimate non-negative prevents the model from overfitting
(Kiryo, Niu, du Plessis and Sugiyama, 2017).

Features are words and their prefixes, so the model generalises to unseen inflections. Spark counts and selects features
on a bounded sample, and a linear model is then fitted in numpy. Scoring takes a single pass.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.batches import (
    Arrays,
    Batches,
    get_list_lengths,
    list_array,
    map_batches,
    map_texts,
    lengths_to_segment_ids,
    run_start_mask,
    slice_text_batches,
)
from cohortflow.llm.columns import sanitize_text
from cohortflow.llm.descent import minimize
from cohortflow.llm.words import Words
from cohortflow.workspace import materialize_and_release

_STEM_LENGTHS = range(4, 10)
_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"

# Smoothing term added to each text's word count, so that one word can't dominate the score of a very short text.
_PADDING_WORDS = 50

# COO format: the row indices, column indices and values of the non-zero entries.
SparseMatrix = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ToxicitySettings:
    """Training uses at most `max_toxic` toxic and `max_unlabelled` unlabelled texts, which also bounds the model size.

    `min_evidence` is the minimum log-likelihood ratio for a feature to count as overrepresented in toxic texts. The L1
    and L2 penalties `lasso` and `ridge` are relative to the loss on one toxic example. Both are scaled by the best of
    the `strengths` under cross-validation with `folds` folds; ties go to the largest strength.
    """

    max_toxic: int = 5_000
    max_unlabelled: int = 20_000
    min_evidence: float = 2.0
    lasso: float = 1.0
    ridge: float = 1.0
    strengths: tuple[float, ...] = (0.03, 0.1, 0.3, 1.0, 3.0)
    folds: int = 3
    steps: int = 300


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with weights keyed by feature: a lowercase word prefix, or a whole word followed by a space."""

    weights: dict[str, float]
    bias: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Replace `text` with a `score` from 0 to 1 for the full text. Null and empty texts get the minimum score.

        Returns one row per input row. Other columns pass through, except an existing `score` column.
        """

        def score_texts(texts: pa.Array) -> Arrays:
            rows, features, values = _build_feature_matrix(texts, list(self.weights))
            terms = np.array(list(self.weights.values()))[features] * values
            return [_sigmoid(self.bias + np.bincount(rows, terms, len(texts)))]

        return map_texts(documents, score_texts, "score double")


def train_toxicity_model(
    documents: DataFrame,
    toxic: DataFrame,
    prior: float,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train a model, using the documents whose `doc_id` is in `toxic` as positives and all documents as unlabelled.

    `prior` is the estimated fraction of toxic documents. Null and unknown ids are ignored, and duplicate ids and texts
    count once. Texts are never truncated. If there are no toxic examples, as with empty input, the model predicts
    the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior must be from 0 to 1")
    prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    sample = materialize_and_release(_sample_training_texts(documents, toxic, settings))
    n_toxic, n_unlabelled = sample.agg(
        F.count_if("toxic"), F.count_if("unlabelled")
    ).first()
    if not n_toxic:
        return ToxicityModel({}, _logit(prior))

    names = _select_features(sample, n_toxic, n_unlabelled, settings)
    examples = map_texts(
        sample, partial(_sparse_rows, names), "features array<int>, values array<float>"
    ).toArrow()
    examples = examples.sort_by("doc_id").combine_chunks().to_batches()[0]
    columns, values = (
        examples[name].flatten().to_numpy() for name in ("features", "values")
    )
    matrix = (
        lengths_to_segment_ids(get_list_lengths(examples["features"])),
        columns,
        values,
    )
    is_toxic, is_unlabelled = (
        examples[name].to_numpy(zero_copy_only=False)
        for name in ("toxic", "unlabelled")
    )
    risks = cross_validate_penalties(
        documents.sparkSession, matrix, is_toxic, is_unlabelled, prior, settings
    )
    best_settings = _scale_penalties(
        settings, max(risks, key=lambda strength: (-risks[strength], strength))
    )
    weights = fit_positive_unlabelled(
        matrix, is_toxic, is_unlabelled, prior, best_settings
    ).round(6)
    nonzero_weights = {
        name: weight for name, weight in zip(names, weights[:-1].tolist()) if weight
    }
    return ToxicityModel(nonzero_weights, float(weights[-1]))


def cross_validate_penalties(
    spark: SparkSession,
    matrix: SparseMatrix,
    is_positive: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
    settings: ToxicitySettings,
) -> dict[float, float]:
    """Return the mean squared error on held-out rows for each regularisation strength.

    Like the training risk, the error is estimated from positive and unlabelled rows only. Features are reselected for
    each fold, and the fits run as Spark tasks on a broadcast copy of the bounded sample. A fold contributes zero if
    its train or test split lacks positive or unlabelled rows.
    """
    broadcast = spark.sparkContext.broadcast((matrix, is_positive, is_unlabelled))
    trials = [
        (strength, fold)
        for strength in settings.strengths
        for fold in range(settings.folds)
    ]

    def run_trials(batches: Batches) -> Iterator[Arrays]:
        for strength, fold in (
            trials[trial_id]
            for batch in batches
            for trial_id in batch["id"].to_pylist()
        ):
            yield [strength], [
                _compute_fold_risk(
                    *broadcast.value, prior, _scale_penalties(settings, strength), fold
                )
            ]

    trial_ids = spark.range(
        len(trials),
        numPartitions=min(len(trials), spark.sparkContext.defaultParallelism),
    )
    results = map_batches(
        trial_ids, run_trials, "strength double, risk double"
    ).collect()
    broadcast.destroy()
    return {
        scale: sum(risk for key, risk in results if key == scale) / settings.folds
        for scale in settings.strengths
    }


def _scale_penalties(settings: ToxicitySettings, strength: float) -> ToxicitySettings:
    return replace(
        settings, lasso=strength * settings.lasso, ridge=strength * settings.ridge
    )


def _compute_fold_risk(
    matrix: SparseMatrix,
    is_positive: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
    settings: ToxicitySettings,
    fold: int,
) -> float:
    rows, columns, values = matrix
    is_test = (
        np.where(is_positive, np.cumsum(is_positive), np.cumsum(~is_positive))
        % settings.folds
        == fold
    )
    masks = [
        label & split
        for split in (~is_test, is_test)
        for label in (is_positive, is_unlabelled)
    ]
    if not all(mask.any() for mask in masks):
        return 0.0
    train_positive, train_unlabelled, test_positive, test_unlabelled = masks

    observed = np.bincount(columns, train_positive[rows])
    expected = (
        (np.bincount(columns, train_unlabelled[rows]) + 0.5)
        * train_positive.sum()
        / train_unlabelled.sum()
    )
    llr = observed * np.log(np.maximum(observed, 1) / expected) - observed + expected
    is_selected = ((observed >= 2 * expected) & (llr >= settings.min_evidence))[columns]
    rows, columns, values = selected_matrix = (
        rows[is_selected],
        columns[is_selected],
        values[is_selected],
    )

    weights = fit_positive_unlabelled(
        selected_matrix, train_positive, train_unlabelled, prior, settings
    )
    scores = _sigmoid(
        weights[-1] + np.bincount(rows, weights[columns] * values, len(train_positive))
    )
    return float(
        np.mean(scores[test_unlabelled] ** 2)
        + prior * np.mean(1 - 2 * scores[test_positive])
    )


def fit_positive_unlabelled(
    matrix: SparseMatrix,
    is_positive: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
    settings: ToxicitySettings,
) -> np.ndarray:
    """Fit a linear model to a sparse COO matrix and return its non-negative weights, followed by the bias.

    With the logistic loss, the risk is `prior * R(positives as toxic) + max(0, R(unlabelled as clean) - prior *
    R(positives as clean))`. When the difference is negative, the gradient step increases it instead.
    """
    rows, columns, values = matrix
    n_features = columns.max(initial=-1) + 1
    toxic_weights = prior * is_positive / is_positive.sum()
    clean_weights = is_unlabelled / is_unlabelled.sum() - toxic_weights

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        margins = parameters[-1] + np.bincount(
            rows, parameters[columns] * values, len(is_positive)
        )
        probabilities = _sigmoid(margins)
        if clean_weights @ np.logaddexp(0, margins) < 0:
            margin_grads = -clean_weights * probabilities
        else:
            margin_grads = clean_weights * probabilities - toxic_weights * (
                1 - probabilities
            )
        penalty = (
            settings.lasso + settings.ridge * parameters[:-1]
        ) * toxic_weights.max()
        return np.append(
            np.bincount(columns, margin_grads[rows] * values, n_features) + penalty,
            margin_grads.sum(),
        )

    zeros = np.zeros(n_features)
    return minimize(
        compute_gradient,
        np.append(zeros, _logit(prior)),
        settings.steps,
        0.2,
        np.append(zeros, -np.inf),
    )


def _sample_training_texts(
    documents: DataFrame, toxic: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    def sample_ids(rows: DataFrame, size: int, is_toxic: bool) -> DataFrame:
        ids = (
            rows.select("doc_id")
            .dropna()
            .distinct()
            .orderBy(F.xxhash64("doc_id"))
            .limit(size)
        )
        return ids.withColumn("toxic", F.lit(is_toxic))

    known_toxic = toxic.join(documents.select("doc_id"), "doc_id", "left_semi")
    ids = sample_ids(known_toxic, settings.max_toxic, True).union(
        sample_ids(documents, settings.max_unlabelled, False)
    )
    texts = documents.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(ids), "doc_id"
    )
    return (
        texts.groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.max("toxic").alias("toxic"),
            (~F.min("toxic")).alias("unlabelled"),
        )
    )


def _select_features(
    sample: DataFrame, n_toxic: int, n_unlabelled: int, settings: ToxicitySettings
) -> list[str]:
    """Return the features at least twice as frequent in toxic texts as overall, by descending log-likelihood ratio."""
    counts = map_batches(
        sample, _document_frequencies, "feature string, toxic long, unlabelled long"
    )
    totals = counts.groupBy("feature").agg(
        F.sum("toxic").alias("seen"),
        ((F.sum("unlabelled") + 0.5) * n_toxic / n_unlabelled).alias("expected"),
    )
    observed = F.col("seen")
    expected = F.col("expected")
    llr = observed * F.log(observed / expected) - observed + expected
    selected = totals.where((observed >= 2 * expected) & (llr >= settings.min_evidence))
    return [row.feature for row in selected.orderBy(llr.desc(), "feature").collect()]


def _extract_features(words: pa.Array) -> Iterator[pa.Array]:
    """Yield one array per feature type (whole word, then each prefix length), with nulls where a word is too short."""
    normalized = pc.utf8_lower(pc.utf8_trim(words.cast(pa.string()), _PUNCTUATION))
    yield pc.binary_join_element_wise(normalized, "", " ")
    lengths = pc.utf8_length(normalized)
    for length in _STEM_LENGTHS:
        yield pc.if_else(
            pc.less(lengths, length),
            None,
            pc.utf8_slice_codeunits(normalized, 0, length),
        )


def _document_frequencies(batches: Batches) -> Iterator[Arrays]:
    for batch in slice_text_batches(batches):
        words = Words(batch["text"])
        vocab, indices = words.encoded()
        label_masks = [
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("toxic", "unlabelled")
        ]
        for features in map(pc.dictionary_encode, _extract_features(vocab)):
            pairs = np.sort(
                features.indices.fill_null(-1).to_numpy()[indices]
                * np.int64(len(batch))
                + words.owners
            )
            feature_ids, rows = np.divmod(
                pairs[run_start_mask(pairs) & (pairs >= 0)], len(batch)
            )
            size = len(features.dictionary)
            yield features.dictionary, *(
                np.bincount(feature_ids[mask[rows]], minlength=size)
                for mask in label_masks
            )


def _build_feature_matrix(texts: pa.Array, names: list[str]) -> SparseMatrix:
    """Build a sparse text-by-feature matrix of term frequencies per hundred words, saturated with tanh."""
    words = Words(texts)
    feature_names = pa.array(names, pa.string())
    vocab, indices = words.encoded()
    occurrences = []
    for features in _extract_features(vocab):
        columns = (
            pc.index_in(features, value_set=feature_names)
            .fill_null(-1)
            .to_numpy()[indices]
        )
        matched = np.flatnonzero(columns >= 0)
        occurrences.append(words.owners[matched] * len(names) + columns[matched])
    flat_indices, counts = np.unique(np.concatenate(occurrences), return_counts=True)
    rows, columns = np.divmod(flat_indices, len(names))
    return rows, columns, np.tanh(100 * counts / (words.counts[rows] + _PADDING_WORDS))


def _sparse_rows(names: list[str], texts: pa.Array) -> Arrays:
    rows, columns, values = _build_feature_matrix(texts, names)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return list_array(columns, offsets), list_array(values.astype(np.float32), offsets)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))
