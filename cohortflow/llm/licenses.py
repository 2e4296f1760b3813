"""Licence notice detection using a paragraph classifier built from native Spark column expressions.

A multi-label logistic regression over word unigrams and bigrams has one output per licence family, so a paragraph can
match several families, and is unknown if it matches none. A prediction is confirmed only if the paragraph also contains
most of one of that family's templates. The model is small and is inlined into the expression, so a scan is a single
pass with no join, shuffle or Python UDF.
"""

import json
import random
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.logic import first_match
from cohortflow.llm import license_templates as known
from cohortflow.llm.columns import let, map_windows, sanitize_text
from cohortflow.llm.descent import minimize
from cohortflow.llm.license_templates import PROPRIETARY

UNKNOWN = "unknown"
MIN_SIMILARITY = 0.75

# Licence texts are usually hard-wrapped, so a newline alone is not enough to end a paragraph.
PARAGRAPH_BREAK = r"""(?x) \n (?:
    (?<= [.!?] \s{1,4} )                          # the line ends a sentence,
    | (?<! [^\n]{50} \n ) | (?<= [^\n]{121} \n )  # is too short or too long to have been wrapped,
    | (?! \h*+ \S )                               # or comes before a blank line,
    | (?= \h*+ (?: [-•] | [\p{L}-]++ : ) \h )     # a list item or a named field
)"""

# A proprietary notice followed by a grant within this many paragraphs is treated as that licence's copyright header.
_HEADER_PARAGRAPHS = 5

# A paragraph grants the licence it names if it contains one of these words or consists only of a heading.
GRANTING_WORDS = (
    "governed granted licensed permitted redistributions spdx subject under".split()
)
HEADING_WORDS = "the version . v2 v3 2 3".split()

# A paragraph denies an open licence if it contains one of these phrases, or one of these words and no granting word.
DENYING_PHRASES = [
    "not available",
    "not covered",
    "not licensed",
    "not released",
    "not under",
    "no longer",
]
DENYING_WORDS = ["never", "unlike"]

# Matches version numbers, words and sentence-ending full stops, which keep names from spanning sentences.
TOKEN = r"[0-9]\.[0-9]|[\p{L}\p{N}]+|\.(?!\S)"

# Stop words, like integers, are used as features only in a bigram with a content word.
_STOP_WORDS = frozenset("""
    . a above all along an and any are as at be by can for from has have he if in into is it last may me new no not of
    on one or she should that the then they this to under use was were with without you
    """.split())
_RIDGE = 2e-6
# Penalize negative weights so that one licence's name lowers another's score only where necessary.
_NEGATIVE_PENALTY = 2e-4
_MIXED_EXAMPLES = 500


@dataclass(frozen=True, eq=False)
class LicenseModel:
    """A trained licence classifier. `weights` has one row per feature and one column per family.

    Each template pairs a family with the bigrams of one of its names or sentences, or the unigram of a one-word name.
    """

    families: list[str]
    features: list[str]
    weights: np.ndarray
    bias: np.ndarray
    templates: list[tuple[str, list[str]]]


def train_license_model(spark: SparkSession, seed: int = 0) -> LicenseModel:
    """Train the classifier on the templates plus noisy and mixed augmentations, about 4,000 sentences in total.

    The probabilities, including that of the unknown class, are then calibrated on held-out sentences.
    """
    template_texts = [
        *_pairs(known.NAMES),
        *_pairs(known.NOTICES),
        *_short_name_examples(known.CONJUNCTION_TEMPLATES),
    ]
    clean, augmented = _generate_examples(random.Random(seed))
    examples = [
        *clean,
        *augmented,
        *((labels, text) for text, labels in known.CALIBRATION_EXAMPLES.items()),
    ]
    ngram_sets = _collect_ngrams(spark, (text for _, text in examples + template_texts))
    features = sorted(
        {
            ngram
            for ngrams in ngram_sets[: len(clean)]
            for ngram in ngrams
            if _content_words(ngram)
        }
    )
    families = sorted({family for family, _ in template_texts})
    feature_index = {name: i for i, name in enumerate(features)}

    feature_matrix = np.zeros((len(examples), len(features) + 1), np.float32)
    for row, ngrams in zip(feature_matrix, ngram_sets):
        row[
            [*(feature_index[ngram] for ngram in ngrams & feature_index.keys()), -1]
        ] = 1
    label_matrix = np.array(
        [[name in labels for name in families] for labels, _ in examples]
    )
    n_train = len(clean) + len(augmented)
    weights = _fit_logistic(feature_matrix[:n_train], label_matrix[:n_train])
    scale, offset = _calibrate(
        feature_matrix[n_train:] @ weights, label_matrix[n_train:]
    )
    weights *= scale
    weights[-1] += offset

    templates = []
    for (family, _), ngrams in zip(template_texts, ngram_sets[len(examples) :]):
        template_features = sorted(ngrams & feature_index.keys())
        templates.append(
            (
                family,
                [
                    ngram
                    for ngram in template_features
                    if " " in ngram and "." not in ngram.split()
                ]
                or template_features,
            )
        )
    return LicenseModel(
        families, features, weights[:-1].round(2), weights[-1].round(2), templates
    )


def scan_licenses(
    documents: DataFrame,
    model: LicenseModel,
    paragraph_break: str = PARAGRAPH_BREAK,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Scan the full `text` and add or replace `notices` and `licenses` (the sorted families of applicable notices).

    Each paragraph gets one notice per `family` with probability above 0.5, ordered by descending probability, then by
    name. A notice has a 0-based `paragraph` index, a `probability` and a `similarity`: the largest fraction of one of
    the family's templates found in the paragraph. It is `confirmed` if the similarity is at least `min_similarity`. A
    confirmed notice `applies` unless the paragraph's `stance` denies it, or it is an "All rights reserved" header
    preceding a paragraph that grants an open licence.

    Both arrays are empty for null or empty text. Returns one row per input row with other columns unchanged, so empty
    input produces no rows. `paragraph_break` is a regular expression.
    """
    paragraphs = F.split(_normalize_text(sanitize_text()), paragraph_break)
    keywords = sorted(
        {
            word
            for _, ngrams in model.templates
            for ngram in ngrams
            for word in _content_words(ngram)
        }
    )

    def detect_notices(tokens: Column, paragraph_index: Column) -> Column:
        features = F.filter(
            _extract_ngrams(tokens), lambda ngram: ngram.isin(model.features)
        )
        # Skip paragraphs with no template keyword, since none of their predictions could be confirmed.
        return F.when(
            F.exists(tokens, lambda token: token.isin(keywords)),
            let(
                features,
                lambda ngrams: _classify_paragraph(
                    ngrams,
                    paragraph_index,
                    _detect_stance(tokens, keywords),
                    model,
                    min_similarity,
                ),
            ),
        )

    paragraph_notices = F.transform(
        paragraphs,
        lambda text, i: let(_tokens(text), lambda tokens: detect_notices(tokens, i)),
    )
    applicable_families = F.filter("notices", lambda notice: notice.applies).family
    scanned = documents.withColumn(
        "notices", let(F.flatten(F.array_compact(paragraph_notices)), _mark_applicable)
    )
    return scanned.withColumn(
        "licenses", F.sort_array(F.array_distinct(applicable_families))
    )


def _detect_stance(tokens: Column, keywords: list[str]) -> Column:
    """Return whether a paragraph 'grants', 'denies' or only 'mentions' the licences it names."""
    has_grant = F.arrays_overlap(tokens, _string_array_literal(GRANTING_WORDS))
    rules = [
        (
            F.arrays_overlap(
                _extract_ngrams(tokens), _string_array_literal(DENYING_PHRASES)
            ),
            "denies",
        ),
        (
            has_grant
            | F.forall(tokens, lambda token: token.isin([*keywords, *HEADING_WORDS])),
            "grants",
        ),
        (F.arrays_overlap(tokens, _string_array_literal(DENYING_WORDS)), "denies"),
    ]
    return first_match(rules, "mentions")


def _mark_applicable(notices: Column) -> Column:
    """Add a boolean `applies` field to each notice."""

    def add_applies_flag(notice: Column, index: Column) -> Column:
        def is_nearby_open_grant(other: Column) -> Column:
            is_near = (other.paragraph - notice.paragraph).between(
                0, _HEADER_PARAGRAPHS
            )
            return (
                is_near
                & other.confirmed
                & (other.stance == "grants")
                & (other.family != PROPRIETARY)
            )

        # Include preceding notices, since a grant in the same paragraph may sort before this one.
        neighbours = F.slice(
            notices, F.greatest(index - 1, F.lit(1)), 2 * _HEADER_PARAGRAPHS
        )
        is_excluded = F.when(
            notice.family == PROPRIETARY, F.exists(neighbours, is_nearby_open_grant)
        ).otherwise(notice.stance == "denies")
        return notice.withField("applies", notice.confirmed & ~is_excluded)

    return F.transform(notices, add_applies_flag)


def _classify_paragraph(
    features: Column,
    paragraph_index: Column,
    stance: Column,
    model: LicenseModel,
    min_similarity: float,
) -> Column:
    n_families = len(model.bias)
    feature_names = _string_array_literal(model.features)
    weights = _string_array_literal(model.weights.ravel())
    templates = F.from_json(
        F.lit(
            json.dumps(
                [
                    {"family": family, "features": ngrams}
                    for family, ngrams in model.templates
                ]
            )
        ),
        "array<struct<family: string, features: array<string>>>",
    )

    def add_weights(logits: Column, feature: Column) -> Column:
        start = ((F.array_position(feature_names, feature) - 1) * n_families + 1).cast(
            "int"
        )
        feature_weights = F.slice(weights.cast("array<double>"), start, n_families)
        return F.zip_with(logits, feature_weights, lambda logit, weight: logit + weight)

    def build_notice(prediction: Column) -> Column:
        similarities = F.transform(
            F.filter(templates, lambda template: template.family == prediction.family),
            lambda template: F.size(F.array_intersect(template.features, features))
            / F.size(template.features),
        )
        return let(
            F.array_max(similarities),
            lambda similarity: F.struct(
                paragraph_index.alias("paragraph"),
                prediction.family.alias("family"),
                F.round(1 / (1 + F.exp(prediction.doubt)), 4).alias("probability"),
                F.round(similarity, 4).alias("similarity"),
                (similarity >= min_similarity).alias("confirmed"),
                stance.alias("stance"),
            ),
        )

    def logits_to_notices(logits: Column) -> Column:
        negated_logits = F.transform(
            _string_array_literal(model.families),
            lambda family, i: F.struct(
                (-logits[i]).alias("doubt"), family.alias("family")
            ),
        )
        predictions = F.sort_array(
            F.filter(negated_logits, lambda candidate: candidate.doubt < 0)
        )
        return F.when(F.array_max(logits) > 0, F.transform(predictions, build_notice))

    return F.aggregate(
        features,
        _string_array_literal(model.bias).cast("array<double>"),
        add_weights,
        logits_to_notices,
    )


def _string_array_literal(values: Iterable) -> Column:
    """Build a string array by splitting a single literal, which the optimizer constant-folds."""
    return F.split(F.lit("\n".join(map(str, values))), "\n")


def _normalize_text(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("licence"), F.lit("license"))


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN), 0)


def _extract_ngrams(tokens: Column) -> Column:
    return F.array_union(tokens, map_windows(tokens, 2, lambda bigram, _: bigram))


def _collect_ngrams(spark: SparkSession, texts: Iterable[str]) -> list[set[str]]:
    """Collect each text's n-grams using the same expressions as the scan."""
    ngrams = F.transform(
        _string_array_literal(texts),
        lambda text: let(_tokens(_normalize_text(text)), _extract_ngrams),
    )
    return list(map(set, spark.range(1, numPartitions=1).select(ngrams).first()[0]))


def _content_words(ngram: str) -> list[str]:
    return [
        word for word in ngram.split() if word not in _STOP_WORDS and not word.isdigit()
    ]


def _pairs(texts_by_family: Mapping[str, list[str]]) -> list[tuple[str, str]]:
    return [
        (family, text) for family, texts in texts_by_family.items() for text in texts
    ]


def _short_name_examples(extra_phrases: Iterable[str] = ()) -> list[tuple[str, str]]:
    phrases = [*known.NAMING_PHRASES, *extra_phrases]
    return [
        (family, phrase.format(name))
        for family, name in known.SHORT_NAMES.items()
        for phrase in phrases
    ]


def _generate_examples(rng: random.Random) -> tuple[list[tuple[list[str], str]], ...]:
    """Return clean and augmented labelled sentences. Augmentation uses word dropout and sentence concatenation."""

    def drop_words(text: str, dropout_rate: float) -> str:
        return " ".join(
            word
            for word in text.split()
            if "{}" in word or rng.random() >= dropout_rate
        )

    def add_distractor(text: str) -> str:
        return " ".join(
            rng.sample([text, drop_words(rng.choice(known.HARD_NEGATIVES), 0.5)], 2)
        )

    def label_declaration(family: str, text: str) -> tuple[list[str], str]:
        return [family, *[PROPRIETARY] * ("rights" in text or "reserved" in text)], text

    def sample_pairs(
        examples: list[tuple[list[str], str]],
    ) -> list[tuple[list[str], list[str]]]:
        # Creative Commons family names contain one another, so never pair two of them.
        pairs = (rng.sample(examples, 2) for _ in range(_MIXED_EXAMPLES))
        return [
            (labels_a + labels_b, [text_a, text_b])
            for (labels_a, text_a), (labels_b, text_b) in pairs
            if not labels_a[0][:2] == labels_b[0][:2] == "CC"
        ]

    short_name_templates = product(
        known.SHORT_NAMES.items(), known.MULTI_LICENSE_TEMPLATES * 4
    )
    declarations = [
        (*pair, template)
        for pair, template in product(_pairs(known.NAMES), known.DECLARATION_TEMPLATES)
    ]
    notices = [
        ([family], text)
        for family, text in _pairs(known.NOTICES) + _short_name_examples()
    ]
    negatives = [
        "",
        *known.HARD_NEGATIVES,
        *(template.format("Example") for template in known.DECLARATION_TEMPLATES[:-1]),
    ]

    clean = [
        label_declaration(family, template.format(name))
        for family, name, template in declarations
    ] + notices
    names = [
        ([family], name)
        for family, name in [*_pairs(known.NAMES), *list(known.SHORT_NAMES.items()) * 5]
    ]
    clean += [
        ([family], template.format("Example", name))
        for (family, name), template in short_name_templates
    ]
    augmented = [(labels, " ".join(texts)) for labels, texts in sample_pairs(clean)]
    augmented += [
        (labels, rng.choice(known.MULTI_LICENSE_TEMPLATES).format(*texts))
        for labels, texts in sample_pairs(names)
    ]
    augmented += [
        label_declaration(
            family, add_distractor(drop_words(template, 0.3).format(name))
        )
        for family, name, template in declarations
    ]
    augmented += [
        (labels, add_distractor(drop_words(text, 0.15 * (len(text) > 50))))
        for labels, text in notices * 8
    ]
    augmented += [
        ([], add_distractor(drop_words(text, 0.5))) for text in negatives * 10
    ]
    for family, name in _pairs(known.NAMES):
        augmented += [
            ([family], phrase.format(name)) for phrase in known.NAMING_PHRASES
        ]
    return clean + [([], text) for text in negatives], augmented


def _fit_logistic(feature_matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    def gradient(weights: np.ndarray) -> np.ndarray:
        errors = (
            1 + np.tanh(feature_matrix @ weights.astype(feature_matrix.dtype) / 2)
        ) / 2 - labels
        penalty = _RIDGE * weights + _NEGATIVE_PENALTY * np.clip(weights, -1, 0)
        penalty[-1] = 0
        return feature_matrix.T @ errors / len(feature_matrix) + penalty

    # Initialize each bias from the family's base rate, so the weights only have to learn what distinguishes it.
    initial_weights = np.zeros((feature_matrix.shape[1], labels.shape[1]))
    initial_weights[-1] = np.log(labels.mean(axis=0))
    return minimize(gradient, initial_weights, steps=200, rate=0.3)


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling: grid-search the logit scale and offset that minimize log loss on smoothed targets."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))

    def log_loss(params: tuple[float, float]) -> float:
        scaled = logits * params[0] + params[1]
        return (np.logaddexp(0, scaled) - targets * scaled).sum()

    return min(product(np.linspace(0.5, 2, 16), np.linspace(-2, 2, 17)), key=log_loss)
