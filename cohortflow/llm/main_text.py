"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words have positive scores and tags have negative scores. The article is the contiguous token span with the highest
total score, found in a single pass. The weight of each kind of word and tag is learned from labelled pages.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm import markup
from cohortflow.llm.batches import (
    Arrays,
    Batches,
    rows_to_columns,
    batches_to_rows,
    get_list_lengths,
    map_batches,
    map_texts,
    lengths_to_offsets,
)
from cohortflow.llm.columns import sanitize_text
from cohortflow.llm.markup import Page, Token

MAX_LABELLED_PAGES = 2_000
EPOCHS = 4

# A feature is a token's zone and kind.
Feature = tuple[str, str]

_WORD_KINDS = (markup.WORD, markup.LINKED_WORD)
_UNIT_FEATURE = markup.PLAIN, markup.WORD
_MIN_WEIGHT = 1e-4
_MIN_UPDATE_SCALE = 0.05
_MAX_STEP = 0.25
_MARGIN_PER_WORD = 0.25

# Initial weights, relative to a plain word. Also the fallback for token kinds not seen in training.
_INITIAL_WEIGHTS = {
    markup.WORD: 1.0,
    markup.LINKED_WORD: 0.2,
    markup.CLUTTER: -1.0,
    "inline": -0.05,
    "box": -2.0,
    "repeated box": -0.4,
    "outer box": -8.0,
    "repeated outer box": -8.0,
    **dict.fromkeys(markup.TEXT_BLOCKS, -0.2),
}

# Down-weight text outside the headline's container by this factor, so more is needed to offset a container penalty.
_SHARE_BESIDE = 0.25

_EXAMPLES_SCHEMA = "position long, hints boolean, features array<string>, counts array<int>, start int, stop int"


def extract_main_text(pages: DataFrame, weights: Mapping[Feature, float]) -> DataFrame:
    """Replace each page's full `html` with its article `text`, using weights from `learn_weights`.

    The text contains the blocks that overlap the highest-scoring span, one per line, excluding menus, forms and ads.
    Character references are decoded and runs of Unicode whitespace are collapsed to one space. Null or empty HTML and
    boilerplate-only pages produce empty text. Ties go to the first span. Time and memory are linear in page length.
    Returns one row per input row, so empty input produces no rows. Other columns pass through, but an existing `text`
    column is overwritten.
    """
    learned_weights = dict(weights)

    def extract_batch(htmls: pa.Array) -> Arrays:
        feature_weights = _Weights(learned_weights)
        texts = []
        for html in htmls.to_pylist():
            tokens = Page(html).tokens()
            start, stop = find_max_subarray(
                np.array([feature_weights[token[:2]] * token.count for token in tokens])
            )
            blocks = (
                range(tokens[start].block, tokens[stop - 1].block + 1) if stop else ()
            )
            texts.append(
                "\n".join(
                    text for block, text in _iter_lines(tokens) if block in blocks
                )
            )
        return [texts]

    # Swap the two column names for this step to avoid a temporary name that could collide with an input column.
    extracted = map_texts(
        pages.drop("text").withColumnRenamed("html", "text"),
        extract_batch,
        "html string",
    )
    return extracted.withColumnRenamed("html", "text")


def find_max_subarray(scores: np.ndarray) -> tuple[int, int]:
    """Return (start, stop) of the maximum-sum subarray, or (0, 0) if no score is positive.

    The best subarray ending at a given index starts at the minimum prefix sum before that index.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    stop = int(np.argmax((prefix_sums - np.minimum.accumulate(prefix_sums)).round(6)))
    return stop - int(np.argmin(prefix_sums[stop::-1])), stop


def learn_weights(
    pages: DataFrame,
    label: str | None = None,
    max_pages: int = MAX_LABELLED_PAGES,
    epochs: int = EPOCHS,
) -> dict[Feature, float]:
    """Fit feature weights on at most `max_pages` pages, sampled by a hash of `page_id`.

    The `label` column holds each page's main text, one block per line. If it is null or not given, the label is derived
    from article markup in `html`. Pages with neither are skipped, as are null and empty pages. Each page is also used
    with its markup hints disabled, to learn weights for pages without hints. Rows are deduplicated by `page_id`, with
    nulls treated as equal. With no labelled pages the result is empty, so the initial weights apply.
    """
    examples = map_batches(
        _sample_pages(pages, label, max_pages),
        lambda batches: rows_to_columns(_build_examples(batches)),
        _EXAMPLES_SCHEMA,
    )
    table = examples.toArrow().sort_by(
        [("position", "ascending"), ("hints", "ascending")]
    )
    if not len(table):
        return {}
    features, counts = (table[name].combine_chunks() for name in ("features", "counts"))
    encoded = features.flatten().dictionary_encode()
    split_offsets = lengths_to_offsets(get_list_lengths(counts))[1:-1]
    feature_names = [tuple(name.split(":")) for name in encoded.dictionary.to_pylist()]
    sequences = (
        np.split(values.to_numpy(), split_offsets)
        for values in (encoded.indices, counts.flatten())
    )
    target_spans = map(slice, table["start"].to_pylist(), table["stop"].to_pylist())
    return dict(
        zip(
            feature_names,
            _fit_passive_aggressive(
                feature_names, list(zip(*sequences, target_spans)), epochs
            )
            .round(6)
            .tolist(),
        )
    )


class _Weights(dict):
    def __missing__(self, feature: Feature) -> float:
        zone, kind = feature
        if zone == markup.ARTICLE:
            return 1.0 if kind in _WORD_KINDS else -_MIN_WEIGHT
        if zone == markup.AROUND:
            return _MIN_WEIGHT if kind in _WORD_KINDS else -1.0
        return _INITIAL_WEIGHTS[kind] * (
            _SHARE_BESIDE if zone == markup.BESIDE and not kind.endswith("box") else 1
        )


def _iter_lines(tokens: Sequence[Token]) -> Iterator[tuple[int, str]]:
    for block, block_tokens in groupby(tokens, attrgetter("block")):
        if words := "".join([token.text for token in block_tokens]).split():
            yield block, " ".join(words)


def _sample_pages(pages: DataFrame, label: str | None, max_pages: int) -> DataFrame:
    content = F.struct(
        sanitize_text("html").alias("html"),
        (F.col(label) if label else F.lit(None)).cast("string"),
    )
    hashed_pages = pages.select(
        F.xxhash64("page_id").alias("position"), content.alias("page")
    )
    sample_keys = (
        hashed_pages.select("position").distinct().orderBy("position").limit(max_pages)
    )
    sampled_pages = (
        hashed_pages.join(F.broadcast(sample_keys), "position")
        .groupBy("position")
        .agg(F.max("page").alias("page"))
    )
    return sampled_pages.select("position", "page.*")


def _build_examples(batches: Batches) -> Iterator[tuple]:
    """Yield each labelled page's token features and the token span that matches its label."""
    for page_hash, html, label in batches_to_rows(batches):
        page = Page(html)
        if label is None:
            target_lines = [
                text
                for _, text in _iter_lines(
                    [token for token in page.tokens() if token.zone == markup.ARTICLE]
                )
            ]
        else:
            target_lines = [" ".join(line.split()) for line in label.split("\n")]
        for use_hints in (True, False):
            tokens = page.tokens(use_hints)
            blocks = _find_matching_blocks(target_lines, list(_iter_lines(tokens)))
            if span_indices := [
                i
                for i, token in enumerate(tokens)
                if token.block in blocks and token.text.strip()
            ]:
                features = [f"{token.zone}:{token.kind}" for token in tokens]
                yield page_hash, use_hints, features, [
                    token.count for token in tokens
                ], span_indices[0], span_indices[-1] + 1


def _find_matching_blocks(
    target_lines: list[str], lines: list[tuple[int, str]]
) -> range:
    """Return the first minimal block range containing the target lines in order, ignoring lines not on the page.

    A menu or ad may repeat an article line, so the start of the range is found by searching backwards from its end.
    """

    def find_subsequence_end(
        texts: Iterable[str], remaining_lines: Iterator[tuple[int, str]]
    ) -> int | None:
        block = None
        for text in texts:
            block = next(
                (block_id for block_id, line in remaining_lines if line == text), None
            )
        return block

    page_texts = {text for _, text in lines}
    target_lines = [text for text in target_lines if text in page_texts]
    if (last_block := find_subsequence_end(target_lines, iter(lines))) is None:
        return range(0)
    return range(
        find_subsequence_end(
            reversed(target_lines),
            (line for line in reversed(lines) if line[0] <= last_block),
        ),
        last_block + 1,
    )


def _fit_passive_aggressive(
    feature_names: list[Feature],
    examples: list[tuple[np.ndarray, np.ndarray, slice]],
    epochs: int,
) -> np.ndarray:
    """Fit averaged passive-aggressive weights, updating just enough for the target span to outscore the predicted one.

    The required margin grows with each word on which the two spans differ. The plain word weight is fixed at 1 to set
    the scale, and no weight shrinks below a quarter of its initial magnitude. Updates are proportional to that
    magnitude, so errors adjust the weights of the containers around an article more than those of its paragraphs.
    """
    weights = np.array([_Weights()[name] for name in feature_names])
    signs = np.sign(weights)
    min_magnitudes = np.abs(weights) / 4
    weight_sums = np.zeros(len(feature_names))
    update_scales = np.maximum(np.abs(weights), _MIN_UPDATE_SCALE) * [
        name != _UNIT_FEATURE for name in feature_names
    ]
    margins = np.array(
        [_MARGIN_PER_WORD * (kind in _WORD_KINDS) for _, kind in feature_names]
    )
    for features, counts, target_span in examples * epochs:
        loss_augmentation = margins[features]
        loss_augmentation[target_span] *= -1
        scores = (weights[features] + loss_augmentation) * counts
        predicted_span = slice(*find_max_subarray(scores))
        target_counts, predicted_counts = (
            np.bincount(features[span], counts[span], len(feature_names))
            for span in (target_span, predicted_span)
        )
        if (direction := (target_counts - predicted_counts) * update_scales).any():
            step = (scores[predicted_span].sum() - scores[target_span].sum()) / (
                direction @ (target_counts - predicted_counts)
            )
            weights = signs * np.maximum(
                min_magnitudes, signs * (weights + min(step, _MAX_STEP) * direction)
            )
        weight_sums += weights
    return weight_sums / (len(examples) * epochs)
