"""Rule-based quality filtering as a short-circuit cascade, using only built-in Spark functions.

All measures are computed per row, so no shuffle is needed. Rules are profiled on a sample and ordered by rejections
per unit cost. Evaluation stops at the first rule that rejects a document.
"""

import time
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.columns import WORD, let, map_windows, sanitize_text, split_words
from cohortflow.workspace import materialize

SAMPLE_ROWS = 1_000

# Maps each rule name to a condition that is true for the documents it rejects.
Rules = Mapping[str, Column]

_MIN_SECONDS = 1e-3
_PHRASE_WORDS = 3

# Nearly all standard rules need one of these, so they are computed once and excluded from per-rule costs.
_SHARED_MEASURES = ("n_words", "word_chars")


@dataclass(frozen=True)
class Limits:
    """Thresholds for the standard rules. Shares are percentages."""

    min_words: int = 50
    max_repeated_word_share: int = 50
    max_symbols_per_100_words: int = 25
    max_duplicate_line_share: int = 50
    min_mean_word_length: int = 2
    max_mean_word_length: int = 15
    max_capitals_share: int = 50
    min_letter_share: int = 50


@dataclass(frozen=True)
class RuleProfile:
    """A rule's runtime on the sample, and its rejection rate among the rows that passed all earlier rules."""

    name: str
    seconds: float
    rejection_rate: float


def text_measures() -> dict[str, Column]:
    """Return named count expressions over the full `text` column. All counts are 0 for null or empty text.

    Words are split on ASCII whitespace and lines on line feeds. Lines without a word are ignored.
    """
    text = sanitize_text()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def count_chars(char_class: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"[{char_class}]+", ""))

    measures = {
        "n_words": F.size(split_words(text)),
        "word_chars": F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_lines": F.size(lines),
        "n_dup_lines": let(
            lines, lambda values: F.size(values) - F.size(F.array_distinct(values))
        ),
        "n_repeat_words": let(split_words(text), _words_in_repeated_windows),
        "n_letters": F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
        "n_capitals": count_chars(r"\p{Lu}"),
    }
    return {name: measure.cast("long") for name, measure in measures.items()}


def standard_rules(
    measures: Mapping[str, Column] | None = None, limits: Limits = Limits()
) -> dict[str, Column]:
    """Return the default quality rules for prose. Pass precomputed columns in `measures` to avoid recomputing them."""
    counts = text_measures() | dict(measures or {})
    mean_word_length = F.try_divide(counts["word_chars"], counts["n_words"])
    repeat_limit = limits.max_repeated_word_share * counts["n_words"]
    is_repetitive = 100 * counts["n_repeat_words"] > repeat_limit
    if "n_repeat_words" not in (measures or {}):
        is_repetitive = (
            100 * let(split_words(sanitize_text()), _repeated_words_upper_bound)
            > repeat_limit
        ) & is_repetitive
    return {
        "too_short": counts["n_words"] < limits.min_words,
        "repeated_phrases": is_repetitive,
        "symbols": 100 * counts["n_symbols"]
        > limits.max_symbols_per_100_words * counts["n_words"],
        "duplicate_lines": 100 * counts["n_dup_lines"]
        > limits.max_duplicate_line_share * counts["n_lines"],
        "word_length": let(
            mean_word_length,
            lambda mean: ~mean.between(
                limits.min_mean_word_length, limits.max_mean_word_length
            ),
        ),
        "capitals": 100 * counts["n_capitals"]
        > limits.max_capitals_share * counts["word_chars"],
        "few_letters": 100 * counts["n_letters"]
        < limits.min_letter_share * counts["word_chars"],
    }


def apply_rules(
    documents: DataFrame,
    rules: Rules | None = None,
    sample_rows: int = SAMPLE_ROWS,
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add or replace the `kept` flag and `rejected_by`, the first rule in the cascade that rejects the document.

    Any `measures` are added to every row first, so the rules can reference them as columns.

    Each row is evaluated independently, regardless of its other columns, and a rule that evaluates to null does not
    reject it. The standard rules reject null or empty text as too short. The sample of `sample_rows` only determines
    the rule order, so it can change which of several matching rules is reported, but never `kept`. Empty input gives
    an empty result.
    """
    rejected_by = _first_rejection(documents, rules, sample_rows, measures)
    evaluated = documents.withColumns(dict(measures or {})).withColumn(
        "rejected_by", rejected_by
    )
    return evaluated.withColumn("kept", F.isnull("rejected_by"))


def filter_by_rules(
    documents: DataFrame, rules: Rules | None = None, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows that `apply_rules` marks as `kept`, with their columns unchanged."""
    return documents.where(_first_rejection(documents, rules, sample_rows).isNull())


def _first_rejection(
    documents: DataFrame,
    rules: Rules | None,
    sample_rows: int,
    measures: Mapping[str, Column] | None = None,
) -> Column:
    def build_cascade(conditions: Rules, plan: list[RuleProfile]) -> Column:
        return F.coalesce(
            *(F.when(conditions[rule.name], rule.name) for rule in plan),
            F.lit(None).cast("string"),
        )

    if rules is not None:
        return build_cascade(
            rules, plan_cascade(documents, rules, sample_rows, measures)
        )
    shared = {
        name: measure
        for name, measure in text_measures().items()
        if name in _SHARED_MEASURES
    }
    plan = plan_cascade(
        documents,
        standard_rules({name: F.col(name) for name in shared}),
        sample_rows,
        shared,
    )
    return let(
        F.struct(*(measure.alias(name) for name, measure in shared.items())),
        lambda precomputed: build_cascade(
            standard_rules({name: precomputed[name] for name in shared}), plan
        ),
    )


def plan_cascade(
    documents: DataFrame,
    rules: Rules,
    sample_rows: int = SAMPLE_ROWS,
    measures: Mapping[str, Column] | None = None,
) -> list[RuleProfile]:
    """Profile each rule's cost and rejections on a random sample of about `sample_rows` rows, then order the rules."""
    # Add the measures after sampling; otherwise Spark would also compute them for rows outside the sample.
    raw_sample = documents.sample(
        min(1.0, sample_rows / max(1, documents.count())), seed=0
    )
    sample = materialize(raw_sample.withColumns(dict(measures or {})).repartition(1))

    def time_condition(condition: Column) -> float:
        start_time = time.perf_counter()
        sample.select(condition).write.format("noop").mode("append").save()
        return time.perf_counter() - start_time

    failed_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    outcome_counts = {
        frozenset(names): count
        for names, count in sample.groupBy(failed_rules).count().collect()
    }
    overhead = min(time_condition(F.lit(False)) for _ in range(2))
    costs = {
        name: max(time_condition(condition) - overhead, _MIN_SECONDS)
        for name, condition in rules.items()
    }
    return order_rules(costs, outcome_counts)


def order_rules(
    costs: Mapping[str, float], outcome_counts: Mapping[frozenset[str], int]
) -> list[RuleProfile]:
    """Greedily order the rules by rejections per unit cost on the remaining documents, breaking ties by lower cost.

    `outcome_counts` counts documents by the set of rules that reject them, so overlaps are not double-counted.
    """
    remaining, plan = sorted(costs, key=costs.get), []
    while remaining:
        rejections = {
            name: sum(count for names, count in outcome_counts.items() if name in names)
            for name in remaining
        }
        best = max(remaining, key=lambda name: rejections[name] / costs[name])
        plan.append(
            RuleProfile(
                best,
                costs[best],
                rejections[best] / max(1, sum(outcome_counts.values())),
            )
        )
        outcome_counts = {
            names: count for names, count in outcome_counts.items() if best not in names
        }
        remaining.remove(best)
    return plan


def _repeated_words_upper_bound(words: Column) -> Column:
    """Return an upper bound on the repeated word count that needs no sort and is tight enough to pass typical prose.

    Each duplicate n-gram accounts for at most its own words and those of one earlier occurrence.
    """
    hashes = map_windows(words, _PHRASE_WORDS, lambda ngram, _: F.xxhash64(ngram))
    return (
        let(
            hashes, lambda values: F.size(values) - F.size(F.array_distinct(values))
        ).cast("long")
        * 2
        * _PHRASE_WORDS
    )


def _words_in_repeated_windows(words: Column, size: int = _PHRASE_WORDS) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicates adjacent, so this takes O(n log n)."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        duplicates = F.filter(
            sorted_ngrams,
            lambda x, i: (x.words == F.get(sorted_ngrams, i - 1).words)
            | (x.words == F.get(sorted_ngrams, i + 1).words),
        )
        positions = F.transform(
            duplicates, lambda x: F.array(*(x.start + offset for offset in range(size)))
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    ngrams = map_windows(
        words,
        size,
        lambda ngram, start: F.struct(ngram.alias("words"), start.alias("start")),
    )
    return let(F.sort_array(ngrams), count_covered_words)
