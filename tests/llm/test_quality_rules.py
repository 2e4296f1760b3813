from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from cohortflow.definitions import build_sql
from cohortflow.llm import queries
from cohortflow.llm.quality_rules import (
    apply_rules,
    order_rules,
    filter_by_rules,
    plan_cascade,
)
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted
from tests.llm.texts import EDGE_CASE_TEXTS, prose, split_words

CLEAN = prose(1, 100)

# Deliberately low-quality test texts, keyed by the single rule that should reject each one.
LOW_QUALITY_TEXTS = {
    "too_short": prose(2, 49),
    "repeated_phrases": f"{prose(3, 26)} {prose(4, 48)} {prose(3, 26)}",
    "symbols": CLEAN.replace(" ", "# "),
    "duplicate_lines": f"{CLEAN}\nhome\nhome\nback\nhome\nback\nback",
    "word_length": CLEAN.replace(" ", "extraordinarily "),
    "capitals": CLEAN.upper(),
    "few_letters": " ".join(map(str, range(100, 200))),
}


def test_each_rule_rejects_text_that_violates_it(documents):
    borderline = [prose(2, 50), f"{prose(3, 25)} {prose(4, 50)} {prose(3, 25)}"]
    result_df = apply_rules(
        documents(
            enumerate([CLEAN, *borderline, *LOW_QUALITY_TEXTS.values(), None, ""])
        )
    )
    expected = [(None, True)] * 3 + [
        (name, False) for name in [*LOW_QUALITY_TEXTS, "too_short", "too_short"]
    ]
    assert [
        row[1:] for row in collect_sorted(result_df, "doc_id", "rejected_by", "kept")
    ] == expected


def passes_reference_rules(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    chars = "".join(words)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words) >= 50
        and 2 * len(repeated_positions) <= len(words)
        and 4 * sum(map(chars.count, "#*$%&|<>")) <= len(words)
        and 2 * len(set(lines)) >= len(lines)
        and 2 <= len(chars) / len(words) <= 15
        and 2 * sum(map(str.isupper, chars))
        <= len(chars)
        <= 2 * sum(map(str.isalpha, chars))
    )


def test_matches_reference_rules_despite_column_name_collisions(documents, corpus):
    texts = [
        *list(corpus.values())[:500],
        *LOW_QUALITY_TEXTS.values(),
        *EDGE_CASE_TEXTS,
    ]
    colliding_cols = dict.fromkeys(
        ["rejected_by", "kept", "n_words", "word_chars"], F.lit("mine")
    )
    result_df = apply_rules(
        documents(enumerate(texts)).withColumns(colliding_cols)
    ).select("doc_id", "kept", "n_words")
    assert_same_rows(
        result_df,
        [
            (doc_id, passes_reference_rules(text), "mine")
            for doc_id, text in enumerate(texts)
        ],
    )


def test_passing_rows_are_unchanged(documents):
    docs_df = documents([(None, CLEAN), (1, CLEAN), (1, CLEAN), (2, None)]).withColumn(
        "kept", F.lit("mine")
    )
    assert collect_sorted(filter_by_rules(docs_df)) == [
        (doc_id, CLEAN, "mine") for doc_id in (None, 1, 1)
    ]


def test_orders_rules_by_marginal_rejections_per_cost():
    costs = {"slow": 10.0, "quick": 1.0, "shadowed": 1.2, "idle": 0.1}
    outcome_counts = {
        frozenset({"quick", "shadowed"}): 20,
        frozenset({"slow"}): 40,
        frozenset(): 40,
    }
    order = [
        (rule.name, rule.rejection_rate) for rule in order_rules(costs, outcome_counts)
    ]
    assert order == [("quick", 0.2), ("slow", 0.5), ("idle", 0.0), ("shadowed", 0.0)]


def test_plans_cascade_from_sampled_rejection_rates(spark):
    rules = {
        "never": F.col("id") < 0,
        "unknown": F.lit(None).cast("boolean"),
        "often": F.col("id") % 4 > 0,
    }
    first_rule, *_ = plan_cascade(spark.range(100_000), rules)
    assert first_rule.name == "often" and 0.7 < first_rule.rejection_rate < 0.8


def test_short_circuits_after_first_rejection(spark):
    raising_rule = F.when(F.col("id") == 77_777, F.raise_error("evaluated")).otherwise(
        False
    )
    rules = {"fatal": raising_rule, "odd": F.col("id") % 2 == 1}
    assert (
        filter_by_rules(
            spark.range(100_000, numPartitions=2), rules, sample_rows=50
        ).count()
        == 50_000
    )


def test_empty_input_returns_no_rows(documents):
    assert apply_rules(documents([])).isEmpty()


def test_counts_match_reference_sql_for_edge_case_and_long_texts(
    spark, documents, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        prose(1, 200_000, vocabulary=90),
    ]
    documents(enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    connection = duckdb.connect().register(
        "documents", pa.table({"doc_id": range(len(texts)), "text": texts})
    )
    result_df = queries.rule_verdicts(spark, str(tmp_path))
    assert_matches_sql(
        result_df.drop("kept"), connection, build_sql("basic_text_counts")
    )


def test_corpus_results_match_reference_sql_and_labels(spark, data_dir, corpus_views):
    result_df = queries.rule_verdicts(spark, data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
    assert assert_matches_sql(
        result_df.drop("kept"), corpus_views, build_sql("basic_text_counts")
    )
    labelled_df = result_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    matches_label = F.col("kept") == ((F.col("quality") == 1) & ~F.col("base_failed"))
    assert labelled_df.agg(F.avg(matches_label.cast("int"))).first()[0] >= 0.98
