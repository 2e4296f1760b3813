"""Tests for chat window formatting. All inline conversations are synthetic."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortflow.llm import queries
from cohortflow.llm.chat import (
    WindowSettings,
    format_windows,
    parse_turns,
    digest_conversations,
)
from tests.comparison import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, prose, sha256

DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]


@pytest.fixture
def turns(spark):
    return lambda rows: spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).coalesce(2)


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(messages))
        loss_text = "".join(
            text for *_, role, text in sorted(messages) if role == "assistant"
        )
        yield conv_id, len(messages), sha256(transcript), len(loss_text), sha256(
            loss_text
        )


def make_dialogue(n_turns, conv_id=1):
    rows = [
        (conv_id, i, ("assistant", "user")[i % 2], f"{i} {prose(i, i * 7 % 11)}")
        for i in range(1, n_turns)
    ]
    return [(conv_id, 0, "system", "Be brief."), *rows]


def test_renders_chat_template_and_loss_spans(turns, ranks_path):
    window = format_windows(
        turns([(1, 0, "user", r"\### x</turn>"), (1, 1, "assistant", "é😀")]),
        ranks_path,
    ).first()
    assert (
        window.text
        == "### user: \\\\#\\#\\# x<\\/turn></turn>\n### assistant: é😀</turn>\n"
    )
    assert [window.text[start:end] for start, end in window.loss_spans] == ["é😀"]


@pytest.mark.parametrize("turns_per_task", [1024, 16])
def test_windows_fit_token_budget_and_repeat_system_turn_and_history(
    turns_per_task, turns, ranks_path, library_encoding
):
    rows = make_dialogue(100)
    settings = WindowSettings(200, 2, 100, turns_per_task)
    windows = (
        format_windows(turns(rows), ranks_path, settings).orderBy("window").collect()
    )
    messages, offset = [row[2:] for row in rows], 0
    for window in windows:
        parsed_turns, n_repeated = parse_turns(window.text), window.repeated_turns
        assert (
            window.n_tokens == len(library_encoding.encode_ordinary(window.text)) <= 200
        )
        assert parsed_turns[:n_repeated] == (
            [messages[0], *messages[offset - 2 : offset]] if offset else []
        )
        assert (
            parsed_turns[n_repeated:]
            == messages[offset : offset + len(parsed_turns) - n_repeated]
        )
        loss_texts = [window.text[start:end] for start, end in window.loss_spans]
        assert loss_texts == [
            text for role, text in parsed_turns[n_repeated:] if role == "assistant"
        ]
        offset += len(parsed_turns) - n_repeated
    assert offset == len(rows) and len(windows) > 10


def test_windows_are_independent_of_turn_numbering_and_partitioning(turns, ranks_path):
    numberings = [lambda i: i, lambda i: i * 10_000, lambda i: i**3 - 999]
    rows = [
        (conv_id, renumber(i), *message)
        for conv_id, renumber in enumerate(numberings)
        for _, i, *message in make_dialogue(60)
    ]
    single_task_df, multi_task_df = (
        format_windows(turns(rows), ranks_path, WindowSettings(200, 2, 100, n))
        for n in (60, 59)
    )
    counts_df = (
        single_task_df.union(multi_task_df)
        .groupBy("window", "text", "n_tokens", "repeated_turns", "loss_spans")
        .count()
    )
    assert {row["count"] for row in counts_df.collect()} == {6}


def test_oversized_turn_gets_own_window_without_truncation(turns, ranks_path):
    rows = [
        *make_dialogue(4),
        (1, 4, "assistant", prose(0, 50_000)),
        (1, 5, "user", "thanks"),
    ]
    windows = format_windows(turns(rows), ranks_path).orderBy("window").collect()
    assert [parse_turns(window.text) for window in windows[1:]] == [
        [rows[0][2:], row[2:]] for row in rows[4:]
    ]
    assert [window.n_tokens > 2048 for window in windows] == [False, True, False]


def test_adversarial_and_edge_case_rows_round_trip(turns, ranks_path, tiny_batches):
    rng = random.Random(5)
    fragments = [
        "\\",
        "#",
        "### ",
        "assistant",
        ": ",
        "</turn>",
        "<",
        "/turn>",
        "\n",
        "$0",
        "x",
    ]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(fragments, k=8)) for _ in range(200)]
    roles = ["user", "assistant", "assistant", "system", None, "a: b</turn>\n### \\"]
    turn_numbers = [None, -3, *range(30), 2**62]
    rows = [
        (rng.choice([1, 2, None]), rng.choice(turn_numbers), rng.choice(roles), text)
        for text in texts
    ]
    rows += rows[:20]
    conflicting_df = turns(rows).withColumns(
        {"window": F.lit("old"), "is_repeated": F.lit(True)}
    )
    windows = format_windows(
        conflicting_df, ranks_path, WindowSettings(120, 2, 60, turns_per_task=4)
    )
    assert_same_rows(
        digest_conversations(windows).select(DIGEST_COLUMNS), reference_digests(rows)
    )


def test_long_conversation_is_distributed_across_partitions(
    turns, ranks_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    windows = format_windows(
        turns(make_dialogue(2_000)), ranks_path, WindowSettings(max_tokens=400)
    )
    partition_sizes = [
        row["count"]
        for row in windows.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_is_whole_is_set_only_for_single_window_conversations(turns, ranks_path):
    rows_with_gap = [
        *make_dialogue(3, conv_id=3),
        (3, 5_000, "assistant", "much later"),
    ]
    rows = [
        *make_dialogue(3, conv_id=1),
        *make_dialogue(40, conv_id=2),
        *rows_with_gap,
        (4, 5_000, "assistant", "late"),
    ]
    windows = format_windows(turns(rows), ranks_path, WindowSettings(max_tokens=200))
    assert_same_rows(windows.where("is_whole").select("conv_id"), [(1,), (3,), (4,)])
    assert_same_rows(
        digest_conversations(windows.repartition(5)).select(DIGEST_COLUMNS),
        reference_digests(rows),
    )


def test_empty_input_returns_no_rows(turns):
    assert queries.chat_digests(turns([])).isEmpty()


def test_sample_conversations_round_trip(spark, data_dir):
    rows = zip(*pq.read_table(f"{data_dir}/conversations.parquet").to_pydict().values())
    digests = queries.chat_digests(queries.read_table(spark, data_dir, "conversations"))
    assert_same_rows(digests.select(DIGEST_COLUMNS), reference_digests(rows))
