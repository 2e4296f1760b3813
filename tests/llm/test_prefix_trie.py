"""All conversations in this module are synthetic test data."""

import random
from collections import defaultdict

import pytest

from cohortflow.llm import prefix_trie as trie
from tests.comparison import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, sha256, split_words

TURN_SCHEMA = "conv_id long, turn int, role string, text string"
COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def reference_trie(rows, silent=()):
    conversations = {conv_id: () for conv_id in silent}
    normalized = [
        (turn is not None, turn, role or "", text or "", c)
        for c, turn, role, text in rows
        if c is not None
    ]
    for _, _, role, text, conv_id in sorted(normalized):
        conversations[conv_id] = (*conversations.get(conv_id, ()), (role, text))
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    parents = [path[:-1] for path in ids_by_prefix if path]
    internal_nodes = set(parents)
    for path, ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(path)] == path]
        yield (
            ids[0],
            len(path),
            ids_by_prefix[path[:-1]][0] if path else None,
            len(ids),
            parents.count(path),
            sum(node not in internal_nodes for node in subtree),
            sum(
                (len(ids_by_prefix[node]) - 1) * len(split_words(node[-1][1]))
                for node in subtree
                if node
            ),
            sha256(
                ",".join(
                    str(conv_id) for conv_id in ids if conversations[conv_id] == path
                )
            ),
        )


def branching_conversations(count):
    rng = random.Random(1)
    return [
        (
            conv_id * 1_500,
            turn,
            "user",
            rng.choice(["hello there", "hello there", "go on", "bye"]),
        )
        for conv_id in range(-20, count - 20)
        for turn in range(rng.randint(1, 5))
    ]


@pytest.mark.parametrize("cut", [{"max_group": 12}, {"band_turns": 2}])
def test_matches_reference_trie_regardless_of_partitioning(
    frame, tiny_batches, settings, cut
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    rows = branching_conversations(200)
    rows += [
        (c, turn, "user", "go on")
        for c in (-2, -1)
        for turn in range(450 + c * 9)
        if "band_turns" in cut
    ]
    assert_same_rows(
        trie.build_prefix_trie(frame(TURN_SCHEMA, rows), **cut).select(COLUMNS),
        reference_trie(rows),
    )


def test_handles_edge_case_rows_long_conversations_and_column_name_collisions(frame):
    rows = [
        (i % 4, i // 5, [None, "", "user"][i % 3], text)
        for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    rows += [
        (5, None, "b", "first"),
        (5, 0, "a", "z"),
        (5, 0, "a", "y"),
        (5, 0, "a", "y"),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (6, 7, "b", "first"),
        (6, 70, "a", "y"),
        (7, 0, "1:a", "b"),
        (8, 0, "1", "a:b"),
    ]
    rows += [
        (c, turn, "user", "on and on")
        for c, length in ((9, 300), (10, 280))
        for turn in range(length)
    ]
    rows += [(c, 0, "user", "word " * 200_000) for c in (11, 12)]
    turns_df = frame(TURN_SCHEMA, rows).selectExpr(
        "*", "1 AS count", "2 AS path", "3 AS place", "4 AS depth"
    )
    nodes_df = trie.build_prefix_trie(
        turns_df, frame("conv_id long", [(5,), (99,), (99,), (-3,), (None,)])
    )
    assert_same_rows(nodes_df.select(COLUMNS), reference_trie(rows, silent=[99, -3]))


def test_common_prefix_does_not_cause_task_skew(spark, monkeypatch):
    turns_df = spark.range(9_000).selectExpr(
        "id div 3 AS conv_id",
        "id % 3 AS turn",
        "'user' AS role",
        "if(id % 3 < 2, 'same words', string(id)) AS text",
    )
    max_subtree_sizes = []
    original_map_batches = trie.map_batches

    def spy_map_batches(df, *args):
        if "subtree" in df.columns:
            max_subtree_sizes.append(
                df.groupBy("subtree").count().agg({"count": "max"}).first()[0]
            )
        return original_map_batches(df, *args)

    monkeypatch.setattr(trie, "map_batches", spy_map_batches)
    shared_df = (
        trie.build_prefix_trie(turns_df)
        .where("depth < 3")
        .select("depth", "n_children", "n_leaves", "saved_tokens")
    )
    assert_same_rows(
        shared_df,
        [(0, 1, 3_000, 11_996), (1, 1, 3_000, 11_996), (2, 3_000, 3_000, 5_998)],
    )
    assert max_subtree_sizes == [1, 1]


def test_empty_input_returns_no_nodes(frame):
    assert trie.build_prefix_trie(frame(TURN_SCHEMA, [])).isEmpty()
