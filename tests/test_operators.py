import itertools
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from cohortflow.operators import changes, graph, joins, sequences
from tests.comparison import assert_same_rows, largest_partition_share, collect_sorted


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(how, frame, no_automatic_broadcasts):
    keys = ["hot"] * 300 + ["hot but unknown"] * 100 + [None] * 50 + ["cold", "unknown"]
    facts = frame("id int, key string", enumerate(keys))
    lookup = frame(
        "key string, value int",
        [("hot", 1), ("hot", 2), ("cold", 3), ("unused", 4), (None, 5)],
    )
    salted = joins.salted_join(facts, lookup, ["key"], ["id"], how, rows_per_slice=20)
    assert_same_rows(salted, facts.join(lookup, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(
    spark, frame, no_automatic_broadcasts
):
    facts = spark.range(9000).withColumn("key", F.least(F.lit(100), "id"))
    lookup = frame("key bigint, value int", [(key, 0) for key in range(101)])
    assert largest_partition_share(facts.join(lookup, "key")) > 0.9
    assert (
        largest_partition_share(
            joins.salted_join(facts, lookup, ["key"], ["id"], rows_per_slice=50)
        )
        < 0.25
    )


def test_salted_right_join_distributes_skewed_child_rows(
    spark, no_automatic_broadcasts
):
    children = spark.range(40_000).select(
        F.least("id", F.lit(50)).alias("key"), (F.col("id") % 150).alias("kind")
    )
    parents = spark.range(60).toDF("key")
    # There are fewer distinct kinds than salt buckets, so some replicas of the hot parent row match no child row.
    joined = joins.salted_join(
        children, parents, ["key"], ["kind"], "right", rows_per_slice=200
    )
    assert_same_rows(joined, parents.join(children, "key", "left"))
    assert largest_partition_share(joined) < 0.25


def test_null_join_keys_are_distributed_and_never_match(
    spark, frame, no_automatic_broadcasts
):
    df = spark.range(4000).select(
        F.col("id").alias("row"), F.when(F.col("id") < 2, F.col("id")).alias("pointer")
    )
    colliding_key = df.where("row = 7").select(F.xxhash64("row")).first()[0]
    lookup = frame(
        "id bigint, name string",
        [(1, "one"), (colliding_key, "not pointed at"), (None, "nobody")],
    )
    joined = joins.join_on_nullable_key(df, "pointer", lookup, spread_by=["row"])
    assert collect_sorted(joined.dropna(subset=["name"])) == [(1, 1, "one")]
    assert largest_partition_share(joined) < 0.25


@pytest.mark.parametrize(("max_rows", "broadcast"), [(10, True), (9, False)])
def test_broadcast_if_small_respects_row_threshold(
    max_rows, broadcast, spark, no_automatic_broadcasts
):
    joined = spark.range(100).join(
        joins.broadcast_if_small(spark.range(10), max_rows), "id"
    )
    assert (
        "BroadcastHashJoin" in joined._jdf.queryExecution().sparkPlan().toString()
    ) == broadcast


def test_find_conflicting_pairs_returns_each_pair_once_for_large_groups(frame):
    bookings = [("hall", member) for member in range(25)] * 2 + [
        ("booth", 1),
        ("booth", 1),
        (None, 1),
        (None, 2),
    ]
    pairs = joins.find_conflicting_pairs(
        frame("room string, member int", bookings),
        ["room"],
        "member",
        members_per_block=4,
    )
    assert_same_rows(
        pairs, [("hall", *pair) for pair in itertools.combinations(range(25), 2)]
    )


def collect_run_spans(runs_df, *end_cols):
    return collect_sorted(
        runs_df.groupBy("key", "run")
        .agg(F.min("at"), F.max(*end_cols or ["at"]))
        .drop("run")
    )


def test_runs_cover_input_positions_exactly_and_are_not_adjacent(frame):
    rng = random.Random(5)
    positions = sorted(
        (key, pos)
        for key in range(60)
        for pos in rng.sample(range(-3, 9), rng.randint(1, 9))
    )
    spans = collect_run_spans(
        sequences.assign_run_ids(frame("key int, at int", positions), ["key"], "at")
    )
    assert [
        (key, pos) for key, first, last in spans for pos in range(first, last + 1)
    ] == positions
    assert all(a[0] != b[0] or a[2] + 1 < b[1] for a, b in itertools.pairwise(spans))


def test_assign_run_ids_merges_adjacent_and_nested_ranges(frame):
    ranges = frame(
        "key int, at int, end int",
        [(1, 1, 6), (1, 2, 2), (1, 7, 7), (1, 9, 9), (1, 2**31 - 1, 2**31 - 1)],
    )
    merged = collect_run_spans(
        sequences.assign_run_ids(ranges, ["key"], "at", "end"), "end"
    )
    assert merged == [(1, 1, 7), (1, 9, 9), (1, 2**31 - 1, 2**31 - 1)]


def test_bridged_runs_extend_to_last_consecutive_pair(frame):
    positions = frame(
        "key int, at int",
        [(1, 1), (1, 2), (1, 5), (2, 1), (2, 5), (2, 6), (3, 1), (3, 3)],
    )
    spans = collect_run_spans(
        sequences.assign_bridged_run_ids(positions, ["key"], "at")
    )
    assert spans == [(1, 1, 2), (1, 5, 5), (2, 1, 6), (3, 1, 1), (3, 3, 3)]


@pytest.mark.parametrize("block_size", [30, 1000])
def test_forward_fill_state_matches_sequential_scan(block_size, frame):
    rng = random.Random(6)
    state_updates = [True, False, None, None, None]
    events = [
        (rng.randrange(3), rng.randrange(40), seq, rng.choice(state_updates))
        for seq in range(200)
    ]
    expected, states = [], {}
    for key, day, seq, update in sorted(events):
        states[key] = states.get(key) if update is None else update
        expected.append((seq, states[key]))
    df = frame("key int, day int, seq int, switch boolean", events)
    filled_df = sequences.forward_fill_state(
        df, ["key"], "day", "seq", "switch", block_size
    )
    assert_same_rows(filled_df.select("seq", "state"), expected)


def test_reversed_date_ranges_produce_no_dates(spark):
    start, end = date(2020, 2, 28), date(2020, 3, 1)
    assert sequences.date_spine(spark, start, end, "day").count() == 3
    assert sequences.date_spine(spark, end, start, "day").count() == 0
    assert (
        spark.range(1)
        .select(sequences.dates_between(F.lit(end), F.lit(start)))
        .first()[0]
        is None
    )


def test_upsert_overwrites_with_null_and_matches_null_keys(frame):
    schema = "key int, value string, origin string"
    state = frame(schema, [(1, "a", "old"), (3, "c", "old"), (None, "n", "old")])
    batch = frame(schema, [(1, None, "new"), (2, "b", "new"), (None, "m", "new")])
    assert_same_rows(
        changes.upsert(state, batch, ["key"], update=["value"]),
        [
            (1, None, "old", "updated"),
            (2, "b", "new", "inserted"),
            (3, "c", "old", "kept"),
            (None, "m", "old", "updated"),
        ],
    )


def test_connected_components_on_chain_star_and_random_graphs(frame):
    rng = random.Random(7)
    chain_edges = list(itertools.pairwise(rng.sample(range(400), 400)))
    star_edges = [(1000, leaf) for leaf in range(500, 1000)]
    random_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    edges = chain_edges + star_edges + random_edges + [(-5, -5), (500, 1000)]
    components = {node: {node} for node in [*itertools.chain(*edges), 9999]}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    nodes = frame("id bigint", [(node,) for node in components])
    actual = graph.connected_components(nodes, frame("src bigint, dst bigint", edges))
    assert_same_rows(
        actual,
        [
            (node, min(component), len(component))
            for node, component in components.items()
        ],
    )


def test_connected_components_without_edges(frame):
    actual = graph.connected_components(
        frame("id bigint", [(4,)]), frame("src bigint, dst bigint", [])
    )
    assert collect_sorted(actual) == [(4, 4, 1)]


def test_resolve_chains_handles_long_chains_and_cycles(frame):
    long_chain = [(node, node + 1) for node in range(130)]
    cycles = [(200, 200), (201, 202), (202, 203), (203, 201), (204, 201)]
    links = frame("id bigint, next bigint", [*long_chain, *cycles, (300, 5)])
    expected = [(node, 130, 130 - node) for node in range(130)] + [
        (node, None, None) for node, _ in cycles
    ]
    assert_same_rows(graph.resolve_chains(links), [*expected, (300, 130, 126)])


def test_find_nearest_sources_breaks_distance_ties_by_smallest_id(frame):
    chain_edges = list(itertools.pairwise(range(10, 22)))
    edges = frame(
        "src bigint, dst bigint",
        [(1, 3), (2, 3), (3, 4), (2, 4), (4, 3), (4, 10), (50, 51), *chain_edges],
    )
    actual = graph.find_nearest_sources(frame("id bigint", [(1,), (2,)]), edges)
    expected = [(1, 0, 1), (2, 0, 2), (3, 1, 1), (4, 1, 2)] + [
        (node, node - 8, 2) for node in range(10, 22)
    ]
    assert_same_rows(actual, expected)


def test_find_nearest_sources_ignores_back_edges_across_checkpoints(frame):
    edges = frame(
        "src bigint, dst bigint",
        [(src, dst) for src in range(19) for dst in (src + 1, src // 2, 0)],
    )
    actual = graph.find_nearest_sources(frame("id bigint", [(0,)]), edges)
    assert collect_sorted(actual) == [(node, node, 0) for node in range(20)]
