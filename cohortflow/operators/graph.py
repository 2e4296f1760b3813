"""Graph algorithms implemented as iterative joins.

Each iteration is materialized to the shared folder, so query plans stay small and a lost executor costs at most one
iteration. There are no depth limits: each algorithm runs until it converges.
"""

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.joins import broadcast_if_small, salted_join
from cohortflow.workspace import materialize, materialize_as_table

_LEVELS_PER_CHECKPOINT = 8


def connected_components(
    nodes: DataFrame, edges: DataFrame, **aggregates: Column
) -> DataFrame:
    """Label each node `id` with its `component` (the smallest id in it) and the component's `size`.

    Each edge's `src` and `dst` must exist in `nodes`. `aggregates` are additional named aggregations over the nodes
    of each component.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): every node merges into the neighbour with the
    lowest hash, using a new seed on each iteration. This takes a logarithmic number of iterations on any graph,
    including long chains, and the neighbours of a high-degree node are aggregated rather than collected.
    """
    mappings = []
    edges = materialize_as_table(_normalize_edges(edges))
    while not edges.isEmpty():
        mapping_df = materialize(_merge_targets(edges, seed=len(mappings)))
        mappings.append(mapping_df)
        edges = materialize_as_table(
            _normalize_edges(
                _relabel(_relabel(edges, "src", mapping_df), "dst", mapping_df)
            )
        )

    # Each mapping is a fraction of the size of the previous one, so composing them in reverse order is cheaper.
    roots_df = nodes.withColumn("target", F.col("id"))
    if mappings:
        composed_df = reduce(
            lambda acc, earlier_df: _relabel(earlier_df, "target", acc),
            reversed(mappings),
        )
        roots_df = materialize_as_table(_relabel(roots_df, "target", composed_df))
    aggregates = {"component": F.min("id"), "size": F.count("*"), **aggregates}
    components_df = roots_df.groupBy("target").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return salted_join(
        roots_df.select("id", "target"), components_df, ["target"], spread_by=["id"]
    ).drop("target")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    no_self_loops_df = edges.where(F.col("src") != F.col("dst"))
    return no_self_loops_df.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_hash_endpoint = F.when(
        hash_node("src") < hash_node("dst"), F.col("src")
    ).otherwise(F.col("dst"))
    candidates_df = edges.select(
        F.explode(F.array("src", "dst")).alias("id"), min_hash_endpoint.alias("offer")
    )
    return candidates_df.groupBy("id").agg(
        F.min_by("offer", hash_node("offer")).alias("target")
    )


def _relabel(df: DataFrame, node_col: str, mapping_df: DataFrame) -> DataFrame:
    renamed_df = mapping_df.select(
        F.col("id").alias(node_col), F.col("target").alias("_merged")
    )
    return (
        df.join(renamed_df, node_col, "left")
        .withColumn(node_col, F.coalesce("_merged", node_col))
        .drop("_merged")
    )


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow the `next` pointers from each `id` to a terminal id, which has no outgoing link.

    Returns `id`, the terminal id as `end` and the number of `hops`; both are null if the chain enters a cycle. Pointer
    jumping doubles the distance on each iteration. A terminating chain has suffixes of every shorter length, so once
    an iteration resolves no chains, all remaining ones lead into cycles.
    """
    linked_ids_df = links.select(F.col("id").alias("end"), F.lit(True).alias("linked"))
    iteration_df = materialize_as_table(
        links.select("id", F.col("next").alias("end"))
        .join(linked_ids_df, "end", "left")
        .select(
            "id",
            "end",
            F.lit(1).cast("bigint").alias("hops"),
            F.col("linked").isNull().alias("done"),
        )
    )
    newly_resolved_df = iteration_df.where("done")
    unresolved_df = iteration_df.where(~F.col("done"))
    resolved_df = newly_resolved_df
    while not (newly_resolved_df.isEmpty() or unresolved_df.isEmpty()):
        jumps_df = resolved_df.unionByName(unresolved_df).select(
            F.col("id").alias("end"), F.struct("end", "hops", "done").alias("onward")
        )
        iteration_df = materialize_as_table(
            unresolved_df.join(jumps_df, "end").select(
                "id",
                "onward.end",
                (F.col("hops") + F.col("onward.hops")).alias("hops"),
                "onward.done",
            )
        )
        newly_resolved_df = iteration_df.where("done")
        unresolved_df = iteration_df.where(~F.col("done"))
        resolved_df = resolved_df.unionByName(newly_resolved_df)
    return resolved_df.drop("done").unionByName(
        unresolved_df.select("id"), allowMissingColumns=True
    )


def find_nearest_sources(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search from the source `id`s along edges `src` -> `dst`.

    Returns every reachable `id` with its `distance` and the smallest `source` at that distance. Runs one iteration
    per level. A small frontier is broadcast and the edges are scanned in place, so materialize the edges first. Every
    few levels, edges into visited nodes are pruned so that those nodes can be left out of later anti joins.
    """
    frontier_df = broadcast_if_small(
        sources.select("id", F.lit(0).alias("distance"), F.col("id").alias("source"))
    )
    checkpoints, recently_visited_df = [], frontier_df
    for level in itertools.count(1):
        neighbours_df = (
            edges.join(frontier_df.withColumnRenamed("id", "src"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(
                (F.min("distance") + 1).alias("distance"),
                F.min("source").alias("source"),
            )
        )
        frontier_df = broadcast_if_small(
            neighbours_df.join(recently_visited_df, "id", "left_anti")
        )
        if frontier_df.isEmpty():
            break
        if level % _LEVELS_PER_CHECKPOINT:
            recently_visited_df = recently_visited_df.unionByName(frontier_df)
        else:
            checkpoints.append(materialize_as_table(recently_visited_df))
            edges = materialize_as_table(
                edges.join(
                    checkpoints[-1].select(F.col("id").alias("dst")), "dst", "left_anti"
                )
            )
            recently_visited_df = frontier_df
    return reduce(DataFrame.unionByName, checkpoints, recently_visited_df)
