"""Build a prefix trie of conversation turns to find shared prefixes and the savings from computing each only once.

The trie is aggregated bottom-up. At each depth, the conversations that end there are merged with the nodes propagated
from the level below, which finalizes the totals for that depth. Each node then drops its last turn and is regrouped
under its parent.

One shuffle per depth would be slow, so each task finalizes a whole subtree, up to the first hot prefix. Hot prefixes
are combined with a regular aggregation, and the much smaller remaining trie is processed the same way. This avoids
skew: a greeting that opens most conversations never sends them all to one task.

Very long conversations do not cause skew either. The trie is split into depth bands that are processed in parallel. A
preliminary pass over the deeper bands computes the totals that each contributes to the band above.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, groupby
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.batches import (
    Arrays,
    Batches,
    rows_to_columns,
    batches_to_rows,
    get_list_lengths,
    list_array,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_key,
)
from cohortflow.llm.turn_digests import DIGEST_BYTES, digest_conversations
from cohortflow.workspace import materialize_and_release

MAX_GROUP = 256
BAND_TURNS = 1024

_SAMPLED_PER_GROUP = 16
_ID_BLOCK_BITS = 12
_EMPTY_SHA256 = hashlib.sha256().hexdigest()

_SUM_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
# A partially aggregated node. `before` is the number of turns preceding its band, `path` holds the keys of its prefixes
# within the band, and `words` holds the word count of each prefix's last turn.
_UNFINISHED_SCHEMA = """
    before long, path array<binary>, words array<int>, conv_id long, ends_sha256 string,
    n_convs long, n_children long, n_leaves long, saved_tokens long
"""
_FINALIZED_SCHEMA = f"node binary, parent binary, depth long, n_words long, parent_conv_id long, {_UNFINISHED_SCHEMA}"


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    max_group: int = MAX_GROUP,
    band_turns: int = BAND_TURNS,
) -> DataFrame:
    """Return one row per distinct conversation prefix, given rows of `conv_id`, `turn`, `role` and `text`.

    A node is keyed by `depth` and `conv_id`, the minimum id of the `n_convs` conversations that share the prefix. Its
    parent is `parent_conv_id` at `depth - 1`. `n_children` counts its children and `n_words` the words in its last
    turn. Within its subtree, `n_leaves` counts the leaves and `saved_tokens` the words saved by prefix sharing.
    `ends_sha256` is the hash of the ascending, comma-separated ids of the conversations that end at the node.

    Turns are ordered by number (nulls first), then role and text. A null role or text is treated as empty, duplicate
    rows count as repeated turns, rows with a null `conv_id` are dropped, and other columns are ignored. Ids in
    `conversations` with no turns end at the root. The result is empty if there are no conversations. Texts of any
    length are compared by 128-bit digests. A task processes at most about `max_group` conversations and `band_turns`
    levels at a time. Both settings only control how the work is partitioned and never affect the result.
    """
    if max_group < 2 or band_turns < 1:
        raise ValueError(
            "a group must have room for two conversations, and a band for one turn"
        )
    unsplit, sections = digest_conversations(turns, conversations, band_turns)
    all_sections = unsplit.withColumns(dict.fromkeys(_SUM_COLUMNS[1:], F.lit(0)))
    if sections is not None:
        all_sections = all_sections.unionByName(
            _add_descendant_totals(sections, max_group)
        )
    ends_sha256 = F.coalesce("ends_sha256", F.lit(_EMPTY_SHA256)).alias("ends_sha256")
    nodes = _finalize_bands(all_sections, max_group).where(
        ~_is_band_root() | (F.col("depth") == 0)
    )
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS, ends_sha256, "n_words"
    )


def _finalize_bands(sections: DataFrame, max_group: int) -> DataFrame:
    unfinished = materialize_and_release(_deduplicate_sections(sections))
    passes = []
    while True:
        hot_prefixes = materialize_and_release(
            _find_hot_prefixes(unfinished, max_group, seed=len(passes))
        )
        passes.append(
            materialize_and_release(_finalize_cold_nodes(unfinished, hot_prefixes))
        )
        if hot_prefixes.isEmpty():
            return _link_parents(passes)
        hot_nodes = unfinished.join(
            hot_prefixes, _node_key() == F.col("prefix"), "left_semi"
        )
        unfinished = materialize_and_release(
            _aggregate_hot_nodes(passes[-1], hot_nodes)
        )


def _is_band_root() -> Column:
    """Match band roots. Below the first band, these are only placeholders for the last node of the band above."""
    return F.col("depth") == F.col("before")


def _add_descendant_totals(sections: DataFrame, max_group: int) -> DataFrame:
    """Add totals from deeper bands to each section's last node. Each subtree is attributed to its minimum `conv_id`."""
    continues = ~F.col("ends") & (F.size("steps") > 0)
    initial_totals = {
        "n_children": continues.cast("int"),
        "n_leaves": F.lit(0),
        "saved_tokens": F.lit(0),
    }
    deep_nodes = _finalize_bands(
        sections.where(F.col("before") > 0).withColumns(initial_totals), max_group
    )
    join_keys = ["conv_id", "before"]
    subtrees = deep_nodes.where(_is_band_root() & (F.col("n_children") > 0)).select(
        *join_keys, *initial_totals
    )

    bottom_up = Window.partitionBy("conv_id").orderBy(F.desc("before"))
    descendant_totals = (
        sections.select(*join_keys)
        .join(subtrees, join_keys, "left")
        .fillna(0)
        .select(
            *join_keys,
            F.lag("n_children", 1, 0).over(bottom_up).alias("n_children"),
            *(
                (F.sum(name).over(bottom_up) - F.col(name)).alias(name)
                for name in ("n_leaves", "saved_tokens")
            ),
        )
    )
    return sections.join(descendant_totals, join_keys)


def _deduplicate_sections(sections: DataFrame) -> DataFrame:
    """Return one unfinished node for the end of each distinct section.

    Hashing is inherently sequential, so the ids of duplicates are sorted and serialized in blocks across the cluster.
    A single task then only has to stream the blocks through the hash.
    """

    def iter_nodes(batches: Batches) -> Iterator[tuple]:
        for (band_offset, origin, steps), blocks in groupby(
            batches_to_rows(batches), itemgetter(0, 1, 2)
        ):
            hasher = hashlib.sha256()
            separator = ""
            min_id = math.inf
            totals = [0] * len(_SUM_COLUMNS)
            for _, _, _, block_min_id, ids, *sums in blocks:
                min_id = min(min_id, block_min_id)
                totals = list(map(add, totals, sums))
                if ids:
                    hasher.update(f"{separator}{ids}".encode())
                    separator = ","
            path = accumulate(
                (step["digest"] for step in steps), _extend_prefix_hash, initial=origin
            )
            yield band_offset, list(path), [
                0,
                *(step["words"] for step in steps),
            ], min_id, hasher.hexdigest(), *totals

    keys = ["before", "origin", "steps"]
    ending_ids = F.collect_list(F.when(F.col("ends"), F.col("conv_id")))
    blocks = sections.groupBy(
        *keys, F.shiftright("conv_id", _ID_BLOCK_BITS).alias("block")
    ).agg(
        F.min("conv_id").alias("first"),
        F.array_join(F.sort_array(ending_ids).cast("array<string>"), ",").alias("ids"),
        F.count("*").alias("n_convs"),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS[1:]),
    )
    sorted_df = (
        blocks.drop("block")
        .repartition(*keys)
        .sortWithinPartitions(F.xxhash64(*keys), *keys, "first")
    )
    return map_batches(
        sorted_df,
        lambda batches: rows_to_columns(iter_nodes(batches)),
        _UNFINISHED_SCHEMA,
    )


def _extend_prefix_hash(prefix: bytes, turn: bytes) -> bytes:
    return hashlib.blake2b(prefix + turn, digest_size=DIGEST_BYTES).digest()


def _node_key() -> Column:
    return F.element_at("path", -1)


def _find_hot_prefixes(unfinished: DataFrame, max_group: int, seed: int) -> DataFrame:
    """Return the prefixes with at least `max_group` unfinished nodes under them, as estimated from a sample."""
    sample_interval = max(1, max_group // _SAMPLED_PER_GROUP)
    sample = unfinished.where(
        F.pmod(F.xxhash64(_node_key(), F.lit(seed)), F.lit(sample_interval)) == 0
    )
    prefix_counts = (
        sample.select(F.explode("path").alias("prefix")).groupBy("prefix").count()
    )
    return prefix_counts.where(F.col("count") * sample_interval >= max_group).select(
        "prefix"
    )


def _finalize_cold_nodes(unfinished: DataFrame, hot_prefixes: DataFrame) -> DataFrame:
    """Finalize every node that is not a hot prefix. Each subtree root, at depth `floor`, keeps its parent's `path`."""
    keyed = unfinished.withColumn("node", _node_key())
    prefixes = keyed.select("node", F.explode("path").alias("prefix"))
    root_depths = (
        prefixes.join(hot_prefixes, "prefix", "left_semi")
        .groupBy("node")
        .agg(F.count("*").cast("int").alias("floor"))
    )
    subtrees = (
        keyed.join(root_depths, "node", "left")
        .fillna({"floor": 0})
        .where(F.col("floor") < F.size("path"))
        .select(
            *unfinished.columns,
            "floor",
            F.xxhash64(F.get("path", "floor")).alias("subtree"),
        )
    )
    sorted_df = subtrees.repartition("subtree").sortWithinPartitions("subtree")
    return map_batches(
        sorted_df,
        lambda batches: map(_finalize_subtrees, rebatch_by_key(batches, "subtree")),
        _FINALIZED_SCHEMA,
    )


def _finalize_subtrees(batch: pa.RecordBatch) -> Arrays:
    """Aggregate a batch of complete subtrees bottom-up, level by level. Nodes are indices into the flattened paths."""
    keys = batch["path"].flatten()
    word_counts = batch["words"].flatten().to_numpy()
    lengths = get_list_lengths(batch["path"])
    root_depths = batch["floor"].to_numpy()
    codes = keys.dictionary_encode().indices.to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    input_ids = batch["conv_id"].to_numpy()
    input_sums = np.column_stack([batch[name] for name in _SUM_COLUMNS])
    rows_by_depth = np.split(
        np.argsort(lengths), np.cumsum(np.bincount(lengths - 1))[:-1]
    )

    levels, parents = [], []
    rows = np.empty(0, np.int64)
    conv_ids = input_ids[:0]
    sums = input_sums[:0]
    for depth, ending_rows in reversed(list(enumerate(rows_by_depth))):
        # Put the rows that end at this depth first, so that they are chosen to represent their nodes.
        rows = np.concatenate([ending_rows, rows])
        _, first_indices, groups = np.unique(
            codes[starts[rows] + depth], return_index=True, return_inverse=True
        )
        rows = rows[first_indices]
        min_ids = np.full(len(first_indices), np.iinfo(np.int64).max)
        np.minimum.at(
            min_ids, groups, np.concatenate([input_ids[ending_rows], conv_ids])
        )
        totals = np.zeros((len(first_indices), len(_SUM_COLUMNS)), np.int64)
        np.add.at(totals, groups, np.concatenate([input_sums[ending_rows], sums]))
        n_convs, n_children, n_leaves, saved_tokens = totals.T
        n_leaves += n_children == 0
        saved_tokens += (n_convs - 1) * word_counts[starts[rows] + depth]
        levels.append(
            (
                rows,
                np.full(len(rows), depth),
                first_indices < len(ending_rows),
                min_ids,
                totals,
            )
        )
        parents.append(min_ids[groups[len(ending_rows) :]])

        below_root = root_depths[rows] < depth
        rows = rows[below_root]
        conv_ids = min_ids[below_root]
        sums = totals[below_root]
        sums[:, _SUM_COLUMNS.index("n_children")] = 1

    rows, depths, has_ends, conv_ids, totals = map(np.concatenate, zip(*levels))
    node_indices = starts[rows] + depths
    is_root = root_depths[rows] == depths
    band_offsets = batch["before"].to_numpy()[rows]
    parent_ids = np.zeros(len(rows), np.int64)
    parent_ids[~is_root] = np.concatenate(parents)
    parent_path_indices = concat_ranges(starts[rows], depths * is_root)
    offsets = lengths_to_offsets(depths * is_root)
    return (
        keys.take(node_indices),
        keys.take(pa.array(node_indices - 1, mask=depths == 0)),
        band_offsets + depths,
        word_counts[node_indices],
        pa.array(parent_ids, mask=is_root),
        band_offsets,
        list_array(keys.take(parent_path_indices), offsets),
        list_array(word_counts[parent_path_indices], offsets),
        conv_ids,
        batch["ends_sha256"].take(pa.array(rows, mask=~has_ends)),
        *totals.T,
    )


def _aggregate_hot_nodes(finalized: DataFrame, hot_nodes: DataFrame) -> DataFrame:
    """Merge each hot node's existing totals with those of its finalized children. Nodes with neither are omitted."""
    subtree_roots = finalized.where(F.size("path") > 0).withColumns(
        {"n_children": F.lit(1), "ends_sha256": F.lit(None)}
    )
    return (
        subtree_roots.select(*hot_nodes.columns)
        .unionByName(hot_nodes)
        .groupBy("before", "path", "words")
        .agg(
            *(F.min(name).alias(name) for name in ("conv_id", "ends_sha256")),
            *(F.sum(n).alias(n) for n in _SUM_COLUMNS),
        )
    )


def _link_parents(passes: list[DataFrame]) -> DataFrame:
    """Union the nodes from all passes and join each subtree root to its parent, which a later pass finalized."""
    nodes = reduce(DataFrame.union, passes)
    later_nodes = reduce(DataFrame.union, passes[1:], passes[0].limit(0))
    parents = later_nodes.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    is_root = F.isnull("parent_conv_id")
    subtree_roots = (
        nodes.where(is_root).drop("parent_conv_id").join(parents, "parent", "left")
    )
    return nodes.where(~is_root).unionByName(subtree_roots)
