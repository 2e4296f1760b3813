"""Approximate maximum inner product search using query-aware LSH (QALSH) with collision counting.

Follows Huang, Feng, Zhang, Fang and Ng (VLDB 2015). Each hash function is a random projection stored as a sorted array.
A vector collides with a query if it falls in a window centred on the query's projection. Widening the windows replaces
rehashing with wider buckets (virtual rehashing), and only vectors that reach the collision threshold are scored.

Vectors are hash-partitioned into shards of bounded size. The hash includes the id, so duplicate embeddings cause no
skew. Each task indexes its shard once and runs all queries against it in batches, then Spark merges the top-k results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.batches import (
    Arrays,
    Batches,
    map_batches,
    run_start_mask,
    slices_by_size,
)
from cohortflow.llm.bitslices import LANES, LaneCounter, pack_lanes, unpack_lanes

# Window half-width as a multiple of the radius, chosen to best separate near vectors from slightly farther ones.
_HALF_WIDTH = 1.4
_PAGES = 128
_QUERIES_PER_BATCH = 64
_VALUES_PER_BATCH = 1 << 15
_MIN_RADIUS = 1e-3
_GROUP_KEY = ["shard", "dimensions", "is_query"]


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. More `projections` give fewer candidates to score; a lower `miss_rate` gives more.

    `miss_rate` is the accepted probability that a vector exactly at the final radius misses the collision threshold.
    `growth` is the factor by which the radius increases each round.
    """

    neighbours: int = 20
    projections: int = 192
    miss_rate: float = 0.15
    growth: float = 1.1
    shard_rows: int = 16_384
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.neighbours, self.projections, self.shard_rows) < 1
            or self.growth <= 1
        ):
            raise ValueError("sizes must be positive, and growth above 1")

    @property
    def min_collisions(self) -> int:
        prob = 2 * NormalDist().cdf(_HALF_WIDTH) - 1
        collision_dist = NormalDist(
            self.projections * prob, math.sqrt(self.projections * prob * (1 - prob))
        )
        return min(
            self.projections, max(1, math.floor(collision_dist.inv_cdf(self.miss_rate)))
        )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return each query's top-k matches: `query_id`, 1-based `rank`, `vec_id` and the exact inner product as `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches its own id or a vector
    of a different dimension, and ties go to the smaller id. Rows are dropped if the id is null, or the vector is null,
    empty, all zeros or has a null or non-finite component. Matches are deduplicated by id, keeping the highest score.
    The result is empty if either input is empty.
    """

    def build_scorer(shard_vectors: np.ndarray, ids: np.ndarray):
        return CollisionIndex(shard_vectors, ids, settings).verified_scores

    return _search_in_blocks(vectors, queries, settings, build_scorer)


def measure_recall(
    results: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> float | None:
    """Return the recall of `results` against a brute-force search, or None if the queries have no true neighbours."""

    def build_scorer(shard: np.ndarray, ids: np.ndarray):
        return lambda batch, qids: np.where(
            qids[:, None] == ids, np.nan, np.einsum("qd,nd->qn", batch, shard)
        )

    exact = _search_in_blocks(vectors, queries, settings, build_scorer)
    joined = exact.join(
        results.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.agg(F.try_divide(F.count("hit"), F.count("*"))).first()[0]


class CollisionIndex:
    """An index of sorted random projections for one shard.

    Vectors are scaled into the unit ball and mapped onto the unit sphere with an extra coordinate, which reduces
    maximum inner product search to nearest neighbour search. Each sorted array is split into pages, and each page
    stores a prefix bitset of the vectors before it. A window, expanded to page boundaries, is the XOR of two bitsets.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, settings: SearchSettings):
        self._vectors = vectors
        self._ids = ids
        self._settings = settings
        scaled = vectors / np.abs(vectors).max()
        self._scaled = scaled / np.linalg.norm(scaled, axis=1).max()
        extra_coord = np.sqrt(np.maximum(0, 1 - np.square(self._scaled).sum(axis=1)))
        self._directions = _directions(vectors.shape[1] + 1, settings)

        projected = self._directions @ np.column_stack([self._scaled, extra_coord]).T
        order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1)
        self._page_rows = math.ceil(len(vectors) / _PAGES)
        page_ids = np.empty(order.shape, np.uint8)
        np.put_along_axis(
            page_ids, order, np.arange(len(vectors)) // self._page_rows, axis=1
        )
        self._before = [
            pack_lanes(pages < np.arange(_PAGES + 1, dtype=np.uint8)[:, None])
            for pages in page_ids
        ]
        self._first_radius = self._typical_radius()

    def verified_scores(self, queries: np.ndarray, query_ids: np.ndarray) -> np.ndarray:
        """Return a (queries, vectors) matrix with exact inner products for the candidates and NaN elsewhere.

        A query terminates once enough scored candidates are within its radius, since any closer vector would very
        likely have collided by then, or once every vector has collided.
        """
        unit_queries = _normalize_rows(queries)
        centres = self._directions[:, :-1] @ unit_queries.T
        scores = np.full((len(queries), len(self._ids)), np.nan)
        similarities = np.full(scores.shape, -np.inf)
        seen = pack_lanes(query_ids[:, None] == self._ids)
        radius = np.full(len(queries), self._first_radius)
        active = np.arange(len(queries))
        while len(active):
            candidates = self._frequent(centres[:, active], radius) & ~seen[active]
            seen[active] |= candidates
            rows, columns = np.divmod(
                np.flatnonzero(unpack_lanes(candidates)), candidates.shape[1] * LANES
            )
            for chunk in slices_by_size(
                np.full(len(rows), queries.shape[1]), _VALUES_PER_BATCH
            ):
                query_idx = active[rows[chunk]]
                vec_idx = columns[chunk]
                scores[query_idx, vec_idx] = np.einsum(
                    "pd,pd->p", queries[query_idx], self._vectors[vec_idx]
                )
                similarities[query_idx, vec_idx] = np.einsum(
                    "pd,pd->p", unit_queries[query_idx], self._scaled[vec_idx]
                )

            kth_distance = self._enclosing_radius(similarities[active])
            is_active = (kth_distance > radius) & (
                np.bitwise_count(seen[active]).sum(axis=1) < len(self._ids)
            )
            radius = np.minimum(radius * self._settings.growth, kth_distance)[is_active]
            active = active[is_active]
        return scores

    def _frequent(self, centres: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Return a bitset per query of the vectors that reach the collision threshold."""
        collisions = LaneCounter()
        half_width = _HALF_WIDTH * radius
        for projections, prefix_bitsets, centre in zip(
            self._sorted, self._before, centres
        ):
            start_page = (
                projections.searchsorted(centre - half_width) // self._page_rows
            )
            end_page = -(
                -projections.searchsorted(centre + half_width, "right")
                // self._page_rows
            )
            collisions.add(prefix_bitsets[end_page] ^ prefix_bitsets[start_page])
        return collisions.exceeds(self._settings.min_collisions - 1)

    def _enclosing_radius(self, similarities: np.ndarray) -> np.ndarray:
        """Return the Euclidean distance to the k-th nearest neighbour for each row of cosine similarities."""
        k = min(self._settings.neighbours, similarities.shape[1])
        return np.sqrt(
            np.maximum(0, 2 + 2 * np.partition(-similarities, k - 1, axis=1)[:, k - 1])
        )

    def _typical_radius(self) -> float:
        """Estimate the final search radius from a sample of the shard's vectors. Starting there avoids empty rounds."""
        sample = _normalize_rows(self._vectors[:: math.ceil(len(self._vectors) / 16)])
        return max(
            _MIN_RADIUS,
            float(np.median(self._enclosing_radius(sample @ self._scaled.T))),
        )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _directions(dimensions: int, settings: SearchSettings) -> np.ndarray:
    """Generate random projection directions, orthogonalised in batches to reduce the variance of collision counts."""
    rng = np.random.default_rng(settings.seed)
    batch_size = min(dimensions, settings.projections)
    gaussians = rng.standard_normal(
        (math.ceil(settings.projections / batch_size), dimensions, batch_size)
    )
    return np.hstack(np.linalg.qr(gaussians).Q).T[: settings.projections] * math.sqrt(
        dimensions
    )


def _search_in_blocks(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings, build_scorer
) -> DataFrame:
    """Run every query batch against every shard. `build_scorer(shard, ids)` returns a function that scores queries."""
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    num_shards = max(1, math.ceil(vectors.count() / settings.shard_rows))

    def search_partition(batches: Batches) -> Iterator[Arrays]:
        indexed_key = None
        for (*shard_key, is_query), group in groupby(
            _split_batches_by_group(batches), itemgetter(0)
        ):
            if not is_query:
                shard_vectors, ids = _to_numpy(
                    pa.concat_batches([batch for _, batch in group])
                )
                indexed_key = shard_key
                scorer = build_scorer(shard_vectors, ids)
            elif shard_key == indexed_key:
                for _, batch in group:
                    for start in range(0, len(batch), _QUERIES_PER_BATCH):
                        query_vectors, query_ids = _to_numpy(
                            batch[start : start + _QUERIES_PER_BATCH]
                        )
                        yield _select_top_k(
                            query_ids,
                            ids,
                            scorer(query_vectors, query_ids),
                            settings.neighbours,
                        )

    shard_id = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_shards)).cast("int")
    all_shard_ids = F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    sharded = vectors.withColumns(
        {"shard": shard_id, "is_query": F.lit(0)}
    ).unionByName(queries.withColumns({"shard": all_shard_ids, "is_query": F.lit(1)}))
    partitioned = sharded.repartition(
        num_shards * 4, "shard", "dimensions"
    ).sortWithinPartitions(*_GROUP_KEY)
    matches = map_batches(
        partitioned, search_partition, "query_id long, vec_id long, score double"
    )

    # Spark also applies the rank limit before the shuffle, so each task only shuffles its local top-k.
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    top_k = matches.withColumn("rank", F.dense_rank().over(rank_window)).where(
        F.col("rank") <= settings.neighbours
    )
    deduplicated = top_k.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return deduplicated.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )


def _split_batches_by_group(
    batches: Batches,
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Split sorted batches wherever `_GROUP_KEY` changes, yielding (group key, slice) pairs."""
    for batch in batches:
        group_keys = np.column_stack([batch[name] for name in _GROUP_KEY])
        starts = np.flatnonzero(
            np.any([run_start_mask(column) for column in group_keys.T], axis=0)
        ).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield group_keys[start].tolist(), batch[start:stop]


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, score_matrix: np.ndarray, k: int
) -> Arrays:
    results = []
    for query_id, scores in zip(query_ids, score_matrix):
        candidates = np.flatnonzero(~np.isnan(scores))
        top_k = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
        results.append((np.full(len(top_k), query_id), ids[top_k], scores[top_k]))
    return map(np.concatenate, zip(*results))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    deduplicated = (
        df.where(is_valid)
        .select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
        .distinct()
    )
    return deduplicated.withColumn("dimensions", F.size("embedding"))


def _to_numpy(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    batch = batch.sort_by("vec_id")
    values = batch["embedding"].flatten().to_numpy()
    return (
        values.astype(np.float64).reshape(batch.num_rows, -1),
        batch["vec_id"].to_numpy(),
    )
