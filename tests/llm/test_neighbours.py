import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortflow.llm import queries
from cohortflow.llm.neighbours import (
    CollisionIndex,
    SearchSettings,
    measure_recall,
    nearest_neighbours,
)
from tests.comparison import collect_sorted


@pytest.fixture
def vectors(spark):
    return lambda rows: spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(2)


def exact_neighbours(ids, matrix, query_ids, k=20):
    neighbours = {}
    for query_id in query_ids:
        scores = (matrix * matrix[ids.index(query_id)]).sum(axis=1)
        top_k = sorted(
            (-score, vec_id) for vec_id, score in zip(ids, scores) if vec_id != query_id
        )[:k]
        neighbours |= {(query_id, vec_id): -neg_score for neg_score, vec_id in top_k}
    return neighbours


def test_recall_scores_and_ranking_on_sample_data(spark, data_root):
    table = pq.read_table(f"{data_root}/sf0.1/embeddings.parquet")
    ids = table["vec_id"].to_pylist()
    matrix = np.array(table["embedding"].to_pylist())
    expected = exact_neighbours(
        ids, matrix, [vec_id for vec_id in ids if vec_id % 20 == 0]
    )
    actual = collect_sorted(queries.embedding_neighbours(spark, f"{data_root}/sf0.1"))
    hits = [
        (score, expected[query_id, vec_id])
        for query_id, _, vec_id, score in actual
        if (query_id, vec_id) in expected
    ]
    assert len(actual) == len(expected) and len(hits) >= 0.97 * len(expected)
    assert all(math.isclose(*pair, abs_tol=1e-14) for pair in hits)
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))


def test_recall_across_shards_and_blocks_with_varying_norms(vectors, tiny_batches):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((1_500, 24)) * rng.lognormal(size=(1_500, 1))
    vectors_df = vectors(enumerate(matrix.tolist()))
    queries_df = vectors_df.where("vec_id % 30 = 0")
    settings = SearchSettings(shard_rows=600)
    result_df = nearest_neighbours(vectors_df, queries_df, settings)
    expected = exact_neighbours(list(range(1_500)), matrix, range(0, 1_500, 30))
    recall = len(
        expected.keys() & collect_sorted(result_df, "query_id", "vec_id")
    ) / len(expected)
    assert recall >= 0.97
    assert measure_recall(
        result_df.where("rank <= 10"), vectors_df, queries_df, settings
    ) == pytest.approx(0.5, abs=0.02)


def test_index_verifies_small_fraction_of_shard():
    matrix = np.random.default_rng(2).standard_normal((16_000, 64))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    ids = np.arange(len(matrix))
    scores = CollisionIndex(matrix, ids, SearchSettings()).verified_scores(
        matrix[:50], ids[:50]
    )
    expected = exact_neighbours(ids.tolist(), matrix, range(50))
    assert np.isfinite(scores).mean() < 0.1
    assert np.mean([np.isfinite(scores[pair]) for pair in expected]) >= 0.95


def test_breaks_ties_between_duplicate_vectors_by_id(vectors):
    noise = np.random.default_rng(3).uniform(-0.1, 0.1, (300, 3)).tolist()
    df = vectors(
        (vec_id, [1.0, 2.0, 3.0] if vec_id % 3 == 0 else vector)
        for vec_id, vector in enumerate(noise)
    )
    result_df = nearest_neighbours(
        df, df.where("vec_id = 3"), SearchSettings(neighbours=4, shard_rows=100)
    )
    assert collect_sorted(result_df) == [
        (3, 1, 0, 14.0),
        (3, 2, 6, 14.0),
        (3, 3, 9, 14.0),
        (3, 4, 12, 14.0),
    ]


def test_ignores_invalid_and_duplicate_rows(vectors):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (3, [1e-200, 0.0]),
        (None, [5.0, 5.0]),
    ]
    df = vectors([*rows, *enumerate(invalid_vectors, 10)]).withColumns(
        {"score": F.lit("old"), "shard": F.lit(None)}
    )
    assert collect_sorted(nearest_neighbours(df, df.where("vec_id <> 3"))) == [
        (1, 1, 3, 1e-200),
        (1, 2, 2, -2.0),
        (2, 1, 3, -2e-200),
        (2, 2, 1, -2.0),
    ]


def test_empty_input_returns_no_rows(vectors):
    assert nearest_neighbours(vectors([]), vectors([(1, [1.0])])).isEmpty()
