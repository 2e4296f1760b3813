import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortflow.llm import queries, simhash
from cohortflow.llm.bitslices import LaneCounter, pack_lanes, unpack_lanes
from tests.comparison import assert_same_rows, collect_sorted
from tests.llm.texts import EDGE_CASE_TEXTS, prose, split_words


def plain_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def reference_groups(values, radius=3):
    edges = [
        (left, right)
        for left in values
        for right in values
        if ((left ^ right) % 2**64).bit_count() <= radius
    ]
    return reference_components(values, edges)


@given(st.integers(1, 70), st.integers(0, 300), st.randoms())
def test_lane_counter_flags_counts_above_threshold(n_additions, threshold, rng):
    bits = np.random.default_rng(rng.getrandbits(32)).random(
        (n_additions, 128)
    ) < np.linspace(0, 1, 128)
    counter = LaneCounter()
    for words in pack_lanes(bits):
        counter.add(words)
    assert (
        unpack_lanes(counter.exceeds(threshold)).tolist()
        == (bits.sum(axis=0) > threshold).tolist()
    )


@pytest.mark.parametrize("radius, slice_rows", [(3, 4096), (3, 40), (6, 4096)])
def test_connected_components_match_brute_force(radius, slice_rows, spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng, fingerprints = random.Random(radius), set()
    for bits in [range(64)] * 40 + [range(0, 64, 5)] * 2:
        value = rng.getrandbits(64)
        for _ in range(10 if len(bits) == 64 else 150):
            value ^= sum(
                1 << bit
                for bit in rng.sample(bits, rng.randint(radius - 1, radius + 1))
            )
            fingerprints.add(value - 2**63)
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    edges_df = simhash.link_fingerprints(
        df, simhash.SimHashSettings(max_distance=radius, slice_rows=slice_rows)
    )
    assert reference_components(fingerprints, edges_df.collect()) == reference_groups(
        fingerprints, radius
    )


def test_dense_cluster_avoids_partition_skew_and_pair_explosion(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    options = simhash.SimHashSettings(max_distance=11, matching_parts=1, slice_rows=256)
    edges_df = simhash.link_fingerprints(
        spark.range(2_048).toDF("fingerprint"), options
    )
    partition_sizes = [
        row["count"]
        for row in edges_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) < 0.1 * 2_048**2 / 2 and max(
        partition_sizes
    ) < 0.25 * sum(partition_sizes)


def test_fingerprints_match_reference_for_edge_case_and_long_texts(documents):
    texts = [*EDGE_CASE_TEXTS, "a b c d", prose(1, 100_000)]
    actual = collect_sorted(
        simhash.compute_fingerprints(documents(enumerate(texts))),
        "doc_id",
        "fingerprint",
    )
    assert [value % 2**64 for _, value in actual] == list(map(plain_fingerprint, texts))


def test_keeps_one_row_per_near_duplicate_group(documents):
    text = prose(1, 3_000)
    other_text = prose(2, 100)
    null_id_text = prose(3, 100)
    rows = [(5, text), (5, text), (7, f"{text} more"), (None, text.upper())]
    rows += [(8, other_text), (None, null_id_text), (2, None), (3, " ")]
    docs_df = documents(rows).withColumns(
        {"fingerprint": F.lit("mine"), "key": F.lit(1)}
    )
    expected = [(5, text), (8, other_text), (None, null_id_text), (2, None)]
    assert_same_rows(
        simhash.drop_near_duplicates(docs_df), [(*row, "mine", 1) for row in expected]
    )
    assert_same_rows(
        simhash.near_duplicate_groups(docs_df).drop("fingerprint"),
        [(5, 5), (5, 5), (7, 5), (None, 5), (8, 8), (None, None), (2, 2), (3, 2)],
    )


def test_empty_input_returns_no_rows(documents):
    assert simhash.drop_near_duplicates(documents([])).isEmpty()


def test_corpus_groups_match_brute_force(spark, data_dir, corpus):
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in corpus.items()}
    min_doc_ids = {
        fp: doc_id for doc_id, fp in sorted(fingerprints.items(), reverse=True)
    }
    groups = reference_groups(min_doc_ids)
    expected = [
        (doc_id, f"{fp:016x}", min(map(min_doc_ids.get, groups[fp])))
        for doc_id, fp in fingerprints.items()
    ]
    assert_same_rows(queries.near_duplicate_components(spark, data_dir), expected)
