"""Test that small batches process only the affected data. All uploads are synthetic."""

import random
from datetime import timedelta
from itertools import groupby
from pathlib import Path

from cohortflow import School
from cohortflow.operators import bloom
from cohortflow.operators.history import build_version_history
from cohortflow.plans.records.imports import BUCKETS, sync_avatars
from cohortflow.sources.store import StoredTable
from cohortflow.streaming import records, runner
from tests import builders
from tests.builders import NOW
from tests.comparison import assert_same_rows, physical_plan, collect_sorted

PEOPLE = [
    {"id": person_id, "avatar_file_id": 1, "avatar_file_uuid": "old"}
    for person_id in range(400)
]


def make_avatar_upload(spark, file_id, *lines, **overrides):
    content = "\n".join(["header", *lines])
    return builders.table(
        spark,
        "feed_files",
        [{"file_id": file_id, "feed": "avatar", "content": content, **overrides}],
    )


def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, no_automatic_broadcasts
):
    df = spark.range(100_000).selectExpr(
        "nullif(id, 0) AS key", "string(id % 7) AS other"
    )
    keys_df = df.where("key % 50 = 0 OR key IS NULL").selectExpr(
        "int(key) AS key", "other"
    )
    for num_words, max_positives in ((bloom.WORDS, 2_005), (400, 4_000), (1, 100_000)):
        positives_df, negatives_df = (
            probe(df, keys_df, ["key", "other"], num_words)
            for probe in (bloom.possibly_among, bloom.certainly_not_among)
        )
        match_count, positive_count = positives_df.selectExpr(
            "count_if(key % 50 = 0 OR key IS NULL)", "count(*)"
        ).first()
        assert (
            match_count == 2_000
            and positive_count <= max_positives
            and positive_count + negatives_df.count() == 100_000
        )
    assert "SortMergeJoin" not in physical_plan(positives_df)


def test_one_upload_rewrites_one_bucket(spark, school_of, out):
    school = school_of(community=PEOPLE)
    table = StoredTable(spark, f"{out}/avatars")
    sync_avatars(school, make_avatar_upload(spark, 1, "5,2,new"), out)
    folders_before = set(table.current_folders())
    avatars_df = sync_avatars(school, make_avatar_upload(spark, 2, "7,3,"), out)
    assert (
        len(folders_before) == BUCKETS
        and len(folders_before - set(table.current_folders())) == 1
    )
    expected_changes = {5: (2, "new", "kept"), 7: (3, None, "updated")}
    assert_same_rows(
        avatars_df,
        [
            (person_id, *expected_changes.get(person_id, (1, "old", "kept")))
            for person_id in range(400)
        ],
    )


def test_out_of_order_file_rewrites_one_history_bucket(
    spark, school_of, tmp_path, out, monkeypatch
):
    def ingest_files(files_df):
        files_df.write.mode("append").parquet(f"{tmp_path}/feed_files.parquet")
        records.track_record_history(
            school, School(spark, str(tmp_path)).stream("feed_files"), out
        ).awaitTermination()

    school = school_of(community=PEOPLE)
    yesterday = NOW - timedelta(days=1)
    partition_reads = []
    original_read = StoredTable.read
    ingest_files(make_avatar_upload(spark, 1, "5,1,old", "nonsense"))
    with monkeypatch.context() as patch:
        patch.setattr(runner, "BATCHES_PER_VACUUM", 1)
        patch.setattr(
            StoredTable,
            "read",
            lambda table, parts=None: partition_reads.append(parts)
            or original_read(table, parts),
        )
        ingest_files(make_avatar_upload(spark, 2, "5,2,", received_at=yesterday))
    assert max(map(len, partition_reads)) == 1

    history = records.record_history(spark, out)
    assert history.count() == 402
    person_history = history.where("person_id = 5")
    assert collect_sorted(
        person_history, "version", "avatar_file_id", "file_id", "valid_from", "valid_to"
    ) == [
        (1, 1, None, None, yesterday),
        (2, 2, 2, yesterday, NOW),
        (3, 1, 1, NOW, None),
    ]
    assert collect_sorted(
        StoredTable(spark, f"{out}/rejected_lines").read(), "raw_line"
    ) == [("nonsense",)]
    # The only superseded bucket left on disk is the one replaced by the last batch.
    assert len(list(Path(out, "history").glob("version=*/*bucket*"))) == BUCKETS + 1


def test_version_history_matches_sequentially_applied_updates(frame):
    rng = random.Random(6)
    timestamps = [NOW + timedelta(minutes=25 * step) for step in range(70)]
    rows = [(key, rng.choice([None, "a"]), None, 0) for key in (0, 1)]
    rows += sorted(
        (
            (
                rng.randrange(3),
                rng.choice([None, "a", "a", "b"]),
                rng.choice(timestamps),
                i,
            )
            for i in range(600)
        ),
        key=lambda row: row[2:],
    )
    expected = []
    for key in range(3):
        versions = [
            next(group)
            for _, group in groupby(
                (row for row in rows if row[0] == key), lambda row: row[1]
            )
        ]
        end_times = [row[2] for row in versions[1:]] + [None]
        expected += [
            (*row, version, valid_to)
            for version, (row, valid_to) in enumerate(zip(versions, end_times), start=1)
        ]
    updates = frame("key int, value string, time timestamp_ntz, line int", rows)
    history = build_version_history(updates, ["key"], ["value"], "time", ["line"])
    assert_same_rows(history.select(*updates.columns, "version", "valid_to"), expected)
