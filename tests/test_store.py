from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from cohortflow import School, filesystem, workspace
from cohortflow.filesystem import Folder
from cohortflow.sources.store import (
    SUPERSEDED,
    AggregateTable,
    StoredTable,
    partition_by_month,
)
from tests.comparison import assert_same_rows, collect_sorted

SCHEMA = "day date, key int, value string"
JUNE, JULY = date(2022, 6, 30), date(2022, 7, 1)


@pytest.fixture
def table(spark, out):
    return StoredTable(spark, out, partition_by_month("day"))


def test_table_exists_only_after_first_commit_and_can_be_empty(table, frame):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(frame(SCHEMA, []))
    assert table.read().dtypes == frame(SCHEMA, []).dtypes
    assert table.read().count() == 0


def test_insert_unseen_skips_existing_keys_including_nulls(table, frame):
    first_batch = [(JUNE, 1, "a"), (JUNE, None, "b"), (None, 2, "c")]
    assert_same_rows(
        table.insert_unseen(frame(SCHEMA, first_batch * 2), ["day", "key"]), first_batch
    )
    second_batch = [(day, key, "changed") for day, key, _ in first_batch] + [
        (JULY, 1, "d")
    ]
    assert collect_sorted(
        table.insert_unseen(frame(SCHEMA, second_batch), ["day", "key"])
    ) == [(JULY, 1, "d")]
    assert_same_rows(table.read(), [*first_batch, (JULY, 1, "d")])


def test_compaction_preserves_all_rows(table, frame):
    for _ in range(3):
        table.append(frame(SCHEMA, [(JUNE, 1, "a")]))
    table.compact()
    assert (collect_sorted(table.read()), len(table.current_folders())) == (
        [(JUNE, 1, "a")] * 3,
        1,
    )


def test_upsert_and_delete_rewrite_only_affected_partitions(table, frame):
    table.replace(frame(SCHEMA, [(JUNE, 1, "a"), (JULY, 1, "b"), (JULY, 2, None)]))
    june_folder, july_folder = table.current_folders()
    snapshot_df = table.read()
    table.upsert(frame(SCHEMA, [(JULY, 1, "c")]), ["day", "key"])
    assert collect_sorted(table.delete(F.col("value") == "c")) == [(JULY, 1, "c")]
    assert collect_sorted(table.read()) == [(JUNE, 1, "a"), (JULY, 2, None)]
    assert (
        june_folder in table.current_folders()
        and july_folder in table.superseded_folders()
    )
    assert snapshot_df.count() == 3


def test_partition_spec_is_required_for_writes_but_not_reads(spark, out, table, frame):
    table.replace(frame(SCHEMA, [(JUNE, 1, "a")]))
    table_without_spec = StoredTable(spark, out)
    assert collect_sorted(table_without_spec.read()) == [(JUNE, 1, "a")]
    assert table_without_spec.superseded_folders() == []
    with pytest.raises(ValueError, match="month"):
        table_without_spec.append(frame(SCHEMA, []))


def test_delete_drops_empty_partition(table, frame):
    table.replace(frame(SCHEMA, [(JUNE, 1, "a"), (JULY, 1, "b")]))
    table.delete(F.col("day") == JUNE)
    assert table.partitions() == {("2022-07-01",)}


def test_partition_values_support_special_characters_empty_strings_and_nulls(
    spark, out, frame
):
    table = StoredTable(spark, out, {"part": F.col("value")})
    values = ["a/b=c%2F d", "", None, "*[x]{y}", "kept"]
    table.replace(
        frame(SCHEMA, [(JUNE, key, value) for key, value in enumerate(values)])
    )
    assert table.delete(F.col("key") < 4).count() == 4
    assert collect_sorted(table.read(), "value") == [("kept",)]


def test_interrupted_write_preserves_previous_state(table, frame, monkeypatch):
    def fail_commit(*_):
        raise InterruptedError

    table.replace(frame(SCHEMA, [(JUNE, 1, "a")]))
    batch_df = frame(SCHEMA, [(JUNE, 1, "b"), (JUNE, 2, "c")])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish_text", fail_commit)
        table.upsert(batch_df, ["day", "key"])
    assert collect_sorted(table.read()) == [(JUNE, 1, "a")]
    table.upsert(batch_df, ["day", "key"])
    assert_same_rows(table.read(), batch_df)


@pytest.mark.parametrize("same_application", [True, False])
def test_vacuum_deletes_own_superseded_files_and_archives_those_of_other_applications(
    same_application, spark, out, table, frame, monkeypatch
):
    table.replace(frame(SCHEMA, [(JUNE, 1, "kept"), (JULY, 2, "secret")]))
    if not same_application:
        monkeypatch.setattr(filesystem, "_made_here", set())
    table.append(frame(SCHEMA, [(JULY, 3, "secret"), (JULY, 4, "kept")]))
    table.delete(F.col("value") == "secret")
    table.vacuum()
    table.append(frame(SCHEMA, [(JULY, 5, "kept")]))
    assert (
        collect_sorted(table.read(), "key")
        == collect_sorted(spark.read.parquet(out), "key")
        == [(1,), (4,), (5,)]
    )
    archived_keys = [
        spark.read.parquet(str(path)).first().key
        for path in Path(out, SUPERSEDED).rglob("*.parquet")
    ]
    assert archived_keys == ([] if same_application else [2])


@pytest.mark.parametrize("partitioned", [True, False])
def test_empty_append_leaves_no_new_files(partitioned, spark, out, frame):
    table = StoredTable(spark, out, partition_by_month("day") if partitioned else None)
    table.append(frame(SCHEMA, [(JUNE, 1, "a")]))
    paths_before = sorted(Path(out).rglob("*"))
    table.append(frame(SCHEMA, []))
    table.insert_unseen(frame(SCHEMA, [(JUNE, 1, "a")]), ["key"])
    assert sorted(Path(out).rglob("*")) == paths_before


def test_latest_commit_is_found_regardless_of_commit_count(table, frame):
    for commit_note in map(str, range(1, 10)):
        table.replace(frame(SCHEMA, []), note=commit_note)
        assert table.note() == commit_note


def test_replace_where_replaces_only_matching_rows(table, frame):
    table.replace(frame(SCHEMA, [(JUNE, 1, "old"), (JUNE, 2, None), (JULY, 3, "old")]))
    table.replace_where(F.col("value") == "old", frame(SCHEMA, [(None, 4, "new")]))
    assert_same_rows(table.read(), [(JUNE, 2, None), (None, 4, "new")])


def test_reserved_version_column_name_is_rejected(spark, out):
    with pytest.raises(ValueError, match="version"):
        StoredTable(spark, out).replace(spark.range(1).toDF("Version"))


def test_aggregate_table_ignores_replayed_batches_and_compacts_layers(
    spark, out, frame
):
    def sum_by_day(df):
        return df.groupBy("day").agg(F.sum("amount").alias("amount"))

    totals = AggregateTable(spark, out, partition_by_month("day"), sum_by_day)
    totals.max_layers = 2
    for batch_id, total, layer_count in [
        (0, 2, 1),
        (0, 2, 1),
        (1, 4, 2),
        (0, 4, 2),
        (2, 6, 1),
        (2, 6, 1),
    ]:
        totals.add(frame("day date, amount int", [(JUNE, 1), (JUNE, 1)]), batch_id)
        assert (collect_sorted(totals.read()), len(totals.current_folders())) == (
            [(JUNE, total)],
            layer_count,
        )


def test_commit_file_is_never_overwritten(spark, out):
    folder = Folder(spark, out)
    folder.publish_text("note.json", "première")
    with pytest.raises(FileExistsError):
        folder.publish_text("note.json", "second")
    assert folder.read_text("note.json") == "première"


def test_intermediate_tables_use_checkpoint_dir_and_results_use_warehouse(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in workspace.materialize_as_table(spark.range(1)).inputFiles()[0]
    )
    assert workspace.new_work_folder(spark, "test").startswith(
        spark.conf.get("spark.sql.warehouse.dir")
    )


def test_only_temporary_tables_are_cleaned_up(spark):
    with workspace.temporary_tables(spark):
        (temporary_df,) = workspace.concurrently(
            spark, lambda: workspace.materialize_as_table(spark.range(3))
        )
        assert temporary_df.count() == 3
    retained_df = workspace.materialize_as_table(spark.range(3))
    assert [
        Path(urlparse(df.inputFiles()[0]).path).exists()
        for df in (temporary_df, retained_df)
    ] == [False, True]


def test_shared_folder_falls_back_to_warehouse_without_checkpoint_dir(
    spark, monkeypatch
):
    checkpoint_dirs = []
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "not.set")
    monkeypatch.setattr(
        spark.sparkContext,
        "getCheckpointDir",
        lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    assert workspace.shared_folder(spark).startswith(
        spark.conf.get("spark.sql.warehouse.dir")
    )


def test_cluster_session_never_uses_default_warehouse(spark, tmp_path):
    def make_cluster_session(**overrides):
        conf = {
            workspace.WAREHOUSE_SETTING: f"file:{Path.cwd()}/spark-warehouse",
            **overrides,
        }
        context = SimpleNamespace(
            master="yarn", _jvm=spark.sparkContext._jvm, _jsc=spark.sparkContext._jsc
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    session_with_checkpoint = make_cluster_session(
        **{workspace.CHECKPOINT_SETTING: str(tmp_path)}
    )
    assert workspace.new_work_folder(session_with_checkpoint, "job").startswith(
        str(tmp_path)
    )
    with pytest.raises(ValueError, match="all executors share"):
        workspace.new_work_folder(make_cluster_session(), "job")


def test_concurrent_execution_propagates_exceptions(spark):
    assert workspace.concurrently(
        spark, spark.range(2).count, spark.range(3).count
    ) == (2, 3)
    with pytest.raises(ZeroDivisionError):
        workspace.concurrently(spark, spark.range(2).count, lambda: 1 / 0)


def test_unknown_and_missing_tables_raise_value_error(spark):
    with pytest.raises(ValueError, match="pupils"):
        School(spark, pupils=spark.range(1))
    with pytest.raises(ValueError, match="timetable"):
        School(spark).table("timetable")
