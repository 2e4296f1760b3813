"""Tests for ingesting files into the feed store. All files, valid or malformed, are synthetic."""

import re
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cohortflow.plans.records.intake import FeedStore
from cohortflow.plans.reliefs import organiser
from cohortflow.plans.tracing import buses
from cohortflow.plans.tracing.trace import Trace
from cohortflow.sources.feeds import list_feed_folder
from cohortflow.sources.store import StoredTable
from cohortflow.streaming.feeds import ingest_feed_files
from tests import builders
from tests.builders import NOW, TODAY, organiser_file
from tests.comparison import collect_sorted
from tests.stopping import fail_before_batch_commit

YESTERDAY = TODAY - timedelta(days=1)
TOMORROW = NOW + timedelta(days=1)
RELIEFS = organiser_file(
    {
        "6/09/2022": [("1", "8SCI", "AB", "CD")] * 2,
        "7/09/2022": [("2", "8SCI", "AB", "EM")],
    },
    {"EM": "em@x.example"},
)


def make_boardings_csv(*boardings):
    return "header\n" + "".join(
        f"{row[0]},,AM,,{row[1]} 07:30:00,\n" if row else "\n" for row in boardings
    )


def scanned_days(df):
    return {
        day for path in df.inputFiles() for day in re.findall("_day=([0-9-]+)", path)
    }


def test_ingests_each_file_once_despite_failures_and_out_of_order_arrival(
    spark, out, monkeypatch
):
    files = builders.table(
        spark,
        "feed_files",
        [
            {
                "feed": "bus",
                "content": make_boardings_csv(
                    (1, YESTERDAY), None, (1, TODAY), (1, TODAY)
                )
                + "nonsense",
            },
            {"feed": "relief", "content": RELIEFS},
            {
                "feed": "bus",
                "content": make_boardings_csv((1, TODAY), (2, TODAY)),
                "received_at": TOMORROW,
            },
            {
                "feed": "bus",
                "content": make_boardings_csv((1, YESTERDAY)),
                "received_at": NOW - timedelta(days=1),
            },
            {"feed": "relief", "content": RELIEFS[:-9], "received_at": TOMORROW},
            {"feed": "call", "content": "header\nnot for this store"},
        ],
    )
    store = FeedStore(spark, out)
    original_replace = StoredTable.replace
    assert store.take_in(files.where("file_id <> 4"), NOW) == 2

    def fail_on_final_commit(table, *args, **kwargs):
        if table.path == store.files.path:
            raise InterruptedError
        return original_replace(table, *args, **kwargs)

    # Corrupt the files already loaded, so that reparsing one would add rows to the quarantine tables.
    files = files.withColumn(
        "content",
        F.when(F.col("file_id") <= 2, "header\n<damaged").otherwise(F.col("content")),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "replace", fail_on_final_commit)
        store.take_in(files, TOMORROW)
    assert [store.take_in(files, TOMORROW) for _ in range(2)] == [3, 0]

    assert collect_sorted(store.index().drop("campus")) == [
        (1, YESTERDAY, "bus", 1, 1, 0, 2, 2),
        (1, TODAY, "bus", 1, 2, 1, 4, 5),
        (2, YESTERDAY, "relief", 1, 1, 1, None, None),
        (2, TODAY, "relief", 1, 1, 1, None, None),
        (3, TODAY, "bus", 2, 2, 1, 2, 3),
        (4, YESTERDAY, "bus", 2, 1, 1, 2, 2),
        (5, None, "relief", 2, 0, 0, None, None),
    ]
    assert collect_sorted(
        store.rejected_lines.read(), "file_id", "line_number", "raw_line"
    ) == [(1, 6, "nonsense")]
    assert collect_sorted(store.rejected_files.read(), "file_id", "problem") == [
        (5, "ill_formed")
    ]


def test_jobs_prune_date_partitions_of_store_loaded_from_folders(
    spark, school_of, frame, tmp_path, out
):
    (tmp_path / "week.csv").write_text(
        make_boardings_csv((1, YESTERDAY), (8, YESTERDAY), (1, TODAY), (7, TODAY))
    )
    (tmp_path / "week.xml").write_text(RELIEFS)
    bus_files, relief_files = (
        list_feed_folder(spark, f"{tmp_path}/*.{extension}", feed, "North")
        for extension, feed in (("csv", "bus"), ("xml", "relief"))
    )
    store = FeedStore(spark, out)
    assert [store.take_in(bus_files.union(relief_files)) for _ in range(2)] == [2, 0]

    records = store.organiser_records((TODAY, TODAY))
    assert collect_sorted(organiser.replacements(records).drop("file_id")) == [
        (TODAY, "2", "8SCI", "AB", "EM")
    ]
    assert collect_sorted(organiser.emergency_teachers(records), "code") == [("EM",)]
    passengers = buses.passengers(
        store.boardings, frame("session_date date", [(TODAY,)])
    )
    assert scanned_days(records) == scanned_days(passengers) == {str(TODAY)}

    school = school_of(
        timetable=[{}],
        student_classes=[{"student_id": student_id} for student_id in (1, 2)],
        student_years=[{"student_id": 2}],
        positive_cases=[{"student_id": 1, "contact_date": TODAY}],
    )
    assert collect_sorted(
        Trace(school, boardings=store.boardings).students, "student_id"
    ) == [(2,), (7,)]


def test_streaming_ingestion_is_exactly_once_across_restart(
    spark, tmp_path, out, monkeypatch
):
    folder = tmp_path / "in"
    store = FeedStore(spark, out)
    folder.mkdir()

    def write_and_ingest(name, content):
        (folder / name).write_text(content)
        bus_files, relief_files = (
            list_feed_folder(
                spark, f"{folder}/*.{extension}", feed, "North", streaming=True
            )
            for extension, feed in (("csv", "bus"), ("xml", "relief"))
        )
        ingest_feed_files(bus_files.union(relief_files), out).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        fail_before_batch_commit(patch)
        write_and_ingest(
            "week 1.csv",
            make_boardings_csv((1, YESTERDAY), None, (1, TODAY), (2, TODAY)),
        )
    write_and_ingest("week 1.xml", RELIEFS)

    assert collect_sorted(
        store.index(), "feed", "record_date", "loaded_in_run", "records", "last_line"
    ) == [
        ("bus", YESTERDAY, 1, 1, 2),
        ("bus", TODAY, 1, 2, 5),
        ("relief", YESTERDAY, 2, 1, None),
        ("relief", TODAY, 2, 1, None),
    ]
    assert (
        store.take_in(list_feed_folder(spark, f"{folder}/*.csv", "bus", "North")) == 0
    )


def test_new_bus_files_are_written_without_aggregates_or_joins(
    spark, out, intermediate_plans
):
    file_rows = [
        {"feed": "bus", "content": make_boardings_csv((1, TODAY)), "received_at": time}
        for time in (NOW, TOMORROW)
    ]
    files = builders.table(spark, "feed_files", file_rows)
    store = FeedStore(spark, out)
    assert [store.take_in(files, time, ["bus"]) for time in (NOW, TOMORROW)] == [1, 1]
    write_plans = [plan for plan in intermediate_plans if "AS boarded_at_day" in plan]
    assert len(write_plans) == 2 and not any(
        re.search("Aggregate|Join", plan) for plan in write_plans
    )
    assert collect_sorted(store.boardings.read(), "file_id", "line_number") == [
        (1, 2),
        (2, 2),
    ]


def test_deduplicates_bus_file_listed_twice(spark, out):
    files = builders.table(
        spark,
        "feed_files",
        [{"feed": "bus", "content": make_boardings_csv((1, TODAY), (1, TODAY))}],
    )
    store = FeedStore(spark, out)
    assert store.take_in(files.union(files), NOW, ["bus"]) == 1
    assert collect_sorted(store.boardings.read(), "file_id", "line_number") == [
        (1, 2),
        (1, 3),
    ]
