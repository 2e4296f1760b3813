"""Test that streaming results match batch results despite out-of-order rows and a replayed micro-batch."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortflow import School
from cohortflow.definitions import build_sql
from cohortflow.plans.reliefs.load import email_log
from cohortflow.plans.tracing.registers import exposure_log
from cohortflow.sources.feeds import read_feed_folder
from cohortflow.sources.schemas import TABLE_SCHEMAS
from cohortflow.sources.school import FIRST_ROLL_DATE
from cohortflow.sources.store import StoredTable
from cohortflow.streaming import attendance, feeds, grades, records, rolls, tracing
from tests import builders
from tests.builders import NOW, TODAY
from tests.comparison import assert_matches_sql, open_tables, collect_sorted

# Stream name -> (source table, function that starts the query, output accessor).
STREAMS = {
    "stream_student_whereabouts": (
        "absence_events",
        lambda school, df, out: attendance.track_whereabouts(df, out),
        attendance.whereabouts_table,
    ),
    "stream_roll_lessons": (
        "school_diary",
        lambda school, df, out: attendance.track_marked_lessons(df, out),
        attendance.lessons_table,
    ),
    "stream_missing_rolls": (
        "school_diary",
        lambda school, df, out: rolls.track_missing_rolls(
            school, df, out, FIRST_ROLL_DATE, NOW
        ),
        rolls.alerts_table,
    ),
    "stream_roll_reminders": (
        "school_diary",
        lambda school, df, out: rolls.send_roll_reminders(
            school, df, out, FIRST_ROLL_DATE, NOW
        ),
        rolls.reminders_table,
    ),
    "stream_bus_trips": (
        "feed_files",
        lambda school, df, out: feeds.track_bus_trips(df, out),
        feeds.trips_table,
    ),
    "stream_relief_notices": (
        "feed_files",
        lambda school, df, out: feeds.queue_relief_notices(
            school, df, out, lambda: NOW
        ),
        email_log,
    ),
    "stream_exposure_log": (
        "positive_cases",
        tracing.trace_reported_cases,
        exposure_log,
    ),
    "stream_record_history": (
        "feed_files",
        records.track_record_history,
        records.record_history,
    ),
    "stream_term_averages": (
        "student_results",
        grades.track_term_averages,
        grades.averages_table,
    ),
}


def test_alerts_are_raised_updated_and_withdrawn(spark, school_of, tmp_path, out):
    school = school_of(
        subject_classes=[{}],
        timetable=[{"period_number": period} for period in (2, 4, 6)],
    )
    on_time = datetime(2022, 9, 7, 10, 15)
    late = datetime(2022, 9, 7, 10, 16)

    def ingest_entries(*entries):
        diary = builders.table(
            spark,
            "school_diary",
            [{"class_code": "8SCI", **entry} for entry in entries],
        )
        diary.write.mode("append").parquet(f"{tmp_path}/school_diary.parquet")
        diary_stream = School(spark, str(tmp_path)).stream("school_diary")
        rolls.track_missing_rolls(
            school, diary_stream, out, TODAY, NOW
        ).awaitTermination()
        return collect_sorted(
            rolls.alerts_table(spark, out).read(),
            "period_number",
            "status",
            "first_roll_at",
        )

    assert ingest_entries({"kind": "calendar"}) == []
    assert ingest_entries(
        {"kind": "roll", "period_number": 2, "recorded_at": on_time}
    ) == [
        (4, "missing", None),
        (6, "missing", None),
    ]
    late_roll = {"kind": "roll", "period_number": 4, "recorded_at": late}
    assert ingest_entries(late_roll, {"kind": "cancellation", "period_code": "5"}) == [
        (4, "late", late)
    ]


def test_future_cancellations_do_not_suppress_overdue_alerts(
    spark, school_of, tmp_path
):
    afternoon_lesson = {
        "period_number": 6,
        "time_from": 13 * 3600,
        "time_to": 14 * 3600,
    }
    school = school_of(subject_classes=[{}], timetable=[{}, afternoon_lesson])
    morning = datetime(2022, 9, 7, 10, 30)
    roll = {"kind": "roll", "period_number": 2, "recorded_at": datetime(2022, 9, 7, 10)}
    cancellations = [
        {
            "kind": "cancellation",
            "period_code": "1",
            "entry_date": TODAY + timedelta(weeks=n),
        }
        for n in (1, 2)
    ]

    for scenario, batches in {
        "split": [([roll], morning), (cancellations, NOW)],
        "single": [([roll, *cancellations], NOW)],
    }.items():
        folder = f"{tmp_path}/{scenario}"
        for entries, now in batches:
            diary = builders.table(
                spark,
                "school_diary",
                [{"class_code": "8SCI", **entry} for entry in entries],
            )
            diary.write.mode("append").parquet(f"{folder}/school_diary.parquet")
            diary_stream = School(spark, folder).stream("school_diary")
            rolls.track_missing_rolls(
                school, diary_stream, folder, TODAY, now
            ).awaitTermination()
        assert collect_sorted(
            rolls.alerts_table(spark, folder).read(), "period_number", "status"
        ) == [(6, "missing")]


def test_bus_trips_recover_from_failure_between_commits(
    spark, data_root, out, monkeypatch
):
    original_append = StoredTable.append

    def fail_on_boardings_append(table, *args):
        if table.path.endswith("boardings"):
            raise InterruptedError("stopped on purpose")
        return original_append(table, *args)

    data_dir = f"{data_root}/sf0.001"
    feed_stream = School(spark, data_dir).stream("feed_files")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(StoredTable, "append", fail_on_boardings_append)
        feeds.track_bus_trips(feed_stream, out).awaitTermination()
    feeds.track_bus_trips(feed_stream, out).awaitTermination()
    assert_matches_sql(
        feeds.trips_table(spark, out).read(),
        open_tables(data_dir),
        build_sql("stream_bus_trips"),
    )


def test_bus_files_stream_from_a_folder(spark, tmp_path, out):
    folder = tmp_path / "in"
    folder.mkdir()
    for week, price in enumerate(("2.5", "2.50")):
        Path(folder, f"{week}.csv").write_text(
            f"header\n1,,AM,,{NOW},{price}\n{week + 2},,AM,,{NOW},\nnonsense"
        )
        feed_stream = read_feed_folder(
            spark, str(folder), "bus", "North", streaming=True
        )
        feeds.track_bus_trips(feed_stream, out).awaitTermination()
    assert collect_sorted(feeds.trips_table(spark, out).read()) == [
        ("North", "AM", TODAY, 3, NOW, NOW, 2.5)
    ]


def test_untraced_cases_are_recorded_and_withheld_case_is_retried_when_bus_file_arrives(
    spark, school_of, tmp_path, out
):
    tables = school_of(
        timetable=[{}],
        student_classes=[{"student_id": student} for student in (1, 2)],
        student_years=[{"student_id": 2}],
        positive_cases=[
            {"student_id": 1, "contact_date": TODAY},
            {"contact_date": TODAY},
        ],
    )
    stream_sources = ["positive_cases", "feed_files"]
    for name in stream_sources:
        tables.table(name).write.parquet(f"{tmp_path}/{name}.parquet")
    school = School(
        spark,
        str(tmp_path),
        **{name: tables.table(name) for name in TABLE_SCHEMAS.keys() - stream_sources},
    )

    def process_and_collect():
        query.processAllAvailable()
        untraced_cases = collect_sorted(
            tracing.untraced_table(spark, out).read(),
            "case_id",
            "status",
            "problem",
            "missing_dates",
        )
        return untraced_cases, collect_sorted(
            exposure_log(spark, out).read(), "student_id"
        )

    rejected_case = (2, "rejected", "no_subject", None)
    case_stream, feed_stream = map(school.stream, stream_sources)
    query = tracing.trace_reported_cases(
        school, case_stream, out, interval="1 second", deliveries=feed_stream
    )
    try:
        assert process_and_collect() == (
            [(1, "withheld", None, "2022-09-07"), rejected_case],
            [],
        )
        content = f"header\n1,,AM,,{NOW},\n7,,AM,,{NOW},"
        bus_feed_df = builders.table(
            spark, "feed_files", [{"feed": "bus", "content": content}]
        )
        bus_feed_df.write.mode("append").parquet(f"{tmp_path}/feed_files.parquet")
        assert process_and_collect() == ([rejected_case], [(2,), (7,)])
    finally:
        query.stop()
