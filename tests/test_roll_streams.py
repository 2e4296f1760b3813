"""Test deadlines, reminders and escalations on a synthetic Wednesday with lessons ending at 10:00, 12:00 and 14:00."""

import time
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException

from cohortflow import School
from cohortflow.plans.attendance import deadlines, diary
from cohortflow.streaming import rolls
from cohortflow.streaming.clock import local_time
from tests import builders
from tests.builders import NOW, TODAY, to_seconds
from tests.comparison import collect_sorted
from tests.stopping import fail_before_batch_commit

LESSONS = [
    {"period_number": n, "time_from": (7 + n) * 3600, "time_to": (8 + n) * 3600}
    for n in (2, 4, 6)
]


def today_at(time_of_day):
    return datetime(2022, 9, 7) + timedelta(seconds=to_seconds(time_of_day))


def make_diary_entry(kind, period, recorded_time, **overrides):
    period_fields = (
        {"period_number": period}
        if kind in ("roll", "reminder")
        else {"period_code": str(period - 1)}
    )
    return {
        "kind": kind,
        "class_code": "8SCI",
        **period_fields,
        "recorded_at": today_at(recorded_time),
        **overrides,
    }


@pytest.fixture(autouse=True)
def few_state_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def school(school_of):
    staff = [
        {"id": 900, "occup_email": "usual@school.example"},
        {"id": 901, "staff_code": "CD"},
    ]
    return school_of(
        community=staff,
        subject_classes=[{}],
        student_classes=[{"student_id": 1}],
        timetable=LESSONS,
    )


@pytest.fixture
def arriving(spark, tmp_path):
    """Provide a function that appends any given entries to the diary and returns it as a streaming DataFrame."""

    def append_entries(*entries):
        if entries:
            entries_df = builders.table(spark, "school_diary", entries)
            entries_df.coalesce(1).write.mode("append").parquet(
                f"{tmp_path}/school_diary.parquet"
            )
        return School(spark, str(tmp_path)).stream("school_diary")

    return append_entries


def count_state_rows(query):
    query.awaitTermination()
    return query.lastProgress.stateOperators[0].numRowsTotal


def test_deadline_survives_restarts_and_queues_one_reminder_without_new_input(
    spark, school, arriving, out, monkeypatch
):
    def run_stream(now, *entries):
        state_rows = count_state_rows(
            rolls.send_roll_reminders(
                school, arriving(*entries), out, TODAY, today_at(now)
            )
        )
        reminders = collect_sorted(
            rolls.reminders_table(spark, out).read(),
            "period_number",
            "status",
            "recipient_id",
        )
        return (
            state_rows,
            reminders,
            collect_sorted(
                rolls.outbox_table(spark, out).read(), "period_number", "queued_at"
            ),
        )

    assert run_stream("12:14:59", make_diary_entry("roll", 2, "9:05")) == (1, [], [])
    assert run_stream("12:15") == (1, [(4, "open", 900)], [(4, today_at("12:15"))])

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        fail_before_batch_commit(patch)
        run_stream(
            "14:20",
            make_diary_entry("roll", 4, "13:00"),
            make_diary_entry("relief", 6, "13:00", teacher_code="cd "),
        )
    expected_outbox = [(4, today_at("12:15")), (6, today_at("14:20"))]
    expected_reminders = [(4, "marked", 900), (6, "reminded", 901)]
    assert run_stream(
        "23:00", make_diary_entry("reminder", 6, "14:21", staff_id=901)
    ) == (0, expected_reminders, expected_outbox)


def test_running_stream_raises_alert_at_deadline_without_new_input(
    spark, school, arriving, out
):
    diary_stream = arriving(make_diary_entry("roll", 2, "9:05"))
    table = rolls.alerts_table(spark, out)
    rolls.track_missing_rolls(
        school, diary_stream, out, TODAY, today_at("12:00")
    ).awaitTermination()
    assert table.read().isEmpty()

    wall_clock_now = datetime.now(timezone(timedelta(hours=9))).replace(tzinfo=None)
    clock = local_time("Asia/Tokyo") - (wall_clock_now - today_at("12:14:55"))
    query = rolls.track_missing_rolls(
        school, diary_stream, out, TODAY, clock, interval="1 second"
    )
    try:
        timeout_at = time.monotonic() + 120
        while (
            not table.partitions() and query.isActive and time.monotonic() < timeout_at
        ):
            time.sleep(0.2)
    finally:
        query.stop()
    assert collect_sorted(table.read(), "period_number", "status") == [(4, "missing")]


def test_reminder_recipients_and_statuses(school_of):
    classes = ["shared", "away", "covered", "empty", "left", "junior", "partly"]
    enrolments = [
        {"student_id": i, "class_code": code} for i, code in enumerate(classes)
    ]
    enrolments[4]["stop_date"] = today_at("10:15")
    school = school_of(
        community=[
            {"id": 7, "emergency_code": "EM", "occup_email": "Em@school.example "}
        ],
        subject_classes=[
            {"class_code": code, "normal_year_level": 6 - (code == "junior")}
            for code in classes * 2
        ],
        student_classes=enrolments,
        timetable=[
            {"class_code": code, "staff_id": 900 + i}
            for i, code in enumerate([*classes, "shared"])
        ]
        * 2,
        absence_events=[
            {"student_id": 3, "event_type": "AllDayAbsence"},
            {
                "student_id": 6,
                "event_type": "SignOut",
                "event_time": to_seconds("10:01"),
            },
        ],
        school_diary=[
            make_diary_entry("roll", 2, "10:16", class_code="partly"),
            make_diary_entry("reminder", 2, "10:20", class_code="shared", staff_id=907),
            make_diary_entry(
                "teacher_absence", 2, "8:00", class_code=None, staff_id=901
            ),
            make_diary_entry(
                "teacher_absence", 2, "8:00", class_code=None, staff_id=902
            ),
            make_diary_entry(
                "relief", 2, "8:00", class_code="covered", teacher_code="em"
            ),
        ],
    )
    facts = deadlines.diary_facts(
        school.school_diary,
        diary.ROLL,
        diary.REMINDER,
        diary.RELIEF,
        diary.TEACHER_ABSENCE,
    )
    overdue_df = deadlines.overdue_periods(
        deadlines.weekly_deadlines(school, TODAY, 15), facts, NOW
    )
    assert collect_sorted(
        deadlines.reminder_states(school, overdue_df, facts),
        "class_code",
        "recipient_id",
        "status",
    ) == [
        ("away", 901, "excused"),
        ("covered", 7, "open"),
        ("partly", 906, "marked"),
        ("shared", 900, "open"),
        ("shared", 907, "reminded"),
    ]


def test_escalations_are_logged_once_and_rows_behind_the_watermark_are_reconciled(
    spark, frame, arriving, tmp_path, out, monkeypatch
):
    def append_announcements(deadline, *periods):
        schema = "lesson_date date, class_code string, period_number int, deadline timestamp_ntz"
        alerts = frame(
            schema,
            [
                (date(2022, 9, 7), "8SCI", period, today_at(deadline))
                for period in periods
            ],
        )
        alerts.coalesce(1).write.mode("append").parquet(f"{tmp_path}/announcements")

    def run_stream(now, *entries):
        state_rows = count_state_rows(
            rolls.escalate_unanswered_rolls(
                str(tmp_path), arriving(*entries), out, today_at(now)
            )
        )
        return state_rows, collect_sorted(
            rolls.read_escalations(spark, out), "period_number", "status"
        )

    append_announcements("10:15", 2, 3, 4, 5, 5)
    initial_state_rows, escalations = run_stream(
        "11:24:59",
        make_diary_entry("reminder", 2, "11:15"),
        make_diary_entry("roll", 9, "99:00"),
    )
    assert initial_state_rows >= 6 and escalations == []
    assert run_stream("11:25")[1] == [
        (3, "unanswered"),
        (4, "unanswered"),
        (5, "unanswered"),
    ]

    append_announcements("9:15", 6, 7)
    append_announcements("10:15", 5)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        fail_before_batch_commit(patch)
        run_stream(
            "12:00",
            make_diary_entry("reminder", 3, "10:20"),
            make_diary_entry("roll", 4, "11:59"),
            make_diary_entry("cancellation", 7, "8:00"),
        )
    final_state_rows, escalations = run_stream("120:00")
    assert escalations == [
        (3, "withdrawn"),
        (4, "answered"),
        (5, "unanswered"),
        (6, "unanswered"),
    ]
    # Only the latest clock ticks remain in the join state.
    assert final_state_rows <= 4
