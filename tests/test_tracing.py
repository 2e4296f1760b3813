"""Contact tracing tests on a synthetic class in which student 1 is infectious on a Wednesday."""

import csv
import io
from datetime import date, datetime, timedelta
from pathlib import Path
from threading import Barrier

import pytest
from cohortflow.plans.records.intake import FeedStore
from cohortflow.plans.tracing import (
    cases,
    notifications,
    outbreaks,
    registers,
    sessions,
)
from cohortflow.plans.tracing.case_files import publish_case_files
from cohortflow.plans.tracing.case_queue import process_case_queue
from cohortflow.plans.tracing.run import run_contact_tracing
from cohortflow.plans.tracing.trace import Trace, TracingSettings
from tests.builders import NOW, TODAY, to_seconds
from tests.comparison import assert_same_rows, collect_sorted

CASE = {"student_id": 1, "contact_date": TODAY, "test_date": TODAY}
NO_BUSES = TracingSettings(trace_buses=False)


def make_classroom(student_ids, levels=None):
    return {
        "timetable": [{"room": "Lab"}],
        "subject_classes": [{"staff_id": 900}],
        "student_classes": [{"student_id": student} for student in student_ids],
        "student_years": [
            {"student_id": s, "year_level": (levels or {}).get(s, 8)}
            for s in student_ids
        ],
    }


def make_bus_file(*student_ids):
    return {
        "feed": "bus",
        "content": "header\n"
        + "".join(f"{s},,AM,,{TODAY} 07:30:00,\n" for s in student_ids),
    }


def traced(trace):
    return sorted(
        row.student_id for row in trace.students.where("case_id = 1").collect()
    )


def test_requests_are_validated(school_of):
    requests = [
        {"student_id": 1, "staff_id": 2, "contact_date": TODAY, "days_prior": 1},
        {"year_level": 0, "contact_date": TODAY, "days_prior": -3},
        {"staff_id": 2, "contact_date_list": " 2022-09-07,, 2022-09-07 ,"},
        {"student_id": 1, "contact_date": TODAY, "contact_date_list": ""},
        {},
        {"student_id": 1, "contact_date_list": " , "},
        {"student_id": 1, "contact_date_list": "2022-09-07,2022-9-8"},
        {"contact_date": TODAY},
    ]
    problems = [
        "both_date_forms",
        "no_dates",
        "bad_date_list",
        "bad_date_list",
        "no_subject",
    ]
    assert collect_sorted(
        cases.build_case_dates(
            cases.validate_cases(school_of(positive_cases=requests).positive_cases)
        )
    ) == [
        (1, date(2022, 9, 6), "student", None),
        (1, TODAY, "student", None),
        (2, TODAY, "year_level", None),
        (3, TODAY, "staff", None),
        *(
            (case_id, None, None, problem)
            for case_id, problem in enumerate(problems, start=4)
        ),
    ]


def test_lookback_is_not_truncated_and_out_of_range_lookback_does_not_block_other_cases(
    school_of,
):
    max_lookback = (TODAY - date.min).days
    requests = [
        CASE,
        {**CASE, "days_prior": 2**31 - 1},
        {**CASE, "days_prior": max_lookback + 1},
    ]
    school = school_of(
        **make_classroom([1, 2]),
        positive_cases=[*requests, {**CASE, "days_prior": max_lookback}],
    )
    trace = Trace(school, NO_BUSES)
    assert collect_sorted(
        cases.build_case_dates(trace.cases)
        .distinct()
        .groupBy("case_id", "problem")
        .count()
    ) == [
        (1, None, 1),
        (2, "bad_look_back", 1),
        (3, "bad_look_back", 1),
        (4, None, max_lookback + 1),
    ]
    assert collect_sorted(trace.contacts.groupBy("case_id").count()) == [
        (1, 1),
        (4, 10),
    ]


@pytest.mark.parametrize(
    ("by_case", "expected"), [(False, [2, 3, 5, 8]), (True, [2, 3, 5])]
)
def test_partial_period_attendance_counts_as_contact(by_case, expected, school_of):
    events = {
        2: ("SignIn", "9:30"),
        3: ("SignIn", "10:00:59"),
        4: ("SignIn", "10:01"),
        5: ("SignOut", "9:00"),
        6: ("SignOut", "8:59:59"),
        7: ("SignIn", None),
        8: ("SignIn", "15:00"),
        9: ("AllDayAbsence", None),
    }
    school = school_of(
        **make_classroom([1, *events], levels={8: 6, 9: 6}),
        positive_cases=[CASE],
        absence_events=[
            {
                "student_id": student,
                "event_type": event_type,
                "event_time": time and to_seconds(time),
            }
            for student, (event_type, time) in events.items()
        ],
    )
    contacts = Trace(
        school, TracingSettings(junior_rule_by_case=by_case)
    ).classroom_contacts
    assert collect_sorted(contacts, "student_id") == [
        (student,) for student in expected
    ]


@pytest.mark.parametrize(("days", "expected"), [(10, [3, 4, 5]), (11, [4, 5])])
def test_isolating_students_are_excluded(days, expected, school_of):
    earlier = NOW - timedelta(hours=1)
    known_cases = [
        {
            "student_id": 2,
            "reported_at": earlier,
            "test_date": TODAY - timedelta(days=10),
        },
        {
            "student_id": 3,
            "reported_at": earlier,
            "test_date": TODAY - timedelta(days=11),
        },
        {"student_id": 4, "reported_at": earlier},
        {"student_id": 5, "reported_at": NOW, "test_date": TODAY},
    ]
    school = school_of(
        **make_classroom(range(1, 6)), positive_cases=[CASE, *known_cases]
    )
    assert (
        traced(Trace(school, TracingSettings(isolation_days=days, trace_buses=False)))
        == expected
    )


def test_single_request_includes_extra_sessions_from_another_semester(spark, school_of):
    tables = make_classroom([1, 2, 3])
    tables["student_classes"][2].update(file_semester=1, class_code="CHOIR")
    choir_session = {
        "class_code": "CHOIR",
        "session_date": date(2022, 6, 30),
        "period_number": 9,
    }
    request = cases.create_single_request(
        spark,
        1,
        NOW,
        "North",
        staff_id=900,
        contact_date=TODAY,
        extra_sessions=[choir_session, None],
    )
    assert traced(Trace(school_of(**tables), NO_BUSES, cases=request)) == [1, 2, 3]
    with pytest.raises(ValueError, match="pupil"):
        cases.create_single_request(spark, 1, NOW, "North", pupil=1)


def test_interrupted_run_can_be_retried(spark, school_of, out, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    school = school_of(
        **make_classroom([1, 2]),
        community=[{"id": 20, "preferred": "Pat", "email": "pat@x.example"}],
        student_contacts=[{"student_id": 2, "linked_id": 20}],
        feed_files=[make_bus_file(1, 7)],
        positive_cases=[
            {**CASE, "extra_student_ids": [1, 8, 8, None]},
            {**CASE, "campus": "South"},
            {"student_id": 2},
        ],
    )
    trace = Trace(school)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(notifications, "export_roster", raise_interrupted)
        run_contact_tracing(trace, out)
    assert collect_sorted(run_contact_tracing(trace, out, run=2)) == [
        (1, "traced", None, None, 3, 1),
        (2, "withheld", None, "2022-09-07", 0, 0),
        (3, "rejected", "no_dates", None, 0, 0),
    ]
    assert collect_sorted(registers.exposure_log(spark, out).read()) == [
        (TODAY, 1, student, 1) for student in (2, 7, 8)
    ]
    assert collect_sorted(registers.positive_register(spark, out).read()) == [
        (1, TODAY, None, 1, 2)
    ]
    assert collect_sorted(spark.read.csv(f"{out}/mail_merge", header=True)) == [
        ("1", "pat@x.example", "Pat", None)
    ]


def test_batch_with_no_valid_requests_reports_rejections(school_of, out):
    report = run_contact_tracing(Trace(school_of(positive_cases=[{}])), out)
    assert collect_sorted(report) == [(1, "rejected", "no_dates", None, 0, 0)]


def test_register_upsert_updates_only_comments(spark, school_of, out):
    school = school_of(
        positive_cases=[
            {**CASE, "case_id": 5, "test_comment": "rapid"},
            {"case_id": 6, "year_level": 8},
        ]
    )
    result = registers.register_tests(school.positive_cases, out)
    assert (
        result.inserted,
        result.updated,
        collect_sorted(result.rejected, "case_id"),
    ) == (1, 0, [(6,)])

    later_cases = [
        {
            **CASE,
            "case_id": 2,
            "test_comment": None,
            "reported_at": datetime(2022, 9, 9),
        },
        {
            **CASE,
            "case_id": 3,
            "test_comment": "lab",
            "reported_at": datetime(2022, 9, 8),
        },
        {"case_id": 4, "staff_id": 900, "test_date": TODAY},
    ]
    assert registers.register_tests(
        school_of(positive_cases=later_cases).positive_cases, out
    )[:2] == (1, 1)
    assert collect_sorted(registers.positive_register(spark, out).read()) == [
        (1, TODAY, None, 5, 2),
        (900, TODAY, None, 4, 4),
    ]


def test_late_arriving_case_does_not_overwrite_newer_comment(spark, school_of, out):
    reports = [
        {**CASE, "test_comment": "rapid"},
        {**CASE, "test_comment": "lab", "reported_at": datetime(2022, 9, 8)},
    ]
    for case_id in (2, 1):
        registers.register_tests(
            school_of(positive_cases=reports).positive_cases.where(
                f"case_id = {case_id}"
            ),
            out,
        )
    assert collect_sorted(registers.positive_register(spark, out).read()) == [
        (1, TODAY, "lab", 1, 2)
    ]


def test_reprocessing_one_case_preserves_outputs_of_other_cases(spark, school_of, out):
    full_trace = Trace(
        school_of(**make_classroom([1, 2]), positive_cases=[CASE, CASE]), NO_BUSES
    )
    corrected_school = school_of(**make_classroom([1, 3]), positive_cases=[CASE, CASE])
    for trace in (
        full_trace,
        Trace(
            corrected_school,
            NO_BUSES,
            corrected_school.positive_cases.where("case_id = 2"),
        ),
    ):
        run_contact_tracing(trace, out)
        publish_case_files(trace, out)
    rosters = [
        path.read_text().split()[1:]
        for path in sorted(Path(out, "case_files").glob("New*"))
    ]
    assert rosters == [["2,,,8,,"], ["3,,,8,,"]]
    assert collect_sorted(
        spark.read.csv(f"{out}/roster", header=True), "case_id", "student_id"
    ) == [("1", "2"), ("2", "3")]
    assert collect_sorted(
        spark.read.parquet(f"{out}/contacts"), "case_id", "student_id"
    ) == [(1, 2), (2, 3)]


@pytest.fixture
def families(school_of, frame):
    overseas_address = {"country_code": "NZ", "valid_flag": True}
    school = school_of(
        community=[
            {"id": 1, "preferred": 'Al "Ace"'},
            {"id": 2, "preferred": "Bea"},
            {
                "id": 10,
                "preferred": "Lee, Jr",
                "email": "Home@x.example ",
                "spouse_id": 11,
            },
            {
                "id": 11,
                "preferred": "Kim",
                "email": "",
                "occup_email": "home@x.example",
            },
            {
                "id": 30,
                "preferred": "Far",
                "email": "far@x.example",
                "address": overseas_address,
            },
            {
                "id": 40,
                "preferred": "Quiet",
                "email": None,
                "occup_email": "work@x.example",
            },
            {"id": 50, "preferred": " ", "email": "nameless@x.example"},
        ],
        student_contacts=[
            {"student_id": s, "linked_id": g}
            for s, g in ((1, 10), (2, 11), (3, 30), (4, 40), (5, 50))
        ],
    )
    return school, frame(
        "case_id bigint, student_id bigint", [(1, student) for student in range(1, 7)]
    )


def test_siblings_and_parents_share_one_message(families, out):
    shared_message = (1, "home@x.example", "Kim and Lee, Jr", 'Al "Ace" and Bea')
    exported = notifications.export_mail_merge(
        notifications.mail_merge(*families), out, folder_per_case=True
    )
    assert collect_sorted(exported) == [shared_message]
    assert list(Path(out).glob("*/case_id=1/*.csv"))
    with_overseas = notifications.mail_merge(*families, include_overseas=True)
    assert_same_rows(with_overseas, [shared_message, (1, "far@x.example", "Far", None)])


def test_unreachable_contacts_are_listed_with_reasons(families):
    reasons = collect_sorted(
        notifications.find_unreachable_contacts(*families),
        "student_id",
        "guardians",
        "reason",
    )
    assert reasons == [
        (3, 1, "overseas"),
        (4, 1, "no_email"),
        (5, 1, "no_name"),
        (6, 0, "no_guardian"),
    ]


def test_shared_room_exposure_is_limited_to_one_hop_and_corrections_apply(school_of):
    lessons = [
        ("8SCI", 2, "Lab"),
        ("9SCI", 2, "Lab"),
        ("9SCI", 2, "Annex"),
        ("ART", 2, "Annex"),
    ]
    lessons += [("8SCI", 3, " "), ("PE", 3, " "), ("8SCI", 4, "Lab")]
    corrections = {
        "extra_sessions": [
            {
                "class_code": "9SCI",
                "session_date": TODAY,
                "period_number": 2,
                "time_from": 60,
            }
        ],
        "removed_periods": [{"session_date": TODAY, "period_number": 4}] * 2,
    }
    school = school_of(
        student_classes=[{"student_id": 1}],
        timetable=[
            {"class_code": code, "period_number": period, "room": room}
            for code, period, room in lessons
        ],
        positive_cases=[{**CASE, **corrections}],
    )
    trace = Trace(school, NO_BUSES)
    assert collect_sorted(
        trace.exposed_sessions, "class_code", "period_number", "origin", "time_from"
    ) == [
        ("8SCI", 2, "own", to_seconds("9:00")),
        ("8SCI", 3, "own", to_seconds("9:00")),
        ("9SCI", 2, "shared_room", 60),
    ]
    assert collect_sorted(trace.changes, "action", "class_code") == [
        ("period_removed", "8SCI"),
        ("shared_room_added", "9SCI"),
    ]


def test_transmission_generations_and_clusters_span_classes(school_of):
    def make_case(student, weeks_ago):
        case_date = TODAY - timedelta(weeks=weeks_ago)
        return {
            "student_id": student,
            "contact_date": case_date,
            "test_date": case_date,
        }

    enrolments = [(1, "A"), (2, "A"), (4, "A"), (2, "B"), (3, "B")]
    school = school_of(
        timetable=[{"class_code": code} for code in "AB"],
        student_classes=[
            {"student_id": student, "class_code": code} for student, code in enrolments
        ],
        student_years=[{"student_id": student} for student in range(1, 5)],
        positive_cases=[
            make_case(3, 2),
            make_case(2, 3),
            make_case(1, 4),
            make_case(1, 4),
            make_case(4, 0),
            {"student_id": 4},
        ],
    )
    trace = Trace(school)
    generations = collect_sorted(
        outbreaks.compute_transmission_generations(trace).drop("student_id")
    )
    assert generations == [
        (1, 2, 3, 1),
        (2, 1, 3, 2),
        (3, 0, 3, 0),
        (4, 0, 4, 0),
        (5, 0, 5, 0),
    ]
    clusters = collect_sorted(
        outbreaks.find_outbreak_clusters(trace),
        "case_id",
        "cluster_id",
        "cases",
        "students",
    )
    assert clusters == [*((case_id, 1, 4, 3) for case_id in range(1, 5)), (5, 5, 1, 1)]


def test_queue_retries_withheld_cases_and_skips_closed_cases(
    spark, school_of, out, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    tomorrow = NOW + timedelta(days=1)
    late_files = [
        {**make_bus_file(1, 8), "campus": campus, "received_at": tomorrow}
        for campus in ("North", "South")
    ]
    school = school_of(
        **make_classroom([1, 2]),
        feed_files=[make_bus_file(1, 7), *late_files],
        positive_cases=[
            CASE,
            {**CASE, "campus": "South"},
            {**CASE, "reported_at": NOW + timedelta(days=2)},
        ],
    )
    traced_first = (1, "traced", 1, 1, None, 2, 0)
    waiting = (3, "waiting", None, None, None, 0, 0)
    withheld = (2, "withheld", 1, None, "2022-09-07", 0, 0)
    assert collect_sorted(process_case_queue(school, out, NOW)) == [
        traced_first,
        withheld,
        waiting,
    ]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(registers, "log_exposures", raise_interrupted)
        process_case_queue(school, out, tomorrow)
    traced_on_retry = (2, "traced", 1, 2, None, 3, 0)
    for _ in range(2):
        assert collect_sorted(process_case_queue(school, out, tomorrow)) == [
            traced_first,
            traced_on_retry,
            waiting,
        ]
    rosters = collect_sorted(
        spark.read.csv(f"{out}/roster", header=True, inferSchema=True),
        "batch",
        "case_id",
        "student_id",
    )
    assert rosters == [(1, 1, 2), (1, 1, 7), (2, 2, 2), (2, 2, 7), (2, 2, 8)]
    assert collect_sorted(
        registers.exposure_log(spark, out).read(), "student_id", "added_in_run"
    ) == [(2, 1), (7, 1), (8, 2)]


def test_queue_runs_bus_ingestion_class_tracing_and_registration_concurrently(
    school_of, out, monkeypatch
):
    steps = [
        (FeedStore, "take_in"),
        (sessions, "case_sessions"),
        (registers, "register_tests"),
    ]
    start_barrier = Barrier(len(steps), timeout=120)

    def with_barrier(step):
        def wrapper(*args):
            start_barrier.wait()
            return step(*args)

        return wrapper

    for target, name in steps:
        monkeypatch.setattr(target, name, with_barrier(getattr(target, name)))
    school = school_of(
        **make_classroom([1, 2]),
        feed_files=[make_bus_file(1, 7)],
        positive_cases=[CASE],
    )
    assert collect_sorted(process_case_queue(school, out, NOW)) == [
        (1, "traced", 1, 1, None, 2, 0)
    ]
