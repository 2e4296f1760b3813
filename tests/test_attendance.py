from datetime import date

import pytest

from cohortflow.plans.attendance import absences
from tests.builders import NOW, TODAY, to_seconds
from tests.comparison import collect_sorted

DOUBLE_LESSON = {
    "timetable": [
        {
            "period_number": 2,
            "time_from": to_seconds("9:00"),
            "time_to": to_seconds("9:45"),
        },
        {
            "period_number": 3,
            "time_from": to_seconds("9:45"),
            "time_to": to_seconds("10:30:59"),
        },
    ],
    "subject_classes": [{}],
    "student_classes": [{"student_id": 1}],
}


def make_calendar_entry(entry_date, calendar_type):
    return {
        "kind": "calendar",
        "entry_date": entry_date,
        "calendar_type": calendar_type,
    }


def test_presence_requires_attending_full_period(school_of):
    cases = {
        "no events": ([], 1),
        "early": ([("SignIn", "8:59:59")], 1),
        "late": ([("signin ", "9:00")], 0),
        "leaves at the bell": ([("ExpectedOut", "10:00")], 0),
        "leaves after it": ([("SignOut", "10:00:01")], 1),
        "away": ([("AllDayAbsence", None)], 0),
        "one harmless event": ([("AllDayAbsence", None), ("SickBay", "9:30")], 1),
        "untimed": ([("SignOut", None)], 1),
        "undirected": ([("ExcursionOutIn", "9:30")], 1),
    }
    school = school_of(
        timetable=[{"class_code": name} for name in [*cases, "empty"]],
        student_classes=[
            {"student_id": student, "class_code": name}
            for student, name in enumerate(cases)
        ]
        * 2,
        absence_events=[
            {
                "student_id": student,
                "event_type": event_type,
                "event_time": time and to_seconds(time),
            }
            for student, (events, _) in enumerate(cases.values())
            for event_type, time in events
        ],
    )
    counts = {
        row.class_code: (row.enrolled, row.present)
        for row in absences.session_presence(school, NOW).collect()
    }
    assert counts == {
        "empty": (0, 0),
        **{name: (1, present) for name, (_, present) in cases.items()},
    }


def test_absences_count_on_school_days_only(school_of):
    absence_dates = [
        date(2022, 8, 30),
        date(2022, 9, 2),
        date(2022, 9, 3),
        date(2022, 9, 6),
        TODAY,
        TODAY,
    ]
    calendar_types = {
        date(2022, 8, 29): "T_D1",
        date(2022, 9, 5): "H_D0",
        date(2022, 9, 6): "T_D2",
    }
    school = school_of(
        school_diary=[
            make_calendar_entry(day, calendar_type)
            for day, calendar_type in calendar_types.items()
        ],
        student_years=[
            {"student_id": 1},
            {"student_id": 2, "leaving_date": date(2022, 8, 30)},
            {"student_id": 3, "campus": "Unopened"},
        ],
        absence_events=[
            {"student_id": 1, "event_type": "AllDayAbsence", "event_date": day}
            for day in absence_dates
        ]
        + [
            {
                "student_id": student,
                "event_type": "SignIn",
                "event_date": absence_dates[0],
            }
            for student in (1, 2)
        ],
    )
    rates = collect_sorted(absences.attendance_rates(school, TODAY).drop("campus"))
    assert rates == [(1, 7, 4, 0, 3 / 7), (2, 2, 0, 1, 1.0), (3, 0, 0, 0, None)]
    assert collect_sorted(absences.absence_spells(school, TODAY)) == [
        (1, "North", date(2022, 9, 2), TODAY, 3, True)
    ]


def test_version_chains_resolve_to_live_superseded_broken_or_loop(school_of):
    successors = [None, 1, 2, 99, 5, 5]
    events = [
        {"student_id": 1, "event_type": "SignIn", "superseded_by_seq": successor}
        for successor in successors
    ]
    assert collect_sorted(
        absences.resolve_absence_versions(
            school_of(absence_events=events).absence_events
        )
    ) == [
        (1, "live", 1, "SignIn", 0),
        (2, "superseded", 1, "SignIn", 1),
        (3, "superseded", 1, "SignIn", 2),
        (4, "broken", None, None, None),
        (5, "loop", None, None, None),
        (6, "loop", None, None, None),
    ]
