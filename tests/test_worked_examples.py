"""Check jobs on small synthetic tables against results calculated by hand from each job's rules."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from math import sqrt

from cohortflow.plans.academic import grades, predictors, results
from cohortflow.plans.attendance import missed
from cohortflow.plans.tracing import notifications, outbreaks
from cohortflow.plans.tracing.trace import Trace, TracingSettings
from tests.builders import TODAY, to_seconds
from tests.comparison import assert_same_rows, collect_sorted

CRITERIA = {"criteria": ["Knowing", "Inquiring"], "faculty_heading": "Sciences"}
IN_SESSION = {
    "kind": "calendar",
    "entry_date": date(2022, 8, 15),
    "calendar_type": "T_D2",
}
WEDNESDAYS = [date(2022, 8, day) for day in (17, 24, 31)]


def students(*ids, **year_fields):
    return {
        "community": [{"id": s} for s in ids],
        "student_years": [{"student_id": s, **year_fields} for s in ids],
    }


def test_criteria_start_at_area_six_or_one_depending_on_assessment_code(school_of):
    codes = {"A": "$myp ", "B": "$MYPCriteria", "C": "$DPX", "D": " "}
    areas = [
        ("A", 5),
        ("A", 6),
        ("A", 7),
        ("A", 8),
        ("B", 0),
        ("B", 2),
        ("B", 2),
        ("C", 1),
        ("D", 1),
    ]
    school = school_of(
        subject_classes=[
            {"class_code": name, "assessment_code": code, **CRITERIA}
            for name, code in codes.items()
        ],
        student_results=[
            {"student_id": 1, "class_code": name, "area_seq": area}
            for name, area in areas
        ],
    )
    assert collect_sorted(
        results.assessment_criteria(school).drop("file_year", "file_semester")
    ) == [
        ("A", 5, "Sciences", None, None),
        ("A", 6, "Sciences", None, "Knowing"),
        ("A", 7, "Sciences", None, "Inquiring"),
        ("A", 8, "Sciences", None, None),
        ("B", 0, "Sciences", None, None),
        ("B", 2, "Sciences", None, "Inquiring"),
        ("C", 1, None, "Sciences", None),
    ]


def test_detailed_results_include_student_teacher_and_criterion(school_of):
    school = school_of(
        community=[
            {"id": 1, "given1": "Alexandra"},
            {"id": 900, "title": "Dr", "preferred": "Sam"},
        ],
        student_years=[{"student_id": 1}],
        subject_classes=[{"staff_id": 900, **CRITERIA}],
        student_classes=[{"student_id": 1}],
        student_results=[{"student_id": 1, "area_seq": 7, "result": "B"}],
    )
    columns = [
        "given1",
        "school_level",
        "staff_title",
        "staff_preferred",
        "myp_heading",
        "criteria_text",
        "result",
    ]
    rows = collect_sorted(results.assessment_results(school, detailed=True), *columns)
    assert rows == [("Alexandra", "Middle", "Dr", "Sam", "Sciences", "Inquiring", "B")]


def test_result_exclusion_uses_first_matching_reason(school_of):
    marks = [
        {"class_code": "PIANO", "result": "abs "},
        {"class_code": "PIANO", "result": "A", "heading": None},
        {"class_code": "PIANO", "result": "A", "result_type": "Instrument"},
        {"result": "U", "heading": "community service hours"},
        {"result": "U"},
        {"result": "U", "result_type": "0-7"},
        {"result": "A"},
    ]
    school = school_of(
        **students(1, 2),
        subject_classes=[{}, {"class_code": "PIANO", "learning_area_code": "MT"}],
        student_classes=[
            {"student_id": 1},
            {"student_id": 2},
            {"student_id": 1, "class_code": "PIANO"},
        ],
        student_results=[{"student_id": 1, **mark} for mark in marks],
    )
    assert collect_sorted(
        results.result_screening(school).drop("file_year", "file_semester")
    ) == [
        ("8SCI", "no_result", 1, 1),
        ("8SCI", "not_academic", 1, 1),
        ("8SCI", "ungraded", 1, 1),
        ("8SCI", "usable", 2, 1),
        ("PIANO", "incomplete", 1, 1),
        ("PIANO", "music", 1, 1),
        ("PIANO", "no_result", 1, 1),
    ]


def test_duplicate_enrolment_counts_grades_twice(school_of):
    marks = [
        {"result": "A+"},
        {"result": "C", "class_code": "8ART"},
        {"result": "E-", "heading": "exam grade "},
        {"result": "Meets", "result_type": "$Attribute"},
        {"result": "?"},
    ]
    school = school_of(
        **students(1),
        subject_classes=[{}, {"class_code": "8ART"}],
        student_classes=[{"student_id": 1}] * 2
        + [{"student_id": 1, "class_code": "8ART"}],
        student_results=[{"student_id": 1, **mark} for mark in marks],
    )
    assert_same_rows(
        grades.semester_grades(school), [(1, 2022, 2, 8, 3, 2, (100 + 100 + 50) / 3)]
    )


def test_progress_score_is_centred_by_own_level_and_scaled_by_merged_level(school_of):
    def make_row(student, national_score, percentile):
        progress_test = {
            "test_level": "Maths 8",
            "date_complete": datetime(2022, 3, 1),
            "percentile": Decimal(percentile),
        }
        national_tests = (
            [{"year_level": 7, "scaled_score": Decimal(national_score)}]
            if national_score
            else []
        )
        return {
            "student_id": student,
            "national_tests": national_tests,
            "progress_tests": [progress_test],
        }

    # The progress mean is 40, so the deviations are -30, -10 and 40. The first two belong to test level 7.
    scores = predictors.composite_scores(
        school_of(
            student_years=[
                make_row(1, 400, 10),
                make_row(2, 600, 30),
                make_row(3, None, 80),
            ]
        )
    )
    first_z = -30 / sqrt(500)
    second_z = -10 / sqrt(500)
    assert_same_rows(
        scores.select(
            "student_id", "test_level", "national_z", "progress_z", "composite_z"
        ),
        [
            (1, 7, -1.0, first_z, (first_z - 1) / 2),
            (2, 7, 1.0, second_z, (second_z + 1) / 2),
            (3, 8, None, 1.0, 1.0),
        ],
    )


def test_numeracy_predicts_mathematics(school_of):
    maths = {"file_semester": 1, "class_code": "8MAT"}
    points = {1: (400, "NYE"), 2: (500, "HC"), 3: (600, "HC")}
    tests = [
        {"domain": "numeracy ", "scaled_score": Decimal(score)}
        for score, _ in points.values()
    ]
    school = school_of(
        community=[{"id": student} for student in points],
        student_years=[
            {"student_id": student, "national_tests": [test]}
            for student, test in zip(points, tests)
        ],
        subject_classes=[{**maths, "learning_area_code": "ma"}],
        student_classes=[{**maths, "student_id": student} for student in points],
        student_results=[
            {**maths, "student_id": student, "result_type": "OHCCDNYE", "result": mark}
            for student, (_, mark) in points.items()
        ],
    )
    assert_same_rows(
        predictors.learning_area_models(school, TODAY),
        [("Numeracy", 8, 3, -137.5, 0.375, sqrt(3) / 2)],
    )


def test_missed_lessons_account_for_late_enrolment_leaving_date_and_late_sign_in(
    school_of,
):
    def make_event(student, week, event_type, time=None):
        time_fields = {
            "event_date": WEDNESDAYS[week],
            "event_time": time and to_seconds(time),
        }
        return {"student_id": student, "event_type": event_type, **time_fields}

    school = school_of(
        school_diary=[IN_SESSION],
        timetable=[
            {},
            {},
            {
                "period_number": 5,
                "time_from": to_seconds("13:00"),
                "time_to": to_seconds("14:00"),
            },
        ],
        student_years=[
            {"student_id": 1},
            {"student_id": 2, "leaving_date": WEDNESDAYS[0]},
            {"student_id": 3},
        ],
        student_classes=[
            {"student_id": 1, "start_date": datetime(2022, 8, 24, 15)},
            *[{"student_id": 2}] * 2,
        ]
        + [{"student_id": 3, "stop_date": datetime(2022, 8, 31, 15)}],
        absence_events=[
            *(make_event(1, week, "AllDayAbsence") for week in range(3)),
            make_event(1, 2, "SickBay"),
            make_event(3, 0, "SignIn", "9:00"),
            make_event(3, 1, "SignOut", "14:01"),
        ],
    )
    actual = missed.missed_lessons(school, TODAY)
    assert collect_sorted(
        actual, "student_id", "due", "missed", "missed_rate", "last_missed"
    ) == [
        (1, 4, 2, 0.5, WEDNESDAYS[1]),
        (2, 2, 0, 0.0, None),
        (3, 4, 1, 0.25, WEDNESDAYS[0]),
    ]


def test_roster_contact_details_and_attack_rate_for_single_case(school_of):
    days_to_test = {2: 10, 3: 11, 4: 0}
    school = school_of(
        community=[{"id": 2, "preferred": "Bea", "surname": "Two"}],
        student_years=[
            {"student_id": 2, "house": "Oak", "tutor": "8A_x_y"},
            {"student_id": 3},
            {"student_id": 4},
        ],
        subject_classes=[{}],
        student_classes=[{"student_id": student} for student in (1, 2, 3, 4)],
        timetable=[{"room": "Lab"}],
        positive_cases=[
            {"student_id": 1, "contact_date": TODAY, "extra_student_ids": [99]}
        ]
        + [
            {"student_id": student, "test_date": TODAY + timedelta(days=days)}
            for student, days in days_to_test.items()
        ]
        * 2,
    )
    trace = Trace(school, TracingSettings(trace_buses=False)).settle()
    assert collect_sorted(notifications.roster(school, trace.students)) == [
        (1, 2, "Bea", "Two", 8, "Oak", "8A"),
        *((1, student, None, None, 8, None, None) for student in (3, 4)),
        (1, 99, None, None, None, None, None),
    ]
    columns = [
        "student_id",
        "source",
        "day_name",
        "origin",
        "room",
        "staff_id",
        "time_from",
        "description",
    ]
    assert collect_sorted(
        trace.contact_details.where("student_id IN (2, 99)"), *columns
    ) == [
        (2, "class", "Wednesday", "own", "Lab", 900, to_seconds("9:00"), "Science"),
        (99, "manual", *[None] * 6),
    ]
    assert_same_rows(
        outbreaks.compute_secondary_attack_rates(trace), [(1, "class", 3, 1, 1 / 3)]
    )
