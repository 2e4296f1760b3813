from datetime import date, datetime

import pytest

from cohortflow.plans.lms import seats
from cohortflow.table_functions import register_enrollment_function
from tests.comparison import assert_same_rows, physical_plan

MORNING = datetime(2022, 9, 1)
EVENING = datetime(2022, 9, 1, 18)


@pytest.fixture
def school(school_of):
    stop_dates = [
        (1, MORNING),
        (1, MORNING),
        (1, EVENING),
        (2, MORNING),
        (3, None),
        (3, None),
    ]
    return school_of(
        community=[
            {"id": student, "occup_email": f"{student}@school.example"}
            for student in (1, 2, 3, 3)
        ],
        student_years=[{"student_id": student} for student in (1, 2, 3)],
        subject_classes=[{}],
        student_classes=[
            {"student_id": student, "stop_date": stop_date}
            for student, stop_date in stop_dates
        ],
    )


def test_lateral_enrollment_function_uses_broadcast_join(
    spark, school, frame, no_automatic_broadcasts
):
    register_enrollment_function(school)
    frame(
        "y int, s int, moment timestamp_ntz", [(2022, 2, MORNING)]
    ).createOrReplaceTempView("asked")
    result_df = spark.sql(
        "SELECT user_id, enrollment_status FROM asked, LATERAL lms_enrollments(y, s, asked.moment)"
    )
    assert_same_rows(
        result_df, [(1, "Active"), (1, "Deleted"), (2, "Deleted"), (3, "Active")]
    )
    assert "BroadcastHashJoin [file_year" in physical_plan(result_df)


def test_seats_are_counted_without_shuffling_monthly_enrolments(school, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    seats_df = seats.monthly_seats(school)
    active_by_month = {7: 3, 8: 3, 9: 2, 10: 1, 11: 1, 12: 1}
    assert_same_rows(
        seats_df,
        [
            (date(2022, month, 1), "Student", n, 3 - n, n, 1)
            for month, n in active_by_month.items()
        ],
    )
    plan_lines = seats_df._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not [
        line
        for line in plan_lines
        if "Exchange hashpartitioning" in line and "course_id" in line
    ]
