"""Derive exposed class sessions and classroom contacts from validated cases.

All cases are traced in one batch, with `case_id` carried on every row.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.dates import (
    active_as_of,
    semester_number,
    timetable_day,
    seconds_to_minutes,
)
from cohortflow.functions.logic import is_true, present, nullify_placeholder_id
from cohortflow.functions.text import code_like, has_text, code_in
from cohortflow.operators.bloom import possibly_among
from cohortflow.operators.changes import apply_overrides
from cohortflow.operators.joins import (
    MEMBERS_PER_BLOCK,
    find_colocated_occupants,
    join_on_nullable_key,
    salted_join,
)
from cohortflow.plans.attendance.absences import (
    ALL_DAY,
    SIGN_IN,
    SIGN_OUT,
    is_event,
    filter_active_events,
)
from cohortflow.plans.people import EXTERNAL, LEFT_SCHOOL, class_memberships
from cohortflow.plans.tracing.cases import Period, explode_contact_dates
from cohortflow.sources.schemas import (
    CLASS_KEY,
    SEMESTER_KEY,
    STUDENT_YEAR_KEY,
    TIMETABLE_DAY_KEY,
    TIMETABLE_SLOT_KEY,
)
from cohortflow.sources.school import School

SESSION_KEY = ["case_id", "session_date", "class_code", "period_number"]

# Origins of an exposed session, in order of precedence.
ORIGINS = ["own", "shared_room", "manual"]

# Up to this year level, the timetable is too imprecise to exclude a student based on sign-in or sign-out times.
LAST_JUNIOR_LEVEL = 6

# Year 12 students are timetabled for focused study but don't spend it together.
PRIVATE_STUDY_LEVEL = 12
PRIVATE_STUDY_CLASS_PATTERN = "%foc%stud%"


class TracingRecords(NamedTuple):
    """Source tables filtered to the date range being traced."""

    classes: DataFrame
    timetable: DataFrame
    student_years: DataFrame
    enrolments: DataFrame
    movements: DataFrame


def load_tracing_records(school: School, period: Period) -> TracingRecords:
    """Filter the source tables to the traced semesters, using predicates that can be pushed down to the scans.

    `movements` has one row per student and day. Any one qualifying event marks a student as on site, so only the
    day's first sign-in and last sign-out are needed.
    """
    in_years = F.col("file_year").isin(
        sorted({semester // 2 for semester in period.semesters})
    )
    file_semesters = sorted({semester % 2 + 1 for semester in period.semesters})
    in_semesters = (
        in_years
        & F.col("file_semester").isin(file_semesters)
        & semester_number().isin(period.semesters)
    )
    in_period = F.col("event_date").between(
        period.first, period.last
    ) & semester_number("event_date").isin(period.semesters)

    event_minute = seconds_to_minutes("event_time")
    movements = (
        filter_active_events(school.absence_events)
        .where(in_period & is_event(ALL_DAY, SIGN_IN, SIGN_OUT))
        .groupBy(
            F.col("student_id").alias("id"), F.col("event_date").alias("session_date")
        )
        .agg(
            F.bool_or(~is_event(ALL_DAY)).alias("signed"),
            F.min(F.when(is_event(SIGN_IN), event_minute)).alias("signed_in"),
            F.max(F.when(is_event(SIGN_OUT), event_minute)).alias("signed_out"),
        )
    )
    return TracingRecords(
        classes=school.subject_classes.where(in_semesters),
        timetable=school.timetable.where(in_semesters),
        student_years=school.student_years.where(in_years).select(
            *STUDENT_YEAR_KEY, "year_level", "status"
        ),
        enrolments=school.student_classes.where(in_semesters),
        movements=movements,
    )


def _members(
    records: TracingRecords, filter_df: DataFrame, key: list[str]
) -> DataFrame:
    """Return one row per student and class, with student-year details, for enrolments matching `filter_df` on `key`."""
    memberships = class_memberships(
        records.enrolments.join(filter_df.select(*key), key, "left_semi")
    )
    return memberships.join(records.student_years, STUDENT_YEAR_KEY, "left")


def _filter_on_site(
    student_sessions: DataFrame, records: TracingRecords, year_level: str
) -> DataFrame:
    """Drop student-sessions ruled out by that day's absence events. Attending part of a period counts as contact."""
    is_on_site = (
        F.isnull("signed")
        | (F.col("signed") & (F.col(year_level) <= LAST_JUNIOR_LEVEL))
        | (F.col("signed_in") <= seconds_to_minutes("time_to"))
        | (F.col("signed_out") >= seconds_to_minutes("time_from"))
    )
    with_movements = join_on_nullable_key(
        student_sessions,
        "student_id",
        records.movements,
        SESSION_KEY,
        same=["session_date"],
    )
    return with_movements.where(is_on_site)


def case_sessions(records: TracingRecords, validated_cases: DataFrame) -> DataFrame:
    """Return dated timetable rows for each case's student, teacher or year level. Students must have been on site."""
    case_days = explode_contact_dates(validated_cases).withColumns(
        timetable_day("session_date")
    )
    day_key = ["case_id", "session_date", *TIMETABLE_DAY_KEY]

    def select_case_days(case_type: str, *columns: str | Column) -> DataFrame:
        return case_days.where(F.col("subject") == case_type).select(*day_key, *columns)

    student_id = F.col("infected_id").alias("student_id")
    infected_ids = validated_cases.select(student_id)
    # Few students are cases, so prune enrolments with a Bloom filter before the shuffle.
    records = records._replace(
        enrolments=possibly_among(records.enrolments, infected_ids, ["student_id"])
    )
    student_classes = (
        select_case_days("student", student_id)
        .join(
            _members(records, infected_ids, ["student_id"]),
            ["student_id", *SEMESTER_KEY],
        )
        .where(active_as_of("stop_day", "session_date"))
    )
    teacher_id = F.explode(
        F.array_distinct(
            F.array(
                nullify_placeholder_id("staff_id"),
                nullify_placeholder_id("second_staff_id"),
            )
        )
    )
    staff_classes = select_case_days("staff", "staff_id").join(
        records.classes.select(*CLASS_KEY, teacher_id.alias("staff_id")),
        ["staff_id", *SEMESTER_KEY],
    )
    year_level_classes = select_case_days(
        "year_level", "campus", F.col("year_level").alias("normal_year_level")
    ).join(records.classes, ["campus", "normal_year_level", *SEMESTER_KEY])
    # Staff and year-level cases have no student ID, so absence events never filter out their sessions.
    non_student_classes = staff_classes.select(*day_key, "class_code").union(
        year_level_classes.select(*day_key, "class_code")
    )
    classes = student_classes.unionByName(non_student_classes, allowMissingColumns=True)
    scheduled_sessions = classes.join(
        records.timetable, [*TIMETABLE_DAY_KEY, "class_code"]
    )
    return _filter_on_site(scheduled_sessions, records, "year_level").select(
        *day_key,
        "timetable_seq",
        "class_code",
        "period_number",
        "room",
        "staff_id",
        "time_from",
        "time_to"
    )


def collected_sessions(
    records: TracingRecords, validated_cases: DataFrame, own_sessions: DataFrame
) -> DataFrame:
    """Combine each case's own sessions, sessions of other classes in the same room, and manually added sessions.

    Sessions in a period that the request excludes are retained and flagged as `removed` for auditing.
    """

    def tag_origin(sessions: DataFrame, origin: str) -> DataFrame:
        return sessions.select(
            *SESSION_KEY,
            "time_from",
            "time_to",
            F.lit(ORIGINS.index(origin)).alias("precedence")
        )

    room_slot_key = [*TIMETABLE_SLOT_KEY, "room"]
    rooms = own_sessions.where(has_text("room")).select(
        "case_id", "session_date", *room_slot_key, F.col("class_code").alias("own")
    )
    shared_room_sessions = find_colocated_occupants(
        rooms, records.timetable, room_slot_key, "class_code"
    ).where(F.col("class_code") != F.col("own"))
    manual_sessions = validated_cases.where(F.isnull("problem")).select(
        "case_id", F.inline("extra_sessions")
    )
    with_overrides = apply_overrides(
        tag_origin(own_sessions, "own").union(
            tag_origin(shared_room_sessions, "shared_room")
        ),
        additions=tag_origin(manual_sessions.where(present(*SESSION_KEY)), "manual"),
        removals=validated_cases.select("case_id", F.inline("removed_periods")),
    )
    return with_overrides.groupBy(*SESSION_KEY, "removed").agg(
        F.get(F.lit(ORIGINS), F.min("precedence")).alias("origin"),
        F.min("time_from").alias("time_from"),
        F.max("time_to").alias("time_to"),
    )


def add_session_details(
    records: TracingRecords, exposed_sessions: DataFrame
) -> DataFrame:
    """Add each session's class description, room and teacher, taking the minimum room and staff ID if several match."""
    lesson_key = [*TIMETABLE_SLOT_KEY, "class_code"]
    lessons = records.timetable.groupBy(*lesson_key).agg(
        F.min(F.when(has_text("room"), F.col("room"))).alias("room"),
        F.min(nullify_placeholder_id("staff_id")).alias("staff_id"),
    )
    return (
        exposed_sessions.withColumns(timetable_day("session_date"))
        .join(lessons, lesson_key, "left")
        .join(
            records.classes.select(*CLASS_KEY, "description", "normal_year_level"),
            CLASS_KEY,
            "left",
        )
        .select(
            *exposed_sessions.columns,
            "room",
            "staff_id",
            "description",
            "normal_year_level"
        )
    )


def classroom_contacts(
    records: TracingRecords,
    validated_cases: DataFrame,
    exposed_sessions: DataFrame,
    junior_rule_by_case: bool = False,
) -> DataFrame:
    """Return the students who were enrolled and on site in each exposed session, excluding the infected student.

    With `junior_rule_by_case`, the infected student's year level, rather than each contact's, determines whether
    sign-in and sign-out times are used.
    """
    is_private_study = code_like("description", PRIVATE_STUDY_CLASS_PATTERN).alias(
        "private_study"
    )
    dated_sessions = exposed_sessions.withColumns(timetable_day("session_date"))
    sessions = dated_sessions.join(
        validated_cases.select("case_id", "infected_id"), "case_id"
    ).join(records.classes.select(*CLASS_KEY, is_private_study), CLASS_KEY, "left")
    if junior_rule_by_case:
        year_levels = records.student_years.select(
            *STUDENT_YEAR_KEY, "year_level"
        ).toDF("id", "file_year", "case_level")
        sessions = join_on_nullable_key(
            sessions,
            "infected_id",
            year_levels,
            spread_by=SESSION_KEY,
            same=["file_year"],
        )

    class_members = _members(records, dated_sessions, CLASS_KEY).where(
        ~code_in("status", LEFT_SCHOOL, EXTERNAL)
    )
    # Salt the join to limit skew: a class shared by many cases fans out to one row per session and student.
    student_sessions = (
        salted_join(
            sessions,
            class_members,
            CLASS_KEY,
            SESSION_KEY,
            rows_per_slice=MEMBERS_PER_BLOCK,
            counted_in=dated_sessions,
        )
        .where(
            active_as_of("stop_day", "session_date")
            & ~F.col("student_id").eqNullSafe(F.col("infected_id"))
        )
        .where(
            ~is_true(
                F.col("private_study") & (F.col("year_level") == PRIVATE_STUDY_LEVEL)
            )
        )
    )
    on_site = _filter_on_site(
        student_sessions, records, "case_level" if junior_rule_by_case else "year_level"
    )
    return on_site.select(*SESSION_KEY, "student_id", "year_level")
