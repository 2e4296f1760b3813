"""Outbreak analysis: secondary attack rates, transmission generations, clusters and weekly contact reach."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cohortflow.functions.logic import present
from cohortflow.functions.text import has_text
from cohortflow.operators.graph import connected_components, find_nearest_sources
from cohortflow.operators.joins import MEMBERS_PER_BLOCK, salted_join
from cohortflow.plans.attendance.absences import SKETCH_PRECISION
from cohortflow.plans.people import enrolments_for_matching_years
from cohortflow.plans.tracing.trace import Trace
from cohortflow.sources.schemas import (
    CLASS_KEY,
    ENROLMENT_KEY,
    SEMESTER_KEY,
    TIMETABLE_SLOT_KEY,
)
from cohortflow.sources.school import School
from cohortflow.workspace import materialize, materialize_as_table

# Inclusive range of days after a contact in which a positive test may be attributed to it.
INCUBATION_DAYS = (1, 10)

_STUDENT_TEST_KEY = ["student_id", "test_date"]


def _within_incubation_period() -> Column:
    return F.datediff("test_date", "session_date").between(*INCUBATION_DAYS)


def _get_student_tests(cases: DataFrame) -> DataFrame:
    return cases.where(present(*_STUDENT_TEST_KEY)).select(
        F.col("case_id").alias("id"), *_STUDENT_TEST_KEY
    )


def compute_secondary_attack_rates(trace: Trace) -> DataFrame:
    """Compute the share of dated contacts who tested positive within the incubation period, per case and source."""
    tests = _get_student_tests(trace.school.positive_cases).drop("id").distinct()
    return (
        trace.contacts.where(present("session_date"))
        .join(tests, "student_id", "left")
        .groupBy("case_id", "source", "student_id")
        .agg(F.bool_or(_within_incubation_period()).alias("positive"))
        .groupBy("case_id", "source")
        .agg(F.count("*").alias("contacts"), F.count_if("positive").alias("positives"))
        .withColumn("attack_rate", F.col("positives") / F.col("contacts"))
    )


def build_transmission_edges(trace: Trace) -> DataFrame:
    """Link each student case (`src`) to later cases (`dst`) met in class or on a bus within the incubation period."""
    tests = _get_student_tests(trace.requests)
    contact_columns = ["case_id", "student_id", "session_date"]
    contacts = trace.classroom_contacts.select(*contact_columns).union(
        trace.bus_contacts.select(*contact_columns)
    )
    return (
        contacts.join(tests, "student_id")
        .where(_within_incubation_period())
        .join(
            tests.select(
                F.col("id").alias("case_id"), F.col("test_date").alias("source_test")
            ),
            "case_id",
        )
        .where(F.col("source_test") < F.col("test_date"))
        .select(F.col("case_id").alias("src"), F.col("id").alias("dst"))
        .distinct()
    )


def compute_transmission_generations(trace: Trace) -> DataFrame:
    """Compute each student case's distance from the nearest index case (a case with no incoming edges)."""
    edges = materialize_as_table(build_transmission_edges(trace))
    in_degrees = edges.groupBy(F.col("dst").alias("id")).agg(
        F.count("*").alias("sources")
    )
    cases = materialize(
        _get_student_tests(trace.requests)
        .join(in_degrees, "id", "left")
        .fillna(0, ["sources"])
    )
    return cases.join(
        find_nearest_sources(cases.where(F.col("sources") == 0), edges), "id"
    ).select(
        F.col("id").alias("case_id"),
        "student_id",
        F.col("distance").alias("generation"),
        F.col("source").alias("index_case_id"),
        "sources",
    )


def find_outbreak_clusters(trace: Trace) -> DataFrame:
    """Group student cases into outbreaks by connected component. Duplicate reports of a test share one cluster."""
    tests = _get_student_tests(trace.requests)
    first_reports = tests.groupBy(*_STUDENT_TEST_KEY).agg(F.min("id").alias("src"))
    same_test_edges = salted_join(
        tests, first_reports, _STUDENT_TEST_KEY, spread_by=["id"]
    )
    components = connected_components(
        tests,
        build_transmission_edges(trace).union(same_test_edges.select("src", "id")),
    )
    members = materialize_as_table(tests.join(components, "id"))
    clusters = members.groupBy("component").agg(
        F.count("*").alias("cases"),
        F.count_distinct("student_id").alias("students"),
        F.min("test_date").alias("first_test"),
        F.max("test_date").alias("last_test"),
    )
    return salted_join(members, clusters, ["component"], spread_by=["id"]).select(
        F.col("id").alias("case_id"),
        F.col("component").alias("cluster_id"),
        *clusters.columns[1:]
    )


def approx_contact_reach(school: School) -> DataFrame:
    """Count weekly room-periods and estimate the number of distinct contacts, per student and semester.

    Enumerating contact pairs is quadratic in class size. Instead, one HyperLogLog sketch of students is built per
    class, and the sketches are merged by room-period, then by class, then by student.
    """
    room_slot_key = [*TIMETABLE_SLOT_KEY, "room"]
    student_key = ["student_id", *SEMESTER_KEY]
    rooms = (
        school.timetable.where(has_text("room"))
        .select(*room_slot_key, "class_code")
        .distinct()
    )
    enrolments = enrolments_for_matching_years(school, school.timetable).select(
        *ENROLMENT_KEY
    )
    sketch_union = F.hll_union_agg("sketch").alias("sketch")

    def group_by_student(class_rows: DataFrame) -> GroupedData:
        return salted_join(
            enrolments, class_rows, CLASS_KEY, spread_by=["student_id"]
        ).groupBy(*student_key)

    class_sketches = enrolments.groupBy(*CLASS_KEY).agg(
        F.hll_sketch_agg("student_id", SKETCH_PRECISION).alias("sketch")
    )
    room_sketches = (
        rooms.join(class_sketches, CLASS_KEY).groupBy(*room_slot_key).agg(sketch_union)
    )
    # Salt the join: a placeholder room is a hot key shared by any number of classes, each receiving its sketch.
    class_room_sketches = salted_join(
        rooms,
        room_sketches,
        room_slot_key,
        spread_by=["class_code"],
        rows_per_slice=MEMBERS_PER_BLOCK,
    )
    contact_sketches = class_room_sketches.groupBy(*CLASS_KEY).agg(sketch_union)
    room_slot_counts = group_by_student(rooms).agg(
        F.count_distinct("day_number", "period_number", "room").alias("places")
    )
    reach = group_by_student(contact_sketches).agg(
        (F.hll_sketch_estimate(F.hll_union_agg("sketch")) - 1).alias("reach")
    )
    return room_slot_counts.join(reach, student_key)
