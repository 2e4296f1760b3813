"""Parent-teacher interview reports: contact numbers per slot and finish times per teacher."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.dates import minute_of_day, add_minutes, twelve_hour_label
from cohortflow.functions.logic import present, nullify_placeholder_id
from cohortflow.functions.text import MAX_INT_DIGITS, whole_number
from cohortflow.operators.joins import join_on_nullable_key
from cohortflow.plans.people import is_living, person_details, tutor_group, with_person
from cohortflow.sources.feeds import validate_lines, read_data_lines
from cohortflow.sources.school import School
from cohortflow.workspace import materialize

CALL_FEED = "call"
CALL_FIELDS = ["student_id", "contact_id", "phone_number", "priority"]

# The interview schedule has 34 slots of 8 minutes from 15:30. Start times are in minutes since midnight.
SLOT_MINUTES = 8
SLOT_START_MINUTES = [15 * 60 + 30 + SLOT_MINUTES * slot for slot in range(34)]

_SLOT_KEY = ["slot_seq", "staff_id"]
_NAMES = ["preferred", "surname"]


def parse_call_priorities(files: DataFrame) -> DataFrame:
    """Parse the tab-separated phone lists into typed fields for `accepted` lines and `raw_line` for rejected ones."""
    lines = read_data_lines(files, CALL_FEED).withColumn(
        "cells", F.split("line", "\t", len(CALL_FIELDS))
    )
    student, contact, phone, priority = (
        F.get("cells", index) for index in range(len(CALL_FIELDS))
    )
    fields = {
        "student_id": whole_number(student),
        "contact_id": whole_number(contact),
        "phone_number": F.when(phone != "", phone),
        "priority": whole_number(
            F.trim(F.replace(priority, F.lit("\t"))), MAX_INT_DIGITS
        ),
    }
    return validate_lines(lines, fields, present(*fields))


def _with_attendees(slots: DataFrame, community: DataFrame) -> DataFrame:
    """Add the names of the student, the contact (if living) and the contact's spouse (if both are living)."""
    living_people = community.where(is_living())
    name_columns = ["title", *_NAMES]
    contacts = living_people.select(
        "id",
        F.col("id").alias("living_contact_id"),
        nullify_placeholder_id("spouse_id").alias("married_to"),
        *(F.col(name).alias(f"contact_{name}") for name in name_columns),
    )
    couples = join_on_nullable_key(
        contacts,
        "married_to",
        person_details(living_people, "spouse", "id", *name_columns),
        ["id"],
    )
    student_slots = with_person(
        slots, community, "student", ["given1", "surname"], _SLOT_KEY
    )
    return join_on_nullable_key(student_slots, "contact_id", couples, _SLOT_KEY)


def interview_contact_numbers(school: School) -> DataFrame:
    """Return each slot with family details and the contact's priority 1 phone numbers, falling back to the spouse's."""
    tutors = school.student_years.select(
        F.col("student_id").alias("id"), "file_year", tutor_group().alias("tutor_group")
    )
    relationships = school.student_contacts.select(
        "student_id", "linked_id", "relationship"
    ).distinct()
    primary_phones = parse_call_priorities(school.feed_files).where(
        F.col("priority") == 1
    )
    phones = materialize(
        primary_phones.select("student_id", "contact_id", "phone_number").distinct()
    )

    slots = with_person(
        school.interview_slots, school.community, "staff", _NAMES, _SLOT_KEY
    )
    slots = join_on_nullable_key(
        slots, "student_id", tutors, _SLOT_KEY, same=["file_year"]
    )
    slots = _with_attendees(slots, school.community)
    for join_key, lookup, output_column in (
        ("contact_id", relationships, "contact_relationship"),
        ("living_contact_id", phones, "contact_phone"),
        ("spouse_id", relationships, "spouse_relationship"),
        ("spouse_id", phones, "spouse_phone"),
    ):
        slots = join_on_nullable_key(
            slots,
            join_key,
            lookup.toDF("student_id", "id", output_column),
            _SLOT_KEY,
            same=["student_id"],
        )

    def build_relationship_column(role: str) -> Column:
        relationship = F.coalesce(f"{role}_relationship", F.lit("No relationship"))
        return F.when(F.isnotnull(f"{role}_id"), relationship).alias(
            f"{role}_relationship"
        )

    return slots.select(
        "file_year",
        "cycle_code",
        "session_date",
        "description",
        "time_start",
        "staff_id",
        "staff_preferred",
        "staff_surname",
        "available_flag",
        "student_id",
        "student_given1",
        "student_surname",
        "tutor_group",
        "contact_id",
        "contact_preferred",
        "contact_surname",
        build_relationship_column("contact"),
        "spouse_id",
        "spouse_preferred",
        "spouse_surname",
        build_relationship_column("spouse"),
        F.coalesce("contact_phone", "spouse_phone").alias("phone_number"),
    ).distinct()


def _slot_name(minute: int) -> str:
    hour = minute // 60
    return f"slot_{(hour + 11) % 12 + 1:02d}{minute % 60:02d}_{'am' if hour < 12 else 'pm'}"


def interview_finish_times(
    school: School, cycle_code: str, session_date: date
) -> DataFrame:
    """Pivot a session's bookings to one row per teacher and one column per slot, ordered by finish time.

    Bookings with a null in any part of their label are excluded and do not affect the finish time.
    """

    def format_full_name(role: str) -> Column:
        return F.concat(
            f"{role}_title",
            F.lit(" "),
            f"{role}_preferred",
            F.lit(" "),
            f"{role}_surname",
        )

    spouse_label = F.when(F.isnull("spouse_id"), "").otherwise(
        F.concat(F.lit(" & "), format_full_name("spouse"))
    )
    student_label = F.concat(
        F.lit(" ("), "student_given1", F.lit(" "), "student_surname", F.lit(")")
    )
    session_slots = school.interview_slots.where(
        (F.col("cycle_code") == cycle_code)
        & (F.col("session_date") == session_date)
        & F.isnotnull("time_start")
    )
    bookings = _with_attendees(session_slots, school.community).withColumns(
        {
            "details": F.concat(
                format_full_name("contact"), spouse_label, student_label
            ),
            "minute": minute_of_day("time_start"),
        }
    )
    slot_columns = [
        F.max(F.when(F.col("minute") == minute, F.col("details"))).alias(
            _slot_name(minute)
        )
        for minute in SLOT_START_MINUTES
    ]
    pivoted = (
        bookings.where(present("details"))
        .groupBy("staff_id")
        .agg(*slot_columns, F.max("time_start").alias("last_start"))
    )
    return (
        materialize(
            with_person(pivoted, school.community, "staff", _NAMES, ["staff_id"])
        )
        .orderBy("last_start", "staff_id")
        .select(
            "staff_id",
            "staff_preferred",
            "staff_surname",
            *map(_slot_name, SLOT_START_MINUTES),
            twelve_hour_label(add_minutes("last_start", SLOT_MINUTES)).alias(
                "last_finish"
            ),
        )
    )
