"""Household-level mailing lists: adults, their children and mailing segments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.logic import (
    all_of,
    any_of,
    first_match,
    is_true,
    present,
    nullify_placeholder_id,
)
from cohortflow.functions.text import code_in
from cohortflow.operators.joins import join_on_nullable_key
from cohortflow.plans.people import is_family_contact, person_details, preferred_email
from cohortflow.sources.school import School

# Placeholder values for addresses that must not or cannot be mailed.
UNMAILABLE_ADDRESSES = (
    "",
    "SA",
    "Silent Address",
    "* Deceased *",
    "* Address Unknown *",
)
HOME_COUNTRY = "Australia"

# Constituency codes, and the year level that a former student must have reached to count as an alumnus.
CURRENT_PARENT = ("@PC", "PC")
FUTURE_PARENT = ("@PF",)
FORMER_STUDENT = ("OS",)
ALUMNUS_YEAR_LEVEL = 9

CHILD_LISTS = ["current_ids", "enrolled_ids", "registered_ids"]
_ROLES = ("primary", "spouse")
_MEMBER_DETAILS = (
    "title",
    "gender",
    "is_parent",
    "is_future_parent",
    "is_alumnus",
    "past_last_year_level",
)
_DIRECTORY_COLUMNS = [
    *(
        f"{role}_{name}"
        for role in _ROLES
        for name in ("id", "preferred", "surname", "email")
    ),
    "address1",
    "locality",
    "country",
]


def _build_households(school: School) -> DataFrame:
    def has_constituency(codes: tuple[str, ...]) -> Column:
        return is_true(F.exists("constituencies", lambda entry: code_in(entry, *codes)))

    derived_columns = {
        "email": preferred_email(allow_both=True),
        "is_parent": has_constituency(CURRENT_PARENT),
        "is_future_parent": has_constituency(FUTURE_PARENT),
        "is_alumnus": has_constituency(FORMER_STUDENT)
        & is_true(F.col("past_last_year_level") >= ALUMNUS_YEAR_LEVEL),
    }
    people = school.community.withColumns(derived_columns)
    detail_columns = ["id", "preferred", "surname", "email", *_MEMBER_DETAILS]
    primaries = people.where((F.col("id") > 0) & ~F.col("spouse_flag")).select(
        *(F.col(name).alias(f"primary_{name}") for name in detail_columns),
        nullify_placeholder_id("address_id").alias("address_id"),
        nullify_placeholder_id("spouse_id").alias("married_to"),
    )
    spouses = person_details(people.where("spouse_flag"), "spouse", *detail_columns)

    space = F.lit(" ")
    country = F.when(code_in("address.country_code", ""), HOME_COUNTRY).otherwise(
        F.col("address.country_name")
    )
    addresses = school.community.where(
        ~code_in("address.address_comma", *UNMAILABLE_ADDRESSES)
    ).select(
        F.col("id").alias("address_id"),
        "address.address1",
        F.trim(
            F.concat(
                "address.suburb", space, "address.state", space, "address.post_code"
            )
        ).alias("locality"),
        country.alias("country"),
    )
    return join_on_nullable_key(
        primaries.join(addresses, "address_id"),
        "married_to",
        spouses,
        spread_by=["primary_id"],
    )


def household_directory(school: School) -> DataFrame:
    """Return every mailable person not flagged as a spouse, with their spouse, emails and postal address."""
    return _build_households(school).select(*_DIRECTORY_COLUMNS)


def household_children(school: School) -> DataFrame:
    """Return each household's current, enrolled and registered children, with one entry per link to either adult."""
    return _with_children(school, []).select("primary_id", *CHILD_LISTS, "children")


def _with_children(school: School, columns: list[str]) -> DataFrame:
    """Build each household's child ID lists, carrying `columns` on the primary adult's row to avoid another join."""
    future_students = school.community.where(present("future_status")).select(
        F.col("id").alias("student_id"), "future_status"
    )
    list_conditions = [
        F.isnull("future_status"),
        code_in("future_status", "ENR"),
        code_in("future_status", "REG"),
    ]
    links = (
        school.student_contacts.where(is_family_contact())
        .groupBy("student_id", "linked_id")
        .agg(F.count("*").cast("int").alias("links"))
        .join(future_students, "student_id", "left")
        .withColumn("list", first_match(zip(list_conditions, CHILD_LISTS)))
        .where(present("list"))
    )
    adults = _build_households(school).select(
        "*",
        F.posexplode(F.array_compact(F.array("primary_id", "spouse_id"))).alias(
            "adult", "linked_id"
        ),
    )
    household = F.when(
        F.col("adult") == 0,
        F.struct("adult", *(name for name in columns if name != "primary_id")),
    )
    adults = adults.select("primary_id", "linked_id", household.alias("household"))

    def build_id_list(name: str) -> Column:
        entries = F.sort_array(
            F.collect_list(
                F.when(F.col("list") == name, F.struct("student_id", "links"))
            )
        )
        ids = F.transform(
            entries,
            lambda entry: F.array_repeat(
                entry["student_id"].cast("string"), entry["links"]
            ),
        )
        return F.when(F.size(entries) > 0, F.array_join(F.flatten(ids), ",")).alias(
            name
        )

    child_count = F.size(F.collect_set("student_id")).cast("bigint").alias("children")
    return (
        adults.join(links, "linked_id", "left")
        .groupBy("primary_id")
        .agg(
            *map(build_id_list, CHILD_LISTS),
            child_count,
            F.first("household", ignorenulls=True).alias("household"),
        )
        .select("*", "household.*")
    )


def household_segments(school: School, detailed: bool = False) -> DataFrame:
    """Build the mailing list, assigning each household its first matching segment and dropping unmatched households.

    `detailed` adds each adult's salutation fields and the school affiliations used to determine the segment.
    """

    def any_member_has_flags(*flags: str) -> Column:
        return any_of(
            all_of(F.col(f"{role}_is_{flag}") for flag in flags) for role in _ROLES
        )

    segment_rules = [
        (any_member_has_flags("parent", "alumnus"), "CPOS"),
        (any_member_has_flags("parent"), "CP"),
        (any_member_has_flags("future_parent", "alumnus"), "FPOS"),
        (F.isnotnull("enrolled_ids"), "FPENR"),
        (F.isnotnull("registered_ids"), "FPREG"),
        (any_member_has_flags("alumnus"), "OS"),
    ]
    detail_columns = [f"{role}_{name}" for role in _ROLES for name in _MEMBER_DETAILS]
    segment = first_match(segment_rules).alias("group_code")
    return (
        _with_children(school, [*_DIRECTORY_COLUMNS, *detail_columns])
        .select(
            *_DIRECTORY_COLUMNS,
            *CHILD_LISTS,
            segment,
            *(detail_columns if detailed else []),
        )
        .where(present("group_code"))
    )
