"""Business rules for person records, shared across plans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.logic import ColumnOrName
from cohortflow.functions.text import code_in
from cohortflow.operators.joins import join_on_nullable_key
from cohortflow.sources.schemas import ENROLMENT_KEY
from cohortflow.sources.school import School

# Student information system codes: student statuses (current, left, external), the non-guardian contact type,
# and email preferences (work, both).
CURRENT = "CUR"
LEFT_SCHOOL = "LEF"
EXTERNAL = "EXT"
NOT_A_GUARDIAN = "SCT"
WORK_EMAIL = "O"
BOTH_EMAILS = "B"


def has_left(status: ColumnOrName = "status") -> Column:
    return code_in(status, LEFT_SCHOOL)


def is_family_contact() -> Column:
    """Return whether a `student_contacts` row is a contact rather than a relationship-only record."""
    return ~code_in("contact_type", NOT_A_GUARDIAN)


def is_living() -> Column:
    """Return whether a person is living. A null `deceased_flag` does not count as living."""
    return ~F.col("deceased_flag")


def preferred_email(
    work_if_home_is_empty: bool = False, allow_both: bool = False
) -> Column:
    """Return a person's preferred email address. Fallbacks are configurable because they differ between feeds."""
    home, work = F.col("email"), F.col("occup_email")
    use_work = code_in("default_email_code", WORK_EMAIL)
    email = F.when(
        use_work | (F.rtrim(home) == "") if work_if_home_is_empty else use_work, work
    )
    if allow_both:
        separator = F.when(
            (F.rtrim(work) != "") & (F.rtrim(home) != ""), ";"
        ).otherwise("")
        email = email.when(
            code_in("default_email_code", BOTH_EMAILS), F.concat(work, separator, home)
        )
    return email.otherwise(home)


def tutor_group() -> Column:
    """Return the part of the tutor code before the first underscore."""
    return F.substring_index("tutor", "_", 1)


def students_in_year(school: School, year: int) -> DataFrame:
    return school.student_years.where(F.col("file_year") == year)


def enrolments_for_matching_years(school: School, df: DataFrame) -> DataFrame:
    """Return enrolments for the years in `df`. The few distinct years are collected to allow predicate pushdown."""
    years = [year for (year,) in df.select("file_year").distinct().collect()]
    return school.student_classes.where(F.col("file_year").isin(years))


def class_memberships(enrolments: DataFrame) -> DataFrame:
    """Deduplicate enrolments by student and class, with the latest `stop_day` (null if any enrolment is open)."""
    stop_day = F.when(
        F.bool_and(F.isnotnull("stop_date")), F.max("stop_date").cast("date")
    )
    return enrolments.groupBy(*ENROLMENT_KEY).agg(stop_day.alias("stop_day"))


def person_details(people: DataFrame, role: str, *columns: str) -> DataFrame:
    """Select `id` and the given community columns, aliasing the latter as `<role>_<column>` for use in a join."""
    return people.select(
        "id", *(F.col(name).alias(f"{role}_{name}") for name in columns)
    )


def with_person(
    df: DataFrame,
    people: DataFrame,
    role: str,
    columns: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Left join person details to `df` on the nullable `<role>_id` key."""
    return join_on_nullable_key(
        df, f"{role}_id", person_details(people, role, *columns), spread_by
    )
