"""Build and export family notifications and staff rosters for traced students."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.logic import first_match, is_true, present
from cohortflow.functions.text import normalize_code, has_text, collect_name_list
from cohortflow.plans.families.guardians import student_guardians
from cohortflow.plans.people import tutor_group
from cohortflow.sources.exports import Export
from cohortflow.sources.schemas import STUDENT_YEAR_KEY
from cohortflow.sources.school import School
from cohortflow.workspace import materialize, materialize_as_table

MAIL_MERGE, ROSTER = "mail_merge", "roster"
MESSAGE_ORDER = ["student_names", "parent_names", "contact_email"]
ROSTER_ORDER = ["surname", "preferred", "student_id"]

_MESSAGE_KEY = ["case_id", "contact_email"]


def _get_guardians(school: School, include_overseas: bool) -> DataFrame:
    """Return guardians with an `eligible` flag and a `contact_email`, which is null if ineligible or missing."""
    guardians = student_guardians(school).withColumn(
        "eligible", F.lit(include_overseas) | ~F.col("overseas")
    )
    return guardians.withColumn(
        "contact_email",
        F.when(F.col("eligible") & has_text("email"), normalize_code("email")),
    )


def get_mail_recipients(school: School, include_overseas: bool = False) -> DataFrame:
    """Return each student's contactable guardians, with the guardian and student names used in messages."""
    student_names = school.community.select(
        F.col("id").alias("student_id"), "preferred"
    )
    contactable = _get_guardians(school, include_overseas).where(
        present("contact_email")
    )
    return contactable.select("student_id", "contact_email", "guardian_name").join(
        student_names, "student_id", "left"
    )


def mail_merge(
    school: School,
    students: DataFrame,
    include_overseas: bool = False,
    recipients: DataFrame | None = None,
) -> DataFrame:
    """Build one message per case and guardian email, combining siblings and parents who share an email address.

    Pass `recipients` to reuse a precomputed result of `get_mail_recipients`.
    """
    if recipients is None:
        recipients = get_mail_recipients(school, include_overseas)
    return (
        students.join(recipients, "student_id")
        .groupBy(*_MESSAGE_KEY)
        .agg(
            collect_name_list("guardian_name").alias("parent_names"),
            collect_name_list("preferred").alias("student_names"),
        )
        .where(present("parent_names"))
    )


def find_unreachable_contacts(
    school: School, students: DataFrame, include_overseas: bool = False
) -> DataFrame:
    """Return traced students whose families receive no message from `mail_merge`, with the reason."""
    guardian_links = materialize_as_table(
        students.join(_get_guardians(school, include_overseas), "student_id", "left")
    )
    message_keys = (
        guardian_links.where(has_text("guardian_name")).select(*_MESSAGE_KEY).distinct()
    )
    notified_contacts = guardian_links.join(message_keys, _MESSAGE_KEY, "left_semi")
    reasons = [
        (F.count("guardian_id") == 0, "no_guardian"),
        (~is_true(F.bool_or("eligible")), "overseas"),
        (F.count("contact_email") == 0, "no_email"),
    ]
    return (
        guardian_links.join(notified_contacts, ["case_id", "student_id"], "left_anti")
        .groupBy("case_id", "student_id")
        .agg(
            F.count("guardian_id").alias("guardians"),
            first_match(reasons, "no_name").alias("reason"),
        )
    )


def roster(school: School, students: DataFrame) -> DataFrame:
    """Return each case's contacts with their names and enrolment details, retaining students with missing records."""
    student_names = school.community.select(
        F.col("id").alias("student_id"), "preferred", "surname"
    )
    return (
        students.join(student_names, "student_id", "left")
        .join(school.student_years, STUDENT_YEAR_KEY, "left")
        .withColumn("tutor_group", tutor_group())
        .select(
            "case_id",
            "student_id",
            "preferred",
            "surname",
            "year_level",
            "house",
            "tutor_group",
        )
    )


def _export_csv(
    df: DataFrame, export: Export, order: list[str], folder_per_case: bool
) -> DataFrame:
    # Materialize first: a global sort samples its input before the shuffle and would otherwise compute it twice.
    return export.publish_csv(
        materialize(df).orderBy("case_id", *order),
        ["case_id"] if folder_per_case else [],
    )


def export_mail_merge(
    messages: DataFrame,
    output_dir: str,
    folder_per_case: bool = False,
    name: str = MAIL_MERGE,
) -> DataFrame:
    """Overwrite the named CSV export with the messages, sorted by case, and return the rows read back from it."""
    return _export_csv(
        messages,
        Export(messages.sparkSession, output_dir, name),
        MESSAGE_ORDER,
        folder_per_case,
    )


def export_roster(
    contacts: DataFrame,
    output_dir: str,
    folder_per_case: bool = False,
    name: str = ROSTER,
) -> DataFrame:
    """Overwrite the named CSV export with the roster, sorted by case, and return the rows read back from it."""
    return _export_csv(
        contacts,
        Export(contacts.sparkSession, output_dir, name),
        ROSTER_ORDER,
        folder_per_case,
    )
