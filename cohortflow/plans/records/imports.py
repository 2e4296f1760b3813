"""Upsert records from delivered files into per-person tables.

Both jobs keep the most recently delivered value, even if it is null. Each stored row tracks the `delivery` that set
it, so a late-arriving or reprocessed file never overwrites a newer value. The tables are bucketed by person ID, so a
small batch reads and rewrites only the affected buckets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.logic import first_match, present
from cohortflow.functions.text import code_in, whole_number
from cohortflow.operators.changes import latest_per_key
from cohortflow.sources import feeds
from cohortflow.sources.school import School
from cohortflow.sources.store import StoredTable, partition_by_bucket
from cohortflow.workspace import materialize

AVATAR_FEED = "avatar"
APPLICATION_FEED = "application"

# The application's custom field for the health-card number, and the maximum length of the medical record column.
HEALTH_CARD_FIELD = "MedicareNumber"
HEALTH_CARD_LENGTH = 20

# Set once per table, aiming for about one file per bucket.
BUCKETS = 16

_AVATAR = ["avatar_file_id", "avatar_file_uuid"]
_STUDENTS = "Students/Student"
_CUSTOM_FIELDS = "CustomNodes/CustomNode"


def parse_avatar_uploads(files: DataFrame) -> DataFrame:
    """Parse the upload receipts into typed fields for `accepted` lines and `raw_line` for rejected ones."""
    lines = feeds.read_data_lines(files, AVATAR_FEED).withColumn(
        "cells", F.split("line", ",")
    )
    user_id, avatar_file_id, uuid = (F.get("cells", index) for index in range(3))
    fields = {
        "user_id": whole_number(user_id),
        "avatar_file_id": whole_number(avatar_file_id),
        "avatar_file_uuid": F.when(uuid != "", uuid),
    }
    is_valid = (F.size("cells") == 3) & present("user_id", "avatar_file_id")
    return feeds.validate_lines(lines, fields, is_valid)


def sync_avatars(
    school: School, files: DataFrame, output_dir: str, buckets: int = BUCKETS
) -> DataFrame:
    """Upsert each user's latest upload into the `avatars` table, which is seeded from the community table.

    Returns the updated table with each row's `action`. Rejected lines are written to `quarantine`.
    """
    lines = materialize(parse_avatar_uploads(files))
    feeds.quarantine_lines(lines, f"{output_dir}/quarantine")
    accepted = lines.where("accepted").withColumn(
        "delivery", F.struct("received_at", *feeds.LINE_KEY)
    )
    initial = school.community.select(F.col("id").alias("user_id"), *_AVATAR).where(
        present("avatar_file_id")
    )
    return _upsert_latest(accepted, initial, f"{output_dir}/avatars", buckets)


def _upsert_latest(
    updates: DataFrame, initial: DataFrame, path: str, buckets: int
) -> DataFrame:
    """Upsert the latest row for each person. `initial` defines the columns, with the person ID first."""
    key, *value_columns = initial.columns
    latest = latest_per_key(updates, [key], ["delivery"], [*value_columns, "delivery"])
    table = StoredTable(updates.sparkSession, path, partition_by_bucket(key, buckets))
    unaffected_partitions = (
        table.partitions() and table.partitions() - table.partitions_of(updates)
    )
    upserted = table.upsert(latest, [key], initial=initial, age="delivery")
    return upserted.unionByName(
        table.read(unaffected_partitions).withColumn("action", F.lit("kept"))
    ).drop("delivery")


def parse_applications(
    files: DataFrame, field_name: str = HEALTH_CARD_FIELD
) -> DataFrame:
    """Parse each application's `student_id` and one custom field's `value`, with any rejection reason in `problem`."""
    documents = feeds.parse_xml_documents(
        files,
        APPLICATION_FEED,
        feeds.build_xml_schema(_STUDENTS, "FutureID"),
        feeds.build_xml_schema(_CUSTOM_FIELDS, "FieldName", "FieldData"),
    )
    students = feeds.xml_elements(F.col("document"), _STUDENTS)
    fields = F.filter(
        feeds.xml_elements(F.col("document"), _CUSTOM_FIELDS),
        lambda node: code_in(feeds.xml_text(node, "FieldName"), field_name),
    )
    rejection_rules = [
        (F.isnotnull("problem"), F.col("problem")),
        (F.size("students") == 0, "no_student"),
        (F.size("students") > 1, "several_students"),
        (F.isnull("student_id"), "bad_student_id"),
        (F.size("fields") > 1, "repeated_field"),
    ]
    return (
        documents.withColumns({"students": students, "fields": fields})
        .withColumn(
            "student_id", whole_number(feeds.xml_text(F.get("students", 0), "FutureID"))
        )
        .withColumn(
            "value",
            F.when(
                F.size("fields") > 0, feeds.xml_text(F.get("fields", 0), "FieldData")
            ),
        )
        .withColumn("problem", first_match(rejection_rules))
        .drop("document", "students", "fields")
        .transform(feeds.drop_sound_content)
    )


def extract_health_cards(applications: DataFrame) -> DataFrame:
    """Return valid applications with `medicare_no` truncated to fit the medical record column."""
    accepted = applications.where(F.isnull("problem"))
    return accepted.withColumn(
        "medicare_no", F.substring("value", 1, HEALTH_CARD_LENGTH)
    )


def import_health_cards(
    school: School, files: DataFrame, output_dir: str, buckets: int = BUCKETS
) -> DataFrame:
    """Upsert health-card numbers from applications into the `medical` table, which is seeded from the community table.

    Returns the updated table with each row's source application and `action`. Applications that cannot be
    resolved to one student and one value are written to `quarantine`.
    """
    applications = materialize(parse_applications(files))
    feeds.quarantine_files(applications, f"{output_dir}/quarantine")
    accepted = extract_health_cards(applications).withColumn(
        "delivery", F.struct("received_at", "file_id")
    )
    initial = school.community.where(present("medicare_no")).select(
        F.col("id").alias("student_id"),
        "medicare_no",
        F.lit(None).cast("bigint").alias("file_id"),
    )
    return _upsert_latest(accepted, initial, f"{output_dir}/medical", buckets)
