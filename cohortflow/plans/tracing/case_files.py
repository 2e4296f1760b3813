"""Export mail-merge and roster CSV files for each traced case, for staff to open in a spreadsheet."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.plans.tracing import notifications
from cohortflow.plans.tracing.trace import Trace
from cohortflow.sources.exports import Export, csv_line

CASE_FILES = "case_files"


class _CaseFileLayout(NamedTuple):
    title: str
    columns: dict[str, str]
    order: list[str]


# File name prefix, header-to-column mapping and sort order for each kind of file.
_LAYOUTS = {
    notifications.MAIL_MERGE: _CaseFileLayout(
        "Parent emails",
        {
            "ContactEmail": "contact_email",
            "ParentNames": "parent_names",
            "StudentNames": "student_names",
        },
        notifications.MESSAGE_ORDER,
    ),
    notifications.ROSTER: _CaseFileLayout(
        "New Classroom Contacts",
        {
            "StudentId": "student_id",
            "Preferred": "preferred",
            "Surname": "surname",
            "YearLevel": "year_level",
            "House": "house",
            "TutorGroup": "tutor_group",
        },
        notifications.ROSTER_ORDER,
    ),
}


def publish_case_files(
    trace: Trace, output_dir: str, include_overseas: bool = False
) -> DataFrame:
    """Publish two CSV files per traced case to `case_files`, including cases without contacts.

    Tracing all cases overwrites the whole export; tracing a subset leaves the other cases' files unchanged.
    Returns each file's `case_id`, `kind` and `file_name`. Names depend only on the kind, case ID and report date.
    """
    school = trace.school
    students = trace.settle().students
    rows_by_kind = {
        notifications.MAIL_MERGE: notifications.mail_merge(
            school, students, include_overseas
        ),
        notifications.ROSTER: notifications.roster(school, students),
    }
    traced_cases = trace.outcomes.where(F.col("status") == "traced")
    report_date = F.date_format(F.col("reported_at").cast("date"), "dd.MM.yyyy")

    manifests, line_dfs = [], []
    for kind, layout in _LAYOUTS.items():
        file_name = F.format_string(
            f"{layout.title} for case %d - %s.csv", "case_id", report_date
        )
        files = traced_cases.select(
            "case_id", F.lit(kind).alias("kind"), file_name.alias("file_name")
        )
        # Header rows have a null sort key, so they sort first.
        headers = files.select(
            "file_name", F.lit(",".join(layout.columns) + "\r\n").alias("line")
        )
        data_rows = (
            rows_by_kind[kind]
            .join(files, "case_id")
            .select(
                "file_name",
                csv_line(*layout.columns.values()).alias("line"),
                F.struct(*layout.order).alias(kind),
            )
        )
        manifests.append(files)
        line_dfs.append(headers.unionByName(data_rows, allowMissingColumns=True))

    all_lines = line_dfs[0].unionByName(line_dfs[1], allowMissingColumns=True)
    Export(school.spark, output_dir, CASE_FILES).publish_files(
        all_lines, list(_LAYOUTS), not trace.has_all_cases
    )
    return manifests[0].union(manifests[1])


def read_case_files(manifest: DataFrame, output_dir: str) -> DataFrame:
    """Read the published files and add each file's record count (`records`) and `content` to the manifest."""
    files = manifest.sparkSession.read.format("binaryFile").load(
        f"{output_dir}/{CASE_FILES}"
    )
    content = F.col("content").cast("string")
    row_count = F.regexp_count(F.regexp_replace(content, '"[^"]*+"', ""), F.lit("\r\n"))
    file_contents = files.select(
        F.substring_index("path", "/", -1).alias("file_name"),
        (row_count - 1).cast("bigint").alias("records"),
        content.alias("content"),
    )
    return manifest.join(file_contents, "file_name", "left").select(
        *manifest.columns, "records", "content"
    )
