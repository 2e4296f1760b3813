"""The end-to-end tracing job, from requests and bus files to exports and registers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.plans.tracing import notifications, registers
from cohortflow.plans.tracing.notifications import MAIL_MERGE, ROSTER
from cohortflow.plans.tracing.trace import Trace
from cohortflow.sources.exports import Export, read_csv
from cohortflow.workspace import concurrently

CONTACTS_DIR = "contacts"


def run_contact_tracing(
    trace: Trace,
    output_dir: str,
    run: int = 1,
    include_overseas: bool = False,
    folder_per_case: bool = False,
) -> DataFrame:
    """Write all tracing outputs under `output_dir` and return each case's outcome.

    The outputs are `contacts`, the CSV exports `mail_merge` and `roster`, `positive_register` and `exposure_log`.
    Each write commits independently and is idempotent, overwriting or skipping existing data, so an interrupted run
    is safe to retry. Tracing a subset of cases replaces only their rows in the exports.
    """
    school = trace.school
    students = trace.settle().students

    def merge_with_existing(df: DataFrame, export_name: str) -> DataFrame:
        export = Export(school.spark, output_dir, export_name)
        if trace.has_all_cases or not export.exists():
            return df
        spark = school.spark
        path = export.path
        schema = df.schema
        existing = (
            spark.read.schema(schema).parquet(path)
            if export_name == CONTACTS_DIR
            else read_csv(spark, path, schema)
        )
        return df.unionByName(existing.join(trace.requests, "case_id", "left_anti"))

    def export_messages() -> DataFrame:
        messages = merge_with_existing(
            notifications.mail_merge(school, students, include_overseas), MAIL_MERGE
        )
        return notifications.export_mail_merge(messages, output_dir, folder_per_case)

    def export_roster() -> DataFrame:
        roster = merge_with_existing(notifications.roster(school, students), ROSTER)
        return notifications.export_roster(roster, output_dir, folder_per_case)

    messages, roster, *_ = concurrently(
        school.spark,
        export_messages,
        export_roster,
        lambda: Export(school.spark, output_dir, CONTACTS_DIR).publish_parquet(
            merge_with_existing(trace.contacts, CONTACTS_DIR)
        ),
        lambda: registers.register_tests(trace.requests, output_dir),
        lambda: registers.log_exposures(trace.exposures(), output_dir, run),
    )
    return build_case_report(trace, messages, roster)


def build_case_report(
    trace: Trace, messages: DataFrame, roster: DataFrame
) -> DataFrame:
    """Return each case's outcome with its roster and mail-merge row counts."""
    return (
        trace.outcomes.select("case_id", "status", "problem", "missing_dates")
        .join(
            roster.groupBy("case_id").agg(F.count("*").alias("students")),
            "case_id",
            "left",
        )
        .join(
            messages.groupBy("case_id").agg(F.count("*").alias("emails")),
            "case_id",
            "left",
        )
        .fillna(0, ["students", "emails"])
    )
