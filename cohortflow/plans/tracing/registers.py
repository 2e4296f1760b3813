"""Persistent tracing tables: the positive test register and the exposure log."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.logic import present
from cohortflow.operators.changes import count_actions
from cohortflow.sources.store import StoredTable, partition_by_month
from cohortflow.workspace import materialize

TEST_KEY = ["person_id", "test_date"]
EXPOSURE_KEY = ["contact_date", "infected_id", "student_id"]


class RegisterUpdate(NamedTuple):
    inserted: int
    updated: int
    rejected: DataFrame


def positive_register(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(
        spark, f"{output_dir}/positive_register", partition_by_month("test_date")
    )


def exposure_log(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(
        spark, f"{output_dir}/exposure_log", partition_by_month("contact_date")
    )


def register_tests(cases: DataFrame, output_dir: str) -> RegisterUpdate:
    """Upsert tests into the register, keeping the most recently reported comment for each.

    Each test in the batch is rebuilt from its full history in `test_reports`, so batches can arrive out of order.
    Cases missing a person or test date go to `unregistered_cases`; `rejected` holds the rows newly inserted there.
    """
    spark = cases.sparkSession
    reports = cases.select(
        "case_id",
        "reported_at",
        F.coalesce("student_id", "staff_id").alias("person_id"),
        "test_date",
        "test_comment",
    )
    has_test_key = present(*TEST_KEY)
    valid_reports = materialize(reports.where(has_test_key))
    report_log = StoredTable(
        spark, f"{output_dir}/test_reports", partition_by_month("test_date")
    )
    affected_partitions = report_log.partitions_of(valid_reports)
    report_log.insert_unseen(valid_reports, [*TEST_KEY, "case_id"], affected_partitions)
    report_order = F.struct("reported_at", "case_id")
    tests = (
        report_log.read(affected_partitions)
        .join(valid_reports, TEST_KEY, "left_semi")
        .groupBy(*TEST_KEY)
        .agg(
            F.max_by("test_comment", report_order).alias("comment"),
            F.min_by("case_id", report_order).alias("first_case_id"),
            F.max_by("case_id", report_order).alias("last_case_id"),
        )
    )
    quarantine = StoredTable(spark, f"{output_dir}/unregistered_cases")
    rejected = quarantine.insert_unseen(reports.where(~has_test_key), ["case_id"])
    counts = count_actions(positive_register(spark, output_dir).upsert(tests, TEST_KEY))
    return RegisterUpdate(counts.get("inserted", 0), counts.get("updated", 0), rejected)


def log_exposures(
    exposures: DataFrame, output_dir: str, run: int
) -> tuple[DataFrame, int]:
    """Append exposures that are not yet logged, tagged with `run`, and return the inserted rows and their count."""
    log = exposure_log(exposures.sparkSession, output_dir)
    inserted = log.insert_unseen(
        exposures.withColumn("added_in_run", F.lit(run)), EXPOSURE_KEY
    )
    return inserted, inserted.count()
