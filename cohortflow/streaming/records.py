"""Maintain SCD Type 2 record history from the stream of avatar uploads and enrolment applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortflow.functions.logic import present
from cohortflow.operators.bloom import certainly_not_among, possibly_among
from cohortflow.operators.columns import union_with_label
from cohortflow.operators.history import build_version_history
from cohortflow.plans.records import imports
from cohortflow.sources.feeds import quarantine_files, quarantine_lines
from cohortflow.sources.school import School
from cohortflow.sources.store import StoredTable, partition_by_bucket
from cohortflow.streaming.runner import start_stream
from cohortflow.workspace import concurrently, materialize_as_table

RECORD_KEY = ["kind", "person_id"]

_AVATAR_COLUMNS = ["avatar_file_id", "avatar_file_uuid"]
_VALUE_COLUMNS = [*_AVATAR_COLUMNS, "medicare_no"]
_SOURCE_POSITION_COLUMNS = ["file_id", "line_number"]
_BUCKETED_TABLES = ["updates", "history"]
_QUARANTINE_TABLES = ["rejected_lines", "rejected_applications"]


def record_history(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return every version of each record with its source file and validity interval."""
    versions = (
        StoredTable(spark, f"{output_dir}/history")
        .read()
        .withColumnRenamed("version_number", "version")
    )
    return versions.select(
        *RECORD_KEY, "version", *_VALUE_COLUMNS, "file_id", "valid_from", "valid_to"
    )


def track_record_history(
    school: School,
    files: DataFrame,
    output_dir: str,
    buckets: int = imports.BUCKETS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the `history` table of avatars and health-card numbers, seeded from the community table.

    An out-of-order file can turn a no-op update into a new version, or vice versa. All updates are therefore retained
    in `updates`, and history is rebuilt from them for the people in each batch. Both tables are partitioned into
    `buckets` by person, and a batch reads only the affected buckets.
    """

    def get_tables(spark: SparkSession) -> list[StoredTable]:
        bucketed = (
            StoredTable(
                spark, f"{output_dir}/{name}", partition_by_bucket("person_id", buckets)
            )
            for name in _BUCKETED_TABLES
        )
        return [
            *bucketed,
            *(
                StoredTable(spark, f"{output_dir}/{name}")
                for name in _QUARANTINE_TABLES
            ),
        ]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        update_log, history, rejected_lines, rejected_files = get_tables(spark)
        avatar_lines, applications = concurrently(
            spark,
            lambda: materialize_as_table(imports.parse_avatar_uploads(batch)),
            lambda: materialize_as_table(imports.parse_applications(batch)),
        )
        concurrently(
            spark,
            lambda: _apply_updates(
                _extract_updates(avatar_lines, applications), update_log, history
            ),
            lambda: quarantine_lines(avatar_lines, rejected_lines.path),
            lambda: quarantine_files(applications, rejected_files.path),
        )

    update_log, history, *_ = get_tables(school.spark)
    if not history.exists():
        initial_version = {"version_number": F.lit(1), "valid_to": F.col("valid_from")}
        history.replace(
            update_log.replace(_build_initial_state(school.community)).withColumns(
                initial_version
            )
        )
    record_files = files.where(
        F.col("feed").isin(imports.AVATAR_FEED, imports.APPLICATION_FEED)
    )
    return start_stream(
        record_files, process_batch, output_dir, interval, get_tables(school.spark)
    )


def _build_initial_state(community: DataFrame) -> DataFrame:
    people = community.withColumnRenamed("id", "person_id")
    records_by_kind = {
        "avatar": people.where(present("avatar_file_id")).select(
            "person_id", *_AVATAR_COLUMNS
        ),
        "medical": people.where(present("medicare_no")).select(
            "person_id", "medicare_no"
        ),
    }
    null_column_types = {
        "valid_from": "timestamp_ntz",
        **dict.fromkeys(_SOURCE_POSITION_COLUMNS, "bigint"),
    }
    return union_with_label("kind", records_by_kind).withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in null_column_types.items()}
    )


def _extract_updates(avatar_lines: DataFrame, applications: DataFrame) -> DataFrame:
    valid_from = F.col("received_at").alias("valid_from")
    updates_by_kind = {
        "avatar": avatar_lines.where("accepted").select(
            F.col("user_id").alias("person_id"),
            *_AVATAR_COLUMNS,
            valid_from,
            *_SOURCE_POSITION_COLUMNS,
        ),
        "medical": imports.extract_health_cards(applications).select(
            F.col("student_id").alias("person_id"), "medicare_no", valid_from, "file_id"
        ),
    }
    return union_with_label("kind", updates_by_kind)


def _apply_updates(
    updates: DataFrame, update_log: StoredTable, history: StoredTable
) -> None:
    """Idempotently log updates and rebuild the affected history. Bloom filter false positives are rebuilt unchanged."""
    if partitions := update_log.partitions_of(updates):
        update_log.insert_unseen(
            updates, [*RECORD_KEY, *_SOURCE_POSITION_COLUMNS], partitions
        )
        candidate_updates = materialize_as_table(
            possibly_among(update_log.read(partitions), updates, RECORD_KEY)
        )
        versions = build_version_history(
            candidate_updates,
            RECORD_KEY,
            _VALUE_COLUMNS,
            "valid_from",
            _SOURCE_POSITION_COLUMNS,
        )
        unaffected_history = certainly_not_among(
            history.read(partitions), updates, RECORD_KEY
        )
        history.replace(
            unaffected_history.unionByName(
                versions.withColumnRenamed("version", "version_number")
            ),
            partitions,
        )
