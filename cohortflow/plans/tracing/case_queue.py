"""Process reported cases incrementally across runs."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.dates import timestamp_ntz_literal
from cohortflow.plans.records.intake import FeedStore
from cohortflow.plans.tracing import notifications, registers
from cohortflow.plans.tracing.buses import BUS_FEED
from cohortflow.plans.tracing.run import build_case_report
from cohortflow.plans.tracing.trace import Trace, TracingSettings
from cohortflow.sources.exports import Export
from cohortflow.sources.school import School
from cohortflow.sources.store import StoredTable, partition_by_month
from cohortflow.workspace import (
    concurrently,
    materialize,
    materialize_as_table,
    temporary_tables,
)

_PROGRESS_SCHEMA = "case_id bigint, first_run int, closed_in_run int, batch int"


def queue_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(
        spark, f"{output_dir}/case_queue", partition_by_month("reported_at")
    )


def process_case_queue(
    school: School,
    output_dir: str,
    as_of: datetime,
    case_ids: Collection[int] | None = None,
    settings: TracingSettings = TracingSettings(),
    include_overseas: bool = False,
    bus_files: DataFrame | FeedStore | None = None,
) -> DataFrame:
    """Trace open cases, optionally filtered by `case_ids`, using data received by `as_of`. Return the full queue.

    Traced and rejected cases are closed permanently; withheld cases are retried on every run. Messages and rosters
    for newly traced cases are written to a new `batch=N` partition of the `mail_merge` and `roster` exports. The queue
    is updated last, so an interrupted run leaves its cases open and a retry rewrites the same batch.

    Each bus file is ingested once into the `feeds` store, unless `bus_files` is already a store. Classroom tracing,
    test registration and the guardian lookup run concurrently with ingestion, as they do not depend on bus data.
    """
    spark = school.spark
    school_as_of = school.replacing(
        positive_cases=school.positive_cases.where(
            F.col("reported_at") <= timestamp_ntz_literal(as_of)
        )
    )
    store = (
        bus_files
        if isinstance(bus_files, FeedStore)
        else FeedStore(spark, f"{output_dir}/feeds")
    )
    queue = queue_table(spark, output_dir)
    state = (
        queue.read()
        if queue.exists()
        else spark.createDataFrame([], _PROGRESS_SCHEMA).limit(0)
    )
    selected_cases = school_as_of.positive_cases.where(
        F.lit(True) if case_ids is None else F.col("case_id").isin(list(case_ids))
    )
    case_progress = selected_cases.join(
        state.select("case_id", "first_run", "closed_in_run"), "case_id", "left"
    )
    open_cases = materialize(case_progress.where(F.isnull("closed_in_run")))
    trace = Trace(
        school_as_of,
        settings,
        open_cases.drop("first_run", "closed_in_run"),
        store.boardings,
        as_of,
    )
    # This also caches the validated cases, so the concurrent steps below do not each recompute them.
    has_cases = not trace.cases.isEmpty()

    def load_passengers() -> DataFrame | None:
        if not settings.trace_buses:
            return None
        if store is not bus_files:
            store.take_in(
                school.feed_files if bus_files is None else bus_files, as_of, [BUS_FEED]
            )
        return trace.passengers

    def look_up_recipients() -> DataFrame | None:
        return (
            materialize_as_table(
                notifications.get_mail_recipients(school, include_overseas)
            )
            if has_cases
            else None
        )

    with temporary_tables(spark):
        recipients, *_ = concurrently(
            spark,
            look_up_recipients,
            load_passengers,
            lambda: trace.classroom_contacts,
            lambda: registers.register_tests(
                open_cases.where(F.isnull("first_run")), output_dir
            ),
        )
        run, batch, _ = concurrently(
            spark,
            lambda: _resolve_run_number(spark, output_dir, as_of),
            lambda: (state.agg(F.max("batch")).first()[0] or 0) + 1,
            trace.settle,
        )
        (messages, roster), _ = concurrently(
            spark,
            lambda: _export_batch(
                trace, output_dir, batch, include_overseas, recipients
            ),
            lambda: registers.log_exposures(trace.exposures(), output_dir, run),
        )
        case_report = build_case_report(trace, messages, roster).join(
            open_cases.select("case_id", "reported_at", "first_run"), "case_id"
        )
        progress_cols = {
            "first_run": F.coalesce("first_run", F.lit(run)),
            "closed_in_run": F.when(F.col("status") != "withheld", run),
            "batch": F.when(F.col("status") == "traced", batch),
        }
        queue.upsert(case_report.withColumns(progress_cols), ["case_id"])

    return (
        school.positive_cases.select("case_id")
        .join(queue.read(), "case_id", "left")
        .fillna({"status": "waiting", "students": 0, "emails": 0})
        .select(
            "case_id",
            "status",
            "first_run",
            "closed_in_run",
            "missing_dates",
            "students",
            "emails",
        )
    )


def _resolve_run_number(spark: SparkSession, output_dir: str, as_of: datetime) -> int:
    """Return the existing run number for `as_of`, or record and return the next one. Numbering starts at 1."""
    runs = StoredTable(spark, f"{output_dir}/runs")
    run_timestamp = timestamp_ntz_literal(as_of)
    latest_run = 0
    if runs.exists():
        existing_run, latest_run = (
            runs.read()
            .agg(
                F.max(F.when(F.col("as_of") == run_timestamp, F.col("run"))),
                F.max("run"),
            )
            .first()
        )
        if existing_run:
            return existing_run
    runs.append(
        spark.range(1, numPartitions=1).select(
            F.lit(latest_run + 1).alias("run"), run_timestamp.alias("as_of")
        )
    )
    return latest_run + 1


def _export_batch(
    trace: Trace,
    output_dir: str,
    batch: int,
    include_overseas: bool,
    recipients: DataFrame | None,
) -> tuple[DataFrame, DataFrame]:
    school = trace.school
    partition_dir = f"batch={batch}"
    export_names = (
        f"{notifications.MAIL_MERGE}/{partition_dir}",
        f"{notifications.ROSTER}/{partition_dir}",
    )
    if trace.students.isEmpty() and not any(
        Export(school.spark, output_dir, name).exists() for name in export_names
    ):
        return trace.students, trace.students
    messages = notifications.mail_merge(
        school, trace.students, include_overseas, recipients
    )
    return concurrently(
        school.spark,
        lambda: notifications.export_mail_merge(
            messages, output_dir, name=export_names[0]
        ),
        lambda: notifications.export_roster(
            notifications.roster(school, trace.students),
            output_dir,
            name=export_names[1],
        ),
    )
