"""Process the stream of contact tracing requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortflow.functions.logic import present
from cohortflow.plans.records.intake import FeedStore
from cohortflow.plans.tracing.buses import BUS_FEED
from cohortflow.plans.tracing.registers import exposure_log, log_exposures
from cohortflow.plans.tracing.trace import Trace, TracingSettings
from cohortflow.sources.school import School
from cohortflow.sources.store import StoredTable, partition_by_month
from cohortflow.streaming.runner import start_stream
from cohortflow.workspace import materialize


def untraced_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(
        spark, f"{output_dir}/untraced_cases", partition_by_month("reported_at")
    )


def trace_reported_cases(
    school: School,
    cases: DataFrame,
    output_dir: str,
    settings: TracingSettings = TracingSettings(),
    interval: str | None = None,
    deliveries: DataFrame | None = None,
) -> StreamingQuery:
    """Trace incoming cases and append to the exposure log. Rejected and withheld cases go to `untraced_cases`.

    Each batch ingests new bus files into the `feeds` store and retries withheld cases. If `deliveries` (the
    `feed_files` stream) is given, a new bus file also triggers a batch, so retries need not wait for the next report.
    """
    store = FeedStore(school.spark, f"{output_dir}/feeds")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table = untraced_table(batch.sparkSession, output_dir)
        requests = batch.where(present("case_id"))
        is_withheld = F.col("status") == "withheld"
        if table.exists():
            new_requests = table.unseen(requests, ["case_id"])
            requests = materialize(
                new_requests.unionByName(
                    table.read().where(is_withheld).select("request.*")
                )
            )
        refreshed_school = school.refreshed()
        if settings.trace_buses:
            store.take_in(refreshed_school.feed_files, feeds=[BUS_FEED])
        trace = Trace(refreshed_school, settings, requests, store.boardings)
        # Write the log first: if the job stops between the two writes, a retried case stays withheld and is retried.
        log_exposures(trace.exposures(), output_dir, run=batch_id + 1)
        untraced = trace.outcomes.where(F.col("status") != "traced")
        request_payloads = requests.select("case_id", F.struct("*").alias("request"))
        table.replace_where(is_withheld, untraced.join(request_payloads, "case_id"))

    if deliveries is not None:
        cases = cases.unionByName(
            deliveries.where(F.col("feed") == BUS_FEED).select(),
            allowMissingColumns=True,
        )
    tables = [
        untraced_table(school.spark, output_dir),
        exposure_log(school.spark, output_dir),
        *store.tables(),
    ]
    return start_stream(cases, process_batch, output_dir, interval, tables)
