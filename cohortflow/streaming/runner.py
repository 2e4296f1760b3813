"""Start streaming queries that update stored tables through `foreachBatch`."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortflow.sources.store import StoredTable
from cohortflow.workspace import temporary_tables

BATCHES_PER_VACUUM = 10


def start_stream(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None = None,
    tables: Sequence[StoredTable] = (),
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch, checkpointing under `output_dir` so that a restart can resume.

    The query processes all available data and stops, unless a trigger `interval` such as "1 minute" is given. It
    periodically vacuums `tables` before a batch, which gives readers one interval to finish with a superseded snapshot.
    """

    def process_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % BATCHES_PER_VACUUM == 0:
            for table in tables:
                table.vacuum()
        with temporary_tables(batch.sparkSession):
            process_batch(batch, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = df.writeStream.foreachBatch(process_batch_with_cleanup).trigger(**trigger)
    return writer.option("checkpointLocation", f"{output_dir}/_position").start()
