"""Fault injection for streaming recovery tests."""

from pyspark.sql.streaming import DataStreamWriter


def fail_before_batch_commit(monkeypatch):
    """Make streams fail after a micro-batch is processed but before it is committed to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("stopped on purpose")

        return original_foreach_batch(writer, process_and_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
