"""Start streaming queries that process micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from auditlake.sources.snapshots import SnapshotTable


def build_stream_writer(
    stream: DataFrame, checkpoint_location: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Build a writer that checkpoints to ``checkpoint_location`` and resumes from it on restart.

    With a ``trigger_interval``, such as ``"5 minutes"``, the query keeps running. Without one, it
    processes the available data and stops, which suits a scheduled job.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint_location)
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its batch number.

    A batch is committed after ``process_batch`` returns, so a failure before the commit replays it
    with the same number. ``process_batch`` must be idempotent: overwrite its output or skip it.
    """
    writer = build_stream_writer(
        stream, checkpoint_location, trigger_interval
    ).outputMode(output_mode)
    return writer.foreachBatch(process_batch).start()


def update_snapshots(
    stream: DataFrame,
    table: SnapshotTable,
    update_table: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``update_table`` once per micro-batch.

    The callback must write ``table`` with the batch number as its version.
    """

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        if batch_number > table.version:
            update_table(batch, batch_number)
        else:
            # A replayed batch must still be computed for the stream's state store to advance.
            batch.write.save(format="noop", mode="append")

    return for_each_batch(
        stream,
        process_batch,
        f"{table.folder}/_progress",
        trigger_interval,
        output_mode,
    )


def format_batch_id(batch_number: int) -> str:
    """Return the batch id under which a micro-batch's output is stored."""
    return f"stream-{batch_number:09d}"
