"""Ingest new files into a flat table with exactly-once semantics.

Each micro-batch maps to one table batch, so a batch replayed after a restart overwrites its
previous attempt. The stream checkpoint is stored inside the table's folder, which keeps batch
numbers consistent with the stored batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from auditlake.operators.envelopes import Cleaning
from auditlake.plans.convert import load_log_files
from auditlake.plans.flat_table import FlatTable
from auditlake.sources.logs import filter_log_files
from auditlake.streaming.runner import format_batch_id, for_each_batch


def ingest_log_stream(
    files: DataFrame,
    table: FlatTable,
    table_name: str,
    quarantine_path: str,
    cleaning_config: Cleaning = Cleaning(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Load a stream of raw log files (``object_key``, ``body``) and publish it as ``table_name``.

    Invalid files go to ``quarantine_path``. The schema evolves with new fields and types without
    a restart. ``sources.logs.fetch_notified_logs`` builds such a stream from bucket notifications.
    """

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        load_log_files(
            batch,
            table,
            quarantine_path,
            format_batch_id(batch_number),
            cleaning_config,
        )
        table.publish(table_name, format_batch_id(batch_number))

    return for_each_batch(
        filter_log_files(files, cleaning_config.keys),
        process_batch,
        f"{table.folder}/_progress",
        trigger_interval,
    )
