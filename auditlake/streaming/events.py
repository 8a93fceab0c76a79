"""Streaming jobs over loaded events that never drop late data.

Audit events can arrive days late and must still be counted, so these jobs set no watermark. Their
state grows without bound; run them with the RocksDB state store, as ``build_session`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditlake.functions.times import (
    SECONDS_PER_HOUR,
    interval_seconds,
    time_bucket_start,
    time_bucket,
)
from auditlake.sources.batches import write_batch
from auditlake.sources.snapshots import SnapshotTable, distinct_days
from auditlake.streaming.runner import format_batch_id, for_each_batch, update_snapshots
from auditlake.workspace import cached


def deduplicate_event_stream(
    events: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each event's first delivery to ``folder``, given a stream in ``delivered_at`` order.

    The state holds only event ids with their first and last batch times; an event is new while the
    two are equal. Full rows bypass the state store and are matched to its flags within the batch.
    ``dropDuplicates`` would keep an arbitrary duplicate within a batch, and would shuffle all
    duplicates of an event to one task.
    """
    payload_columns = [name for name in events.columns if name != "event_id"]
    batch_time = F.col("batch_time")
    delivered_at = F.col("row.delivered_at")
    new_event_flags = (
        events.select("event_id", F.current_timestamp().alias("batch_time"))
        .groupBy("event_id")
        .agg((F.min(batch_time) == F.max(batch_time)).alias("is_new"))
    )
    payloads = events.select("event_id", F.struct(*payload_columns).alias("row"))
    delivery_order = F.struct(
        F.col("row").isNull(), delivered_at.isNull(), delivered_at
    )

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        first_deliveries = (
            batch.groupBy("event_id")
            .agg(
                F.min_by("row", delivery_order).alias("row"),
                F.bool_or("is_new").alias("is_new"),
            )
            .filter("is_new")
        )
        write_batch(
            first_deliveries.select("event_id", "row.*"),
            folder,
            format_batch_id(batch_number),
        )

    flags_and_payloads = new_event_flags.unionByName(payloads, allowMissingColumns=True)
    return for_each_batch(
        flags_and_payloads,
        process_batch,
        f"{folder}/_progress",
        trigger_interval,
        "update",
    )


def error_windows_table(spark: SparkSession, folder: str) -> SnapshotTable:
    """Return the table that ``track_error_windows`` maintains in ``folder``."""
    return SnapshotTable(spark, folder, day_of="window_start")


def track_error_windows(
    events: DataFrame,
    folder: str,
    window_seconds: int = 300,
    late_threshold_seconds: int = SECONDS_PER_HOUR,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the call count, error count and error rate per tumbling window and service.

    An event delivered more than ``late_threshold_seconds`` after its event time counts only in
    ``n_late``. Each batch rewrites only the day partitions whose windows changed.
    """
    table = error_windows_table(events.sparkSession, folder)
    event_time = F.col("event_time")
    key_columns = ["window_start", "event_source"]
    is_late = F.col("delivered_at") - event_time > interval_seconds(
        late_threshold_seconds
    )
    window_start = time_bucket_start(
        time_bucket(event_time, window_seconds), window_seconds
    )
    windows = (
        events.groupBy(window_start.alias("window_start"), "event_source")
        .agg(
            F.count_if(~is_late).alias("n_calls"),
            F.count_if(~is_late & F.col("error_code").isNotNull()).alias("n_errors"),
            F.count_if(is_late).alias("n_late"),
        )
        .withColumn("error_rate", F.try_divide("n_errors", "n_calls"))
    )

    def upsert_windows(updates: DataFrame, batch_number: int) -> None:
        with cached(updates):
            days, merged = distinct_days(updates, F.col("window_start")), updates
            if table.version >= 0:
                merged = updates.unionByName(
                    table.read(days).join(updates, key_columns, "anti")
                )
            table.write(merged, days, batch_number)

    return update_snapshots(windows, table, upsert_windows, trigger_interval, "update")
