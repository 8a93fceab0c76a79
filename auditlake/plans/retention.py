"""Archive events past their retention period, except those under investigation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.times import utc_timestamp
from auditlake.models.triage import latest_verdicts
from auditlake.sources.batches import list_batches, read_batches, write_batch
from auditlake.sources.filesystem import make_folder
from auditlake.sources.rewrites import remove_rows, with_source_file
from auditlake.sources.snapshots import SnapshotTable, distinct_days
from auditlake.sources.tables import read_table
from auditlake.workspace import scratch_folder, stored


def apply_retention(
    table: SnapshotTable, archive_dir: str, labels: DataFrame, cutoff: str
) -> None:
    """Move rows with an ``event_time`` before ``cutoff`` from ``table`` to ``archive_dir``.

    An event is on hold while its latest decided verdict in ``labels`` is suspicious. Only day
    partitions with expired rows are rewritten. The archive batch, keyed by table version, is
    written before the table commit, so an interrupted run loses no data and a retry overwrites
    its output. Finally, expired rows are purged from the files of superseded table versions.
    """
    held_ids = stored(latest_verdicts(labels).filter("verdict").select("event_id"))
    is_before_cutoff = F.col("event_time") < utc_timestamp(cutoff)
    expired = table.read().filter(is_before_cutoff).join(held_ids, "event_id", "anti")
    affected_days = distinct_days(expired, F.col("event_time"))
    batch_id = f"from-{table.version:09d}"
    if affected_days or batch_id in list_batches(table.spark, archive_dir):
        write_batch(expired, archive_dir, batch_id)
    if affected_days:
        events = table.read(affected_days)
        held_events = events.filter(is_before_cutoff).join(held_ids, "event_id", "semi")
        table.write(
            events.filter(~is_before_cutoff).unionByName(held_events), affected_days
        )
    to_purge = (
        with_source_file(table.read_superseded())
        .filter(is_before_cutoff)
        .join(held_ids, "event_id", "anti")
    )
    remove_rows(to_purge, ["event_id", "event_time"])


def expire_old_events(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-03-11 12:00:00"
) -> DataFrame:
    """Load events, apply retention twice, and count kept and archived rows by account and day."""
    base_dir = scratch_folder(spark, "retention")
    events = read_table(spark, data_dir, "audit_events")
    table = SnapshotTable(spark, f"{base_dir}/events", "event_time")
    archive_dir = f"{base_dir}/archive"
    table.write(events)
    make_folder(spark, archive_dir)
    for _ in range(2):
        apply_retention(
            table, archive_dir, read_table(spark, data_dir, "triage_labels"), cutoff
        )

    kept_at = F.col("kept_at")
    retained = table.read().select(
        "account_id", "event_time", F.col("event_time").alias("kept_at")
    )
    archived = read_batches(spark, archive_dir, events.schema).select(
        "account_id", "event_time"
    )
    return (
        retained.unionByName(archived, allowMissingColumns=True)
        .groupBy("account_id", F.col("event_time").cast("date").alias("event_day"))
        .agg(
            F.count(kept_at).alias("n_kept"),
            F.count_if(kept_at < utc_timestamp(cutoff)).alias("n_held"),
            F.count_if(kept_at.isNull()).alias("n_archived"),
            F.min(kept_at).alias("first_kept"),
        )
    )
