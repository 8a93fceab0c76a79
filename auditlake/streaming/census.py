"""Incrementally update schema field statistics without rescanning old files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditlake.operators.census import Shapes
from auditlake.sources.snapshots import SnapshotTable
from auditlake.streaming.runner import update_snapshots


def track_field_stats(
    lines: DataFrame, table: SnapshotTable, trigger_interval: str | None = None
) -> StreamingQuery:
    """Merge field statistics from a stream (``flat_key``, ``written_at``, ``line``) into ``table``.

    The table has one row per ``path`` and ``kind``: ``n_values``, ``first_seen``, ``last_seen``
    and ``first_file``. All four aggregates are order-independent, so late data is always included.
    """

    def merge_batch(batch: DataFrame, batch_number: int) -> None:
        earliest = F.min(F.struct("written_at", "flat_key"))
        aggregates = [
            earliest["written_at"].alias("first_seen"),
            F.max("written_at").alias("last_seen"),
            earliest["flat_key"].alias("first_file"),
        ]
        stats = (
            Shapes(batch, aggregates=aggregates)
            .walk()
            .withColumnRenamed("weight", "n_values")
        )
        stats = stats.drop("shape_id", "value")
        if table.version >= 0:
            stats = stats.unionByName(table.read())
        table.write(_merge_field_stats(stats), version=batch_number)

    return update_snapshots(lines, table, merge_batch, trigger_interval)


def _merge_field_stats(stats: DataFrame) -> DataFrame:
    return stats.groupBy("path", "kind").agg(
        F.sum("n_values").alias("n_values"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min(F.struct("first_seen", "first_file"))["first_file"].alias("first_file"),
    )
