"""Incrementally load new and modified files into a flat table.

Changes are detected with a distributed join, so the file list is never collected on the driver.
Each batch is written and committed before the rows it replaces are deleted. If a run fails before
the commit, the next run rewrites the same batch; if it fails after, the next run first completes
the deletion. Batches with no replaced rows are never rewritten.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from auditlake.functions.keys import parse_key_from_path, key_range
from auditlake.operators.relational import with_row_key
from auditlake.plans.flat_table import FlatTable
from auditlake.plans.progress import (
    RANGE,
    ConversionCheckpoint,
    BatchSpec,
    plan_batches,
)
from auditlake.sources.arrivals import ArrivalLog
from auditlake.sources.batches import batch_path
from auditlake.sources.filesystem import exists
from auditlake.sources.flat_files import fetch_flat_lines, list_flat_files
from auditlake.sources.rewrites import remove_from_batches
from auditlake.workspace import cached, checkpointed, default_num_partitions

SOURCE_FILE = "source_file"
MAX_FILES_PER_BATCH = 100_000
COMPRESSED_BYTES_PER_BATCH = 16 << 30

BatchLoader = Callable[[DataFrame, str], DataFrame | None]


def convert_new_files(
    source: str,
    table: FlatTable,
    name: str | None = None,
    run_columns: Mapping[str, Column] | None = None,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
    arrivals: ArrivalLog | None = None,
) -> int:
    """Convert new or modified flat files under ``source``, regardless of their dates.

    The folder is listed on the executors. With ``arrivals``, subsequent runs list only the days
    with newly logged arrivals, and start no Spark job if there are none; an unlogged file may be
    missed until a run without ``arrivals``. ``run_columns``, such as the run date, are added to
    every row of this run; their names must match across runs. See ``Conversion`` for details.
    """
    spark = table.spark

    def read_lines(changed_files: DataFrame) -> DataFrame:
        lines = fetch_flat_lines(changed_files.select(SOURCE_FILE), SOURCE_FILE, source)
        return with_row_key(lines, "file_key", "line_no").withColumns(
            dict(run_columns or {})
        )

    def convert(days: Sequence[str] | None) -> int:
        files = with_stamp_and_range(
            list_flat_files(spark, source, days),
            parse_key_from_path(F.col("object_key")),
        )
        files = files.withColumnRenamed("object_key", SOURCE_FILE)
        return convert_lines(files, read_lines, table, name, max_files_per_batch)

    if arrivals is None:
        return convert(None)
    with arrivals.news(f"{table.folder}/_progress/arrivals") as days:
        is_published = name is None or spark.catalog.tableExists(name)
        return 0 if days == [] and is_published else convert(days)


def with_stamp_and_range(listing: DataFrame, key: Column) -> DataFrame:
    """Add ``stamp`` (a size and delivery time fingerprint) and ``key_range`` (from ``key``)."""
    fingerprint = F.concat_ws(" ", "size", "delivered_at")
    return listing.withColumns({"stamp": fingerprint, RANGE: key_range(key)})


def convert_lines(
    files: DataFrame,
    read_lines: Callable[[DataFrame], DataFrame],
    table: FlatTable,
    name: str | None = None,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> int:
    """Run a ``Conversion`` that appends ``read_lines`` output for each changed ``source_file``."""

    def load_batch(changed_files: DataFrame, batch_id: str) -> None:
        with cached(read_lines(changed_files)) as lines:
            table.append(lines, batch_id)

    if not table.exists():
        table.create(read_lines(files))
    return Conversion(
        table, [SOURCE_FILE], load_batch, name, max_files=max_files_per_batch
    ).run(files)


@dataclass(frozen=True)
class Conversion:
    """An incremental job that loads files into a table in batches.

    key: the columns that identify a source file, in both the file listing and the table.
    load: writes a set of files as one batch. It may return the files it rejected, which keep their
        existing rows. All other files have their rows replaced, even if they now produce none.
    name: if given, the table is published under this name after each batch.
    quarantine: a folder of batches where ``load`` also writes rows identified by ``key``. A file's
        quarantined rows are deleted when the file is reloaded.
    max_files, max_bytes: approximate limits on the size of a batch.
    """

    table: FlatTable
    key: Sequence[str]
    load: BatchLoader
    name: str | None = None
    quarantine: str | None = None
    max_files: int = MAX_FILES_PER_BATCH
    max_bytes: int = COMPRESSED_BYTES_PER_BATCH

    def run(self, files: DataFrame) -> int:
        """Load the ``files`` whose ``stamp`` differs from the checkpoint, and return their count.

        ``files`` must also have ``key_range`` and ``size``. Rows from unlisted files are retained.
        Nothing is written if there are no changes.
        """
        spark = self.table.spark
        key_columns = list(self.key)
        checkpoint = ConversionCheckpoint(
            spark, f"{self.table.folder}/_progress", key_columns
        )
        self._remove_replaced_rows(checkpoint)

        files = files.withColumns(
            dict.fromkeys(["seen_in", "rows_in"], F.lit(None).cast("string"))
        )
        range_stats = self._measure(files)
        digests = checkpoint.differing(
            {range_id: stats["digest"] for range_id, stats in range_stats.items()}
        )
        changed_files, range_stats = files.filter(F.col(RANGE).isin(*digests)), {
            r: range_stats[r] for r in digests
        }
        if checkpoint.knows_any(digests):
            converted_files = (
                checkpoint.read(digests)
                .withColumnRenamed("stamp", "old_stamp")
                .drop(RANGE)
            )
            changed_files = changed_files.drop("seen_in", "rows_in").join(
                converted_files, key_columns, "left"
            )
            changed_files = checkpointed(
                changed_files.filter(~F.col("stamp").eqNullSafe(F.col("old_stamp")))
            )
            range_stats = self._measure(changed_files)

        has_uncommitted_batch = exists(
            spark, batch_path(self.table.folder, checkpoint.next_batch_id)
        )
        batch_specs = list(
            plan_batches(
                {range_id: stats["load"] for range_id, stats in range_stats.items()}
            )
        )
        # Overwrite an interrupted run's uncommitted batch even if its source files no longer exist.
        for spec in batch_specs or [BatchSpec([])] * has_uncommitted_batch:
            batch = changed_files.filter(
                F.col(RANGE).isin(spec.ranges) & spec.has_part(*key_columns)
            )
            is_last_part = spec.part == spec.n_parts - 1
            checkpoint.commit(
                self._load(batch, checkpoint.next_batch_id),
                {
                    range_id: digests[range_id] if is_last_part else None
                    for range_id in spec.ranges
                },
                {
                    batch_id
                    for range_id in spec.ranges
                    for batch_id in range_stats[range_id]["outdated"]
                },
            )
            self._remove_replaced_rows(checkpoint)
        if self.name and not spark.catalog.tableExists(self.name):
            self.table.publish(self.name)
        return sum(stats["n_files"] for stats in range_stats.values())

    def _measure(self, files: DataFrame) -> dict[str, Row]:
        """Collect file statistics per key range; ranges are date-based, so the result is small."""
        n_files = F.count("*")
        estimated_batches = F.greatest(
            n_files / self.max_files, F.sum("size") / self.max_bytes
        )
        range_stats = files.groupBy(RANGE).agg(
            F.bit_xor(F.xxhash64(*self.key, "stamp")).alias("digest"),
            n_files.alias("n_files"),
            F.least(estimated_batches, n_files).alias("load"),
            F.array_union(F.collect_set("seen_in"), F.collect_set("rows_in")).alias(
                "outdated"
            ),
        )
        return {row[RANGE]: row for row in range_stats.collect()}

    def _load(self, files: DataFrame, batch_id: str) -> DataFrame:
        """Write and publish one batch, and return its files with updated checkpoint columns."""
        rejected_files = self.load(
            files.repartition(default_num_partitions(self.table.spark), *self.key),
            batch_id,
        )
        if self.name:
            self.table.publish(self.name, batch_id)
        data_batch_id = F.lit(batch_id)
        if rejected_files is not None:
            rejected_keys = rejected_files.select(
                *self.key, F.lit(True).alias("is_set_aside")
            )
            files = files.join(rejected_keys, list(self.key), "left")
            data_batch_id = F.when(F.col("is_set_aside"), F.col("rows_in")).otherwise(
                data_batch_id
            )
        return files.withColumns({"seen_in": F.lit(batch_id), "rows_in": data_batch_id})

    def _remove_replaced_rows(self, checkpoint: ConversionCheckpoint) -> None:
        if checkpoint.pending is None:
            return
        batch_id, ranges, stale_batch_ids = checkpoint.pending
        for folder, batch_column in (
            (self.table.folder, "rows_in"),
            (self.quarantine, "seen_in"),
        ):
            if folder:
                replaced_files = checkpoint.read(ranges).filter(
                    F.col(batch_column) == batch_id
                )
                remove_from_batches(
                    replaced_files.select(*self.key), folder, stale_batch_ids
                )
        if self.name:
            self.table.publish(self.name, batch_id)
        checkpoint.settle()
