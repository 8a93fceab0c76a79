"""Partition and compact stored data for efficient queries."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from auditlake.sources import catalog
from auditlake.sources.batches import BATCH_ID, write_batch
from auditlake.sources.tables import read_table, table_path
from auditlake.workspace import scratch_database, scratch_folder

EVENT_PARTITIONS = ("event_day", "region")

EVENTS_BY_NAME = """
SELECT event_name,
       count(*) AS n_events,
       count(DISTINCT principal) AS n_users,
       count_if(mfa) AS n_mfa
FROM {table}
GROUP BY event_name
"""

_TARGET_FILE_BYTES = 1 << 30
_LINES_PER_CHUNK = 1024


def load_events(
    events: DataFrame, table_dir: str, table_name: str, load_id: str
) -> None:
    """Load events into a table partitioned by event day and region, and register it in the catalog.

    Late-arriving events go to the partition for their event day. Each load writes to its own
    subdirectory there, so earlier loads are unaffected and a rerun overwrites only its own output.
    """
    spark = events.sparkSession
    dated_events = events.withColumn("event_day", F.col("event_time").cast("date"))
    # Rebalance to write few files per partition and split oversized partitions.
    write_batch(
        dated_events.hint("rebalance", *EVENT_PARTITIONS),
        table_dir,
        load_id,
        EVENT_PARTITIONS,
    )
    fields = [*dated_events.schema.fields, StructField(BATCH_ID, StringType())]
    catalog.ensure_table(
        spark, table_name, table_dir, fields, [*EVENT_PARTITIONS, BATCH_ID]
    )
    spark.catalog.recoverPartitions(table_name)


def compact_lines(
    lines: DataFrame, output_dir: str, file_bytes: int = _TARGET_FILE_BYTES
) -> DataFrame:
    """Compact flat lines into compressed Parquet files partitioned by ``day`` and read them back.

    Each day gets one file, plus one per ``file_bytes`` of uncompressed text. Every line keeps its
    source file and line number. A rerun overwrites only the day partitions in its input.
    """
    spark = lines.sparkSession
    dated_lines = lines.withColumn("day", F.col("written_at").cast("date"))
    daily_bytes = (
        dated_lines.groupBy("day")
        .agg(F.sum(F.octet_length("line")))
        .orderBy("day")
        .collect()
    )
    file_counts = [1 + n_bytes // file_bytes for _, n_bytes in daily_bytes]
    offsets = list(accumulate(file_counts, initial=0))
    file_ranges = spark.createDataFrame(
        [
            (day, offset, count)
            for (day, _), offset, count in zip(daily_bytes, offsets, file_counts)
        ],
        "day date, first_file int, n_files int",
    )

    chunk_hash = F.xxhash64("flat_key", F.floor(F.col("line_no") / _LINES_PER_CHUNK))
    partition_id = (F.col("first_file") + F.pmod(chunk_hash, "n_files")).cast("int")
    # file_ranges has one row per day, so it is small enough to broadcast.
    (
        dated_lines.join(F.broadcast(file_ranges), "day")
        .repartitionById(max(offsets[-1], 1), partition_id)
        .sortWithinPartitions("day", "flat_key", "line_no")
        .select(*dated_lines.columns)
        .write.options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
        .parquet(output_dir, mode="overwrite", partitionBy="day", compression="zstd")
    )
    return spark.read.schema(dated_lines.schema).parquet(output_dir)


def query_folder(
    spark: SparkSession, table_dir: str, table_name: str, sql: str
) -> DataFrame:
    """Register a Parquet directory as ``table_name`` and run ``sql``, which references it."""
    catalog.publish_parquet(spark, table_name, table_dir)
    return spark.sql(sql)


def compact_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the flat lines and report file, line and byte counts per day."""
    lines = read_table(spark, data_dir, "flat_lines")
    file_stats = (
        compact_lines(lines, scratch_folder(spark, "compacted"))
        .groupBy("day", "flat_key", F.col("_metadata.file_path").alias("file"))
        .agg(
            F.count("*").alias("n_lines"),
            F.sum(F.octet_length("line")).alias("n_bytes"),
        )
    )
    return file_stats.groupBy("day").agg(
        F.count_distinct("flat_key").alias("n_source_files"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_bytes").alias("n_bytes"),
        F.count_distinct("file").alias("n_files"),
    )


def sql_over_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the published table for event, distinct user and MFA event counts per event name."""
    table_name = f"{scratch_database(spark)}.audit_events"
    table_dir = table_path(data_dir, "audit_events")
    return query_folder(
        spark, table_dir, table_name, EVENTS_BY_NAME.format(table=table_name)
    )
