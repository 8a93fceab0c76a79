"""Convert cleaned records into flat Parquet tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.keys import FLAT_PARTITION_PATTERN
from auditlake.functions.times import utc_timestamp
from auditlake.operators.budget import ColumnBudget
from auditlake.operators.envelopes import OK, Cleaning, accepted_records, check_files
from auditlake.operators.relational import with_row_key
from auditlake.operators.sparse import SPARSE
from auditlake.plans.flat_table import FlatTable
from auditlake.plans.incremental import (
    COMPRESSED_BYTES_PER_BATCH,
    Conversion,
    with_stamp_and_range,
)
from auditlake.plans.progress import BatchSpec, plan_batches
from auditlake.plans.storage_layout import EVENTS_BY_NAME
from auditlake.sources import catalog
from auditlake.sources.batches import BATCH_ID, batch_path, write_batch
from auditlake.sources.flat_files import read_flat_table, text_table
from auditlake.sources.logs import filter_log_files
from auditlake.sources.objects import (
    fetch_from_buckets,
    fetch_texts,
    list_bucket_objects,
    list_objects,
)
from auditlake.sources.snapshots import distinct_days
from auditlake.sources.tables import read_text_table
from auditlake.workspace import cached, scratch_database, scratch_folder

TABLE_FOLDER = "parquettrails"
QUARANTINE_FOLDER = "quarantine"


def new_batch_id() -> str:
    """Generate a unique batch id that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def convert_table(
    spark: SparkSession,
    source_table: str,
    target: str,
    batch_id: str = "all",
    batch_bytes: int = COMPRESSED_BYTES_PER_BATCH,
    budget: ColumnBudget = ColumnBudget(),
) -> FlatTable:
    """Write the records of a registered flat-file table to ``<target>/parquettrails``.

    The schema is found from the data. The days are dealt into batches of about ``batch_bytes``,
    each of which lists and reads only its own partitions. They are named ``<batch_id>-<number>``,
    and a rerun replaces them. To convert only what is new, use ``incremental.convert_new_files``.
    """

    def format_day(day: Column) -> Column:
        return F.coalesce(day.try_cast("date").cast("string"), F.lit("unknown"))

    table = FlatTable(spark, f"{target}/{TABLE_FOLDER}", budget)
    source = catalog.table_location(spark, text_table(source_table))
    files_by_day = list_objects(spark, source, skip_hidden=True).groupBy(
        format_day(F.regexp_extract("object_key", FLAT_PARTITION_PATTERN, 1))
    )
    batch_specs = list(
        plan_batches(dict(files_by_day.agg(F.sum("size") / batch_bytes).collect()))
    )
    # Pad with empty batches so that every batch from a previous run is overwritten.
    n_existing = sum(name.rpartition("-")[0] == batch_id for name in table.batches())
    batch_specs += [BatchSpec([])] * (max(n_existing, 1) - len(batch_specs))
    for batch_no, spec in enumerate(batch_specs):
        lines = read_flat_table(
            spark, source_table, format_day(F.col("day")).isin(spec.ranges)
        )
        # file_key is derived from the file name, so a partial-day batch reads only its own files.
        lines = with_row_key(
            lines.filter(spec.has_part("file_key")), "file_key", "line_no"
        )
        with cached(lines):
            table.append(lines, f"{batch_id}-{batch_no:06d}")
    return table


def load_log_files(
    files: DataFrame,
    table: FlatTable,
    quarantine: str,
    batch_id: str,
    config: Cleaning = Cleaning(),
    key_cols: Sequence[str] = ("object_key",),
) -> DataFrame:
    """Load raw log files into a flat table as one batch, without intermediate flat files.

    Invalid files are written to ``quarantine`` with their ``key_cols`` and rejection reasons, and
    are returned. All columns of ``files`` except ``body`` are stored with each record. Reusing a
    batch id overwrites that batch in both the table and the quarantine.
    """
    is_invalid = F.col("status") != OK
    checked = check_files(files, config).withColumn(
        "body", F.when(is_invalid, F.col("body"))
    )
    rejected = checked.filter(is_invalid).select(
        *key_cols, "status", "bad_line_no", "n_records", "body"
    )
    with cached(checked):
        table.append(_log_records(checked, files, key_cols), batch_id)
        write_batch(rejected, quarantine, batch_id)
    return table.spark.read.schema(rejected.schema).parquet(
        batch_path(quarantine, batch_id)
    )


def logs_to_table(
    spark: SparkSession,
    source: str,
    target: str,
    table_name: str,
    config: Cleaning = Cleaning(),
    batch_bytes: int = COMPRESSED_BYTES_PER_BATCH,
    budget: ColumnBudget = ColumnBudget(),
) -> FlatTable:
    """Run the full pipeline from the ``source`` bucket to the published flat table ``table_name``.

    Rows go to ``<target>/parquettrails`` and invalid files to ``<target>/quarantine``. Each run
    reads only new or changed files, and loads them by day in batches of about ``batch_bytes``.
    A changed file's previous rows are deleted from both locations, even if it is now invalid.
    """

    def fetch(files: DataFrame) -> DataFrame:
        return fetch_texts(files, source).select("object_key", "delivered_at", "body")

    def load(files: DataFrame, batch_id: str) -> None:
        load_log_files(fetch(files), table, quarantine, batch_id, config)

    table = FlatTable(spark, f"{target}/{TABLE_FOLDER}", budget)
    key_cols = ["object_key"]
    quarantine = f"{target}/{QUARANTINE_FOLDER}"
    conversion = Conversion(
        table, key_cols, load, table_name, quarantine, max_bytes=batch_bytes
    )
    listing = list_objects(spark, source, config.keys.prefix, since=config.keys.since)
    _run_conversion(conversion, listing, fetch, config)
    return table


def sync_buckets(
    uri_template: str,
    buckets: Sequence[str],
    table: FlatTable,
    quarantine: str,
    config: Cleaning = Cleaning(),
    batch_bytes: int = COMPRESSED_BYTES_PER_BATCH,
) -> int:
    """Incrementally sync the logs in ``buckets`` to the table's directory as plain Parquet.

    ``uri_template`` locates a bucket, e.g. ``s3a://{bucket}``. Each run reads the current contents
    of new or overwritten objects only, and returns their count. An accepted object replaces its
    previous rows in the files that held them. A rejected object leaves the table unchanged and
    stays in ``quarantine`` until it is uploaded again. No view or catalog is required.
    """
    key_cols = ["bucket", "object_key"]

    def fetch(files: DataFrame) -> DataFrame:
        return fetch_from_buckets(files, uri_template, "object_key").select(
            *key_cols, "body"
        )

    def load(files: DataFrame, batch_id: str) -> DataFrame:
        return load_log_files(
            fetch(files), table, quarantine, batch_id, config, key_cols
        )

    conversion = Conversion(
        table, key_cols, load, quarantine=quarantine, max_bytes=batch_bytes
    )
    listing = list_bucket_objects(
        table.spark, uri_template, buckets, config.keys.prefix, config.keys.since
    )
    return _run_conversion(conversion, listing, fetch, config)


def _run_conversion(
    conversion: Conversion,
    listing: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    config: Cleaning,
) -> int:
    files = with_stamp_and_range(
        filter_log_files(listing, config.keys), F.col("object_key")
    )
    # Include the cleaning rules in the stamp so that changing them reprocesses every file.
    rules_hash = F.xxhash64(F.lit(repr(config.drop)))
    files = files.withColumn("stamp", F.concat_ws(" ", "stamp", rules_hash))
    if not conversion.table.exists():
        fetched = fetch(files)
        conversion.table.create(
            _log_records(check_files(fetched), fetched, conversion.key)
        )
    return conversion.run(files)


def _log_records(
    checked: DataFrame, files: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    metadata_cols = [name for name in files.columns if name != "body"]
    return with_row_key(
        accepted_records(checked, *metadata_cols), *key_cols, "record_no"
    )


def append_by_name(
    lines: DataFrame, table_name: str, batch_id: str | None = None
) -> FlatTable:
    """Append records to a registered flat table, looked up by its catalog name.

    Columns are matched by name. New fields become new columns, which are null in existing rows.
    """
    table = FlatTable(
        lines.sparkSession, catalog.table_location(lines.sparkSession, table_name)
    )
    batch_id = batch_id or new_batch_id()
    if batch_id in table.batches():
        raise ValueError(f"Table {table_name} already has a batch {batch_id}.")
    df = table.prepare(lines).withColumn(BATCH_ID, F.lit(batch_id))
    table.register(table_name, batch_id)
    df.write.saveAsTable(
        table_name, format="parquet", mode="append", partitionBy=BATCH_ID
    )
    return table


def action_totals(table: FlatTable, table_name: str) -> DataFrame:
    """Count events, distinct users and MFA events per action in the published ``table_name``."""
    layout = table.layout()
    events = table.spark.table(table_name).select(
        layout.value("eventName").alias("event_name"),
        layout.value("userIdentity.username").alias("principal"),
        layout.value("userIdentity.session.mfaused", "boolean").alias("mfa"),
    )
    return table.spark.sql(EVENTS_BY_NAME, table=events)


def keyed_flat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored flat lines and add their row keys."""
    return with_row_key(
        read_text_table(spark, data_dir, "flat_lines"), "flat_key", "line_no"
    )


def sink_catalog_table(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-04-03"
) -> DataFrame:
    """Create a table from lines before ``cutoff``, append the rest by name, and count each load."""
    lines = keyed_flat_lines(spark, data_dir)
    before_cutoff = F.col("written_at") < utc_timestamp(cutoff)
    table_name = f"{scratch_database(spark)}.{TABLE_FOLDER}"
    table = FlatTable(spark, scratch_folder(spark, TABLE_FOLDER))
    table.append(lines.filter(before_cutoff), "1")
    table.register(table_name)
    layout = append_by_name(lines.filter(~before_cutoff), table_name, "2").layout()

    df = spark.table(table_name).selectExpr(*layout.published_columns())
    return df.groupBy(
        F.col(BATCH_ID).cast("int").alias("load_no"),
        layout.value("eventSource").alias("event_source"),
    ).agg(
        F.count("*").alias("n_rows"),
        F.count(layout.value("tlsDetails.tlsVersion")).alias("n_tls"),
        F.count_if(layout.value("legacyRoute", "boolean")).alias("n_legacy"),
    )


def evolving_table_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the flat lines day by day, and read fields that changed type from the final view."""
    lines = keyed_flat_lines(spark, data_dir)
    written_at = F.col("written_at")
    table_name = f"{scratch_database(spark)}.{TABLE_FOLDER}"
    table = FlatTable(spark, scratch_folder(spark, TABLE_FOLDER))
    table.create(lines)
    table.publish(table_name)
    for day in sorted(distinct_days(lines, written_at)):
        table.append(lines.filter(written_at.cast("date") == day), day.isoformat())
        table.publish(table_name, day.isoformat())

    layout = table.layout()
    return spark.table(table_name).select(
        "flat_key",
        "line_no",
        layout.value("apiVersion").alias("api_version_string"),
        layout.value("apiVersion", "long").alias("api_version_long"),
        layout.value("edgeDetails").alias("edge_string"),
        layout.value("edgeDetails.site").alias("edge_site"),
        layout.value("tlsDetails.tlsVersion").alias("tls_version"),
    )


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the root table of the flat lines, and count the rows and values of each source file."""
    table = FlatTable(spark, scratch_folder(spark, TABLE_FOLDER))
    table.append(keyed_flat_lines(spark, data_dir), new_batch_id())
    df = table.read().select("flat_key", table.layout().n_values().alias("n_values"))
    return df.groupBy("flat_key").agg(
        F.count("*").alias("n_rows"), F.sum("n_values").alias("n_values")
    )


def publish_table(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-04-03"
) -> DataFrame:
    """Publish the flat lines before ``cutoff``, then all of them, and list the catalog's columns.

    ``since_load`` is the load (1 or 2) in which the column name first appeared. Rare keys that the
    column budget moves to a map are reported as the single column ``_sparse``.
    """
    lines = keyed_flat_lines(spark, data_dir)
    before_cutoff = F.col("written_at") < utc_timestamp(cutoff)
    table_name = f"{scratch_database(spark)}.{TABLE_FOLDER}"
    table = FlatTable(spark, scratch_folder(spark, TABLE_FOLDER))
    first_load: dict[str, int] = {}
    for load_no, load_filter in enumerate((before_cutoff, ~before_cutoff), start=1):
        table.append(lines.filter(load_filter), str(load_no))
        table.publish(table_name)
        first_load = {
            column: first_load.get(column, load_no)
            for column in spark.table(table_name).columns
        }

    labels = {
        SPARSE: "*",
        **{leaf.name: leaf.label for leaf in table.layout().leaves()},
    }
    columns = [
        (column, labels[column], data_type, first_load[column])
        for column, data_type in spark.table(table_name).dtypes
        if column in labels
    ]
    return spark.createDataFrame(
        columns, "column_name string, field string, data_type string, since_load int"
    )
