"""Clean log objects from multiple buckets as they are created or overwritten.

Each flat file is written to its object's source bucket. A journal records every version with its
validation status, partitioned by key range so that a micro-batch reads only the ranges it needs.
Each micro-batch also writes a manifest of its flat files. Conversion resumes after the last
processed manifest, so buckets are never listed and a run with no new data starts no Spark job.
"""

from __future__ import annotations

from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditlake.functions.expressions import split_lines
from auditlake.functions.keys import FLAT_PREFIX, flat_file_path, key_range
from auditlake.operators.envelopes import OK, Cleaning, check_files
from auditlake.operators.relational import with_row_key
from auditlake.plans.flat_table import FlatTable
from auditlake.plans.incremental import MAX_FILES_PER_BATCH, SOURCE_FILE, convert_lines
from auditlake.plans.progress import RANGE
from auditlake.sources.batches import (
    BATCH_ID,
    batch_path,
    read_batches,
    read_partitions,
    write_batch,
)
from auditlake.sources.filesystem import VersionLog, make_folder
from auditlake.sources.flat_files import flat_content, readable_body
from auditlake.sources.logs import filter_log_files
from auditlake.sources.notices import parse_versioned_notifications
from auditlake.sources.objects import fetch_from_buckets, store_in_buckets
from auditlake.sources.versions import SUPERSEDED, ReadVersion, fetch_versions
from auditlake.streaming.runner import format_batch_id, for_each_batch
from auditlake.workspace import bounded_batches, cached

_OBJECT_KEY_COLUMNS = ["bucket", "object_key"]
_VERSION_ORDER_COLUMNS = ["stored_at", "sequencer", "version_id"]
_VERSION_KEY_COLUMNS = [*_OBJECT_KEY_COLUMNS, *_VERSION_ORDER_COLUMNS]
_WRITTEN_VERSION_SCHEMA = "bucket string, object_key string, version_id string, stored_at timestamp_ntz, sequencer string"
_JOURNAL_SCHEMA = (
    f"{_WRITTEN_VERSION_SCHEMA}, status string, bad_line_no int, n_records bigint"
)


def clean_notified_versions(
    notifications: DataFrame,
    bucket_uri_template: str,
    folder: str,
    cleaning_config: Cleaning = Cleaning(),
    trigger_interval: str | None = None,
    read_version: ReadVersion | None = None,
) -> StreamingQuery:
    """Clean each notified version into its bucket's ``flatfiles/`` and journal it in ``folder``.

    ``notifications`` is a stream of ``payload`` and ``received_at``. ``bucket_uri_template``
    locates a bucket, e.g. ``s3a://{bucket}``. An object's flat file holds its latest accepted
    version; rejected or missing versions and late notifications for older ones leave it unchanged.
    ``read_version`` is for buckets with versioning enabled; see ``sources.versions``.
    """

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        spark = batch.sparkSession
        batch_id = format_batch_id(batch_number)
        version_keys = batch.distinct().repartition(
            spark.sparkContext.defaultParallelism
        )
        fetched = fetch_versions(version_keys, bucket_uri_template, read_version)
        # A superseded version is not an invalid file and must not fail the stream in strict mode.
        body = F.when(F.col("absence") == SUPERSEDED, "").otherwise(F.col("body"))
        validated = check_files(fetched.withColumn("body", body), cleaning_config)
        status = F.coalesce("absence", "status").alias("status")
        journal_columns = [
            *_VERSION_KEY_COLUMNS,
            status,
            "bad_line_no",
            "n_records",
            _key_range(),
        ]
        with cached(validated.select(*journal_columns, "records")) as versions:
            key_ranges = [
                row[RANGE] for row in versions.select(RANGE).distinct().collect()
            ]
            journal = read_partitions(
                spark, f"{folder}/journal", _JOURNAL_SCHEMA, RANGE, key_ranges
            )
            prior_versions = journal.filter(F.col(BATCH_ID) < batch_id).join(
                versions, _OBJECT_KEY_COLUMNS, "semi"
            )
            candidates = versions.unionByName(prior_versions, allowMissingColumns=True)
            latest_versions = _get_latest_versions(candidates, "records").filter(
                F.col("records").isNotNull()
            )
            content = flat_content(F.col("records")).alias("content")
            written_files = store_in_buckets(
                latest_versions.select(*_VERSION_KEY_COLUMNS, _flat_path(), content),
                bucket_uri_template,
            )
            with bounded_batches(spark):
                write_batch(written_files.drop("path"), f"{folder}/written", batch_id)
            journal_entries = versions.drop("records").hint("rebalance", RANGE)
            write_batch(journal_entries, f"{folder}/journal", batch_id, [RANGE])
        if not (commit_log := _completed_batches(spark, folder)).has(batch_number):
            commit_log.add(batch_number, {})

    notified_versions = filter_log_files(
        parse_versioned_notifications(notifications), cleaning_config.keys
    )
    return for_each_batch(
        notified_versions, process_batch, f"{folder}/_progress", trigger_interval
    )


def read_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Read each notified version's ``status``: ok, missing, superseded or a rejection reason."""
    make_folder(spark, f"{folder}/journal")
    return read_batches(spark, f"{folder}/journal", _JOURNAL_SCHEMA).drop(RANGE)


def convert_journalled_files(
    bucket_uri_template: str,
    folder: str,
    table: FlatTable,
    table_name: str | None = None,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> int:
    """Incrementally load the flat files journalled in ``folder`` into ``table``.

    See ``plans.incremental.Conversion``. Rows include their source object and its ``version_id``.
    """
    spark = table.spark
    offset_log = VersionLog(spark, f"{table.folder}/_progress/batches_seen")
    _, n_processed = offset_log.last()
    pending_batches = list(
        takewhile(_completed_batches(spark, folder).has, count(n_processed or 0))
    )
    if (
        not pending_batches
        and table.exists()
        and (table_name is None or spark.catalog.tableExists(table_name))
    ):
        return 0
    manifest_paths = [
        batch_path(f"{folder}/written", format_batch_id(batch_number))
        for batch_number in pending_batches
    ]
    written_files = spark.read.schema(
        f"{_WRITTEN_VERSION_SCHEMA}, stored_bytes bigint"
    ).parquet(*manifest_paths)
    files = _get_latest_versions(
        written_files.withColumn("status", F.lit(OK)), "stored_bytes"
    ).select(
        F.concat_ws("/", F.url_encode("bucket"), "object_key").alias(SOURCE_FILE),
        F.concat_ws(" ", *_VERSION_ORDER_COLUMNS).alias("stamp"),
        F.col("stored_bytes").alias("size"),
        _key_range(),
        *_OBJECT_KEY_COLUMNS,
        "version_id",
    )

    def read_lines(changed_files: DataFrame) -> DataFrame:
        fetched = fetch_from_buckets(
            changed_files.select("*", _flat_path()), bucket_uri_template
        )
        records = F.posexplode(split_lines(readable_body())).alias("record_no", "line")
        lines = fetched.select(SOURCE_FILE, *_OBJECT_KEY_COLUMNS, "version_id", records)
        return with_row_key(lines, SOURCE_FILE, "record_no")

    n_converted = convert_lines(
        files, read_lines, table, table_name, max_files_per_batch
    )
    if pending_batches:
        offset_log.append(pending_batches[-1] + 1)
    return n_converted


def _completed_batches(spark: SparkSession, folder: str) -> VersionLog:
    return VersionLog(spark, f"{folder}/written/_completed")


def _key_range() -> Column:
    return key_range(F.col("object_key")).alias(RANGE)


def _get_latest_versions(versions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each object's latest accepted version; break ties numerically by sequencer, then id."""
    sequencer_digits = F.ltrim(F.upper("sequencer"), F.lit("0"))
    sort_key = F.struct(
        "stored_at",
        F.length(sequencer_digits),
        sequencer_digits,
        F.length("version_id"),
        "version_id",
    )
    latest = F.max_by(
        F.struct(*_VERSION_ORDER_COLUMNS, *extra_columns), sort_key
    ).alias("last")
    accepted = versions.filter(F.col("status") == OK)
    return (
        accepted.groupBy(*_OBJECT_KEY_COLUMNS)
        .agg(latest)
        .select(*_OBJECT_KEY_COLUMNS, "last.*")
    )


def _flat_path() -> Column:
    return F.concat(F.lit(FLAT_PREFIX), flat_file_path(F.col("object_key"))).alias(
        "path"
    )
