"""Clean each log file as soon as its notification arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditlake.operators.envelopes import OK, Cleaning
from auditlake.plans.normalize import arrival_log, clean_and_write_files
from auditlake.sources.batches import BATCH_ID, batch_path, read_batches, write_batch
from auditlake.sources.logs import fetch_logs_by_key, filter_log_files
from auditlake.sources.notices import parse_notifications
from auditlake.streaming.runner import format_batch_id, for_each_batch
from auditlake.workspace import bounded_batches, cached

_NOTIFICATION_LOG_SCHEMA = "notice_id bigint, object_key string"
_FILE_LOG_SCHEMA = (
    "object_key string, found boolean, status string, bad_line_no int, n_records bigint"
)


def clean_notified_logs(
    notifications: DataFrame,
    source: str,
    target: str,
    cleaning_config: Cleaning = Cleaning(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Fetch each notified log file from the bucket at ``source`` and clean it into ``target``.

    ``notifications`` is a stream of ``notice_id`` and ``payload``. Only the referenced objects are
    read; the bucket is never listed. Flat file names are deterministic, so a duplicate notification
    or replayed batch overwrites the same output. Invalid and missing files are logged for
    ``read_file_outcomes`` and do not fail the stream.
    """

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        spark = batch.sparkSession
        batch_id = format_batch_id(batch_number)
        with cached(batch), bounded_batches(spark):
            write_batch(batch, f"{target}/notice_log", batch_id)
            file_statuses = clean_and_write_files(
                fetch_logs_by_key(batch, source), target, cleaning_config
            )
            write_batch(file_statuses, f"{target}/file_log", batch_id)
        file_log_path = batch_path(f"{target}/file_log", batch_id)
        arrival_log(spark, target).announce(
            spark.read.schema(file_statuses.schema).parquet(file_log_path)
        )

    notified_files = filter_log_files(
        parse_notifications(notifications), cleaning_config.keys
    ).select("notice_id", "object_key")
    return for_each_batch(
        notified_files, process_batch, f"{target}/_progress", trigger_interval
    )


def read_file_outcomes(spark: SparkSession, target: str) -> DataFrame:
    """Read each notified file's status, notification count and record count.

    The status is ``written``, ``rejected`` or ``missing``. As with the flat file, the latest
    attempt that found the file takes precedence.
    """
    status = (
        F.when(~F.col("found"), "missing")
        .when(F.col("status") == OK, "written")
        .otherwise("rejected")
    )
    attempt = F.struct("found", BATCH_ID, status.alias("outcome"), "n_records")
    attempts = read_batches(spark, f"{target}/file_log", _FILE_LOG_SCHEMA).groupBy(
        "object_key"
    )
    notifications = read_batches(
        spark, f"{target}/notice_log", _NOTIFICATION_LOG_SCHEMA
    ).groupBy("object_key")
    return (
        attempts.agg(F.max(attempt).alias("last"))
        .join(
            notifications.agg(F.count_distinct("notice_id").alias("n_notices")),
            "object_key",
        )
        .select(
            "object_key",
            F.col("last.outcome").alias("status"),
            "n_notices",
            "last.n_records",
        )
    )
