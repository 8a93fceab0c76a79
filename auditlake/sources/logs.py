"""Read raw log files from a bucket as rows with an ``object_key`` and a text ``body``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.keys import LogKeys
from auditlake.sources.notices import parse_notifications
from auditlake.sources.objects import repartition_by_size, fetch_texts, list_objects


def filter_log_files(objects: DataFrame, key_filter: LogKeys = LogKeys()) -> DataFrame:
    """Keep the rows whose ``object_key`` identifies a log file."""
    return objects.filter(key_filter.match(F.col("object_key")))


def read_logs(
    spark: SparkSession, root: str, key_filter: LogKeys = LogKeys()
) -> DataFrame:
    """Recursively read the log files under ``root``, of any suffix, with their ``delivered_at``.

    ``body`` is null for an object that cannot be decompressed.
    """
    listing = filter_log_files(
        list_objects(spark, root, key_filter.prefix, since=key_filter.since), key_filter
    )
    return fetch_texts(repartition_by_size(listing), root).select(
        "object_key", "delivered_at", "body"
    )


def fetch_logs_by_key(df: DataFrame, root: str) -> DataFrame:
    """Fetch each distinct ``object_key`` of a batch or stream once; see ``fetch_texts``."""
    keys = df.select("object_key").dropDuplicates()
    # The rows are so small that Spark would otherwise coalesce all downloads into a single task.
    return fetch_texts(
        keys.repartition(df.sparkSession.sparkContext.defaultParallelism), root
    )


def fetch_notified_logs(
    notifications: DataFrame, root: str, key_filter: LogKeys = LogKeys()
) -> DataFrame:
    """Fetch each distinct log file in a batch or stream of notifications, without listing.

    ``body`` is null for an object that is missing or cannot be decompressed.
    """
    return fetch_logs_by_key(
        filter_log_files(parse_notifications(notifications), key_filter), root
    ).drop("found")
