"""Reports on log delivery latency and completeness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake.functions.keys import LogKeys, flat_key
from auditlake.functions.times import (
    SECONDS_PER_HOUR,
    micros_between,
    interval_seconds,
    seconds_between,
)
from auditlake.operators.events import first_deliveries
from auditlake.operators.timelines import with_neighbour
from auditlake.sources.logs import filter_log_files
from auditlake.sources.notices import parse_notifications
from auditlake.sources.tables import read_table

_ACCOUNT_AND_REGION = LogKeys().regex + "([^/]+)/"


def announced_objects(notifications: DataFrame) -> DataFrame:
    """Extract the bucket and the encoded and decoded object key from each distinct notification."""
    return parse_notifications(notifications.select("notice_id", "payload").distinct())


def unprocessed_files(
    notifications: DataFrame, flat_lines: DataFrame, files: DataFrame
) -> DataFrame:
    """Find log files that have a notification but no flattened output.

    Files that are still readable are flagged as ``replayable``.
    """
    notified_files = (
        filter_log_files(parse_notifications(notifications))
        .groupBy("object_key")
        .agg(
            F.min("received_at").alias("first_notice_at"),
            F.count_distinct("notice_id").alias("n_notices"),
        )
    )
    processed_keys = flat_lines.select("flat_key").distinct()
    # IS NULL is pushed down to Parquet statistics, so most file bodies are never read.
    corrupt_keys = files.filter(F.col("body").isNull()).select("object_key")
    readable_keys = files.select("object_key").join(corrupt_keys, "object_key", "anti")
    readable_keys = readable_keys.withColumn("replayable", F.lit(True))
    return (
        notified_files.join(
            processed_keys, flat_key(F.col("object_key")) == F.col("flat_key"), "anti"
        )
        .join(readable_keys, "object_key", "left")
        .fillna({"replayable": False})
    )


def find_delivery_gaps(
    files: DataFrame, threshold_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Find the longest delivery gap per account and region, and count gaps over the threshold."""
    object_key = F.col("object_key")
    group_cols = ["account_id", "region"]
    deliveries = (
        files.filter(object_key.rlike(_ACCOUNT_AND_REGION))
        .groupBy(
            F.regexp_extract(object_key, _ACCOUNT_AND_REGION, 1).alias("account_id"),
            F.regexp_extract(object_key, _ACCOUNT_AND_REGION, 2).alias("region"),
            "delivered_at",
        )
        .agg(F.count("*").alias("n_files"))
    )
    start = F.col("previous")
    end = F.col("delivered_at")
    gap = F.struct(micros_between(end, start), start.alias("start"), end.alias("end"))
    longest_gap = F.min(F.when(start.isNotNull(), gap))
    return (
        with_neighbour(deliveries, group_cols, ["delivered_at"], end, "previous")
        .groupBy(*group_cols)
        .agg(
            F.sum("n_files").alias("n_files"),
            F.max(end).alias("last_delivery"),
            longest_gap["start"].alias("gap_start"),
            longest_gap["end"].alias("gap_end"),
            F.count_if(end - start > interval_seconds(threshold_seconds)).alias(
                "n_long_gaps"
            ),
        )
    )


def delivery_lags(events: DataFrame) -> DataFrame:
    """Compute exact percentiles of first-delivery lag in seconds, per region and event day.

    Uses a histogram with one-second bins to avoid sorting a high-volume region in a single task.
    """
    event_time = F.col("event_time")
    delivered_at = F.col("delivered_at")
    lags = first_deliveries(
        events,
        "region",
        event_time.cast("date").alias("event_day"),
        seconds_between(event_time, delivered_at).alias("lag"),
        (delivered_at.cast("date") > event_time.cast("date")).alias("is_next_day"),
    )
    region_day_window = Window.partitionBy("region", "event_day")
    histogram = (
        lags.groupBy("region", "event_day", "lag")
        .agg(F.count("*").alias("n"), F.count_if("is_next_day").alias("n_next_day"))
        .withColumn("up_to", F.sum("n").over(region_day_window.orderBy("lag")))
        .withColumn("total", F.sum("n").over(region_day_window))
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("up_to") * 100 >= F.col("total") * percent, F.col("lag"))
        )

    return histogram.groupBy("region", "event_day").agg(
        F.sum("n").alias("n_events"),
        F.min("lag").alias("min_lag"),
        percentile(50).alias("p50_lag"),
        percentile(99).alias("p99_lag"),
        F.max("lag").alias("max_lag"),
        F.sum("n_next_day").alias("n_next_day"),
    )


def decode_object_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bucket and decoded object key of each delivery notification."""
    return announced_objects(read_table(spark, data_dir, "object_notices"))


def find_unprocessed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report log files whose processing failed silently."""
    tables = ("object_notices", "flat_lines", "log_files")
    return unprocessed_files(*(read_table(spark, data_dir, name) for name in tables))


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the longest gap between log deliveries for each account and region."""
    return find_delivery_gaps(read_table(spark, data_dir, "log_files"))


def delivery_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event delivery lag, to help schedule conversion runs."""
    return delivery_lags(read_table(spark, data_dir, "audit_events"))
