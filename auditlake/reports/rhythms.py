"""Analyze call activity over time: sessions, volume spikes and peak rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    time_bucket_start,
    time_bucket,
)
from auditlake.operators.events import first_deliveries
from auditlake.operators.timelines import sessionize, with_overlapping_slots
from auditlake.sources.tables import read_table


def sessions(events: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """Sessionize each principal's events, splitting on gaps longer than ``idle_seconds``."""
    calls = first_deliveries(
        events,
        "principal",
        "event_time",
        "source_ip",
        "event_name",
        F.col("error_code").isNotNull().alias("failed"),
        where=F.col("principal").isNotNull(),
    )
    counts = [F.count("*").alias("n_events"), F.count_if("failed").alias("n_errors")]
    return (
        sessionize(
            calls,
            "principal",
            "event_time",
            idle_seconds,
            ["source_ip", "event_name"],
            counts,
        )
        .groupBy("principal", "session_start", "session_end")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.sum("n_errors").alias("n_errors"),
            F.count_distinct("source_ip").alias("n_addresses"),
            F.count_distinct("event_name").alias("n_actions"),
        )
    )


def detect_spikes(
    events: DataFrame,
    baseline_hours: int = 168,
    min_events: int = 20,
    z_threshold: int = 4,
) -> DataFrame:
    """Find hours in which the rolling z-score of a principal's event count exceeds ``z_threshold``.

    The baseline is the preceding ``baseline_hours``. Hours without events count as 0, and hours
    without a full baseline are skipped. The window runs over one row per principal and hour. The
    comparison uses integer arithmetic, so rounding never flags a count exactly at the threshold.
    """
    hour = time_bucket(F.col("event_time"), SECONDS_PER_HOUR)
    first_hour = events.agg(F.min(hour)).scalar()
    hourly_counts = (
        events.filter(F.col("principal").isNotNull())
        .groupBy("principal", hour.alias("hour"))
        .agg(F.count_distinct("event_id").alias("n_events"))
    )
    baseline = (
        Window.partitionBy("principal")
        .orderBy("hour")
        .rangeBetween(-baseline_hours, -1)
    )
    count = F.col("n_events").cast("decimal(15, 0)")
    total = F.col("total")
    scaled_diff = count * baseline_hours - total
    scaled_variance = F.col("squares") * baseline_hours - total * total
    return (
        hourly_counts.withColumns(
            {
                "total": F.coalesce(F.sum(count).over(baseline), F.lit(0)).cast(
                    "decimal(15, 0)"
                ),
                "squares": F.coalesce(F.sum(count * count).over(baseline), F.lit(0)),
            }
        )
        .filter(
            (F.col("n_events") >= min_events)
            & (F.col("hour") >= first_hour + baseline_hours)
        )
        .filter(
            (scaled_diff > 0)
            & (scaled_diff * scaled_diff > scaled_variance * z_threshold**2)
        )
        .select(
            "principal",
            time_bucket_start(F.col("hour"), SECONDS_PER_HOUR).alias("hour_start"),
            "n_events",
            (total.cast("double") / baseline_hours).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / baseline_hours).alias("baseline_std"),
        )
    )


def compute_peak_rates(events: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Find the sliding window with the most calls for each account, region and service.

    Window counts are computed as the difference of two running totals, so the cost per event does
    not depend on the number of events in the window.
    """
    group_keys = ("account_id", "region", "event_source")
    throttled = (F.col("error_code") == "Throttling").alias("throttled")
    counts_by_timestamp = (
        first_deliveries(events, *group_keys, "event_time", throttled)
        .groupBy(*group_keys, "event_time")
        .agg(
            F.count("*").alias("n_events"), F.count_if("throttled").alias("n_throttled")
        )
    )
    window = Window.partitionBy(*group_keys, "slot").orderBy(
        epoch_micros(F.col("event_time"))
    )

    def sliding_sum(name: str) -> Column:
        end_offset = window_seconds * MICROS_PER_SECOND - 1
        total_at_end = F.sum(name).over(
            window.rangeBetween(Window.unboundedPreceding, end_offset)
        )
        return total_at_end - F.sum(name).over(window) + F.col(name)

    peak = F.min(F.struct((-F.col("calls")).alias("fewer"), "event_time", "throttled"))
    return (
        with_overlapping_slots(
            counts_by_timestamp, "event_time", ahead_seconds=window_seconds
        )
        .withColumns(
            {"calls": sliding_sum("n_events"), "throttled": sliding_sum("n_throttled")}
        )
        .filter("is_home")
        .groupBy(*group_keys)
        .agg(
            F.max("calls").alias("peak_calls"),
            peak["event_time"].alias("peak_start"),
            peak["throttled"].alias("n_throttled"),
            F.sum("n_events").alias("n_events"),
        )
    )


def principal_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each principal's activity with a 30-minute inactivity timeout."""
    return sessions(read_table(spark, data_dir, "audit_events"))


def call_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly spikes in each principal's call volume relative to its preceding week."""
    return detect_spikes(read_table(spark, data_dir, "audit_events"))


def peak_call_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak calls per minute by account, region and service to help diagnose throttling."""
    return compute_peak_rates(read_table(spark, data_dir, "audit_events"))
