"""Approximate metrics from mergeable, bounded-size sketches, which avoid shuffling raw values."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.sources.snapshots import SnapshotTable
from auditlake.sources.tables import read_table
from auditlake.workspace import scratch_folder

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# The relative rank error of a quantile is at most 1 / 10,000.
_QUANTILE_ACCURACY = 10_000
# The count error is at most about 4 / 10,000 of the total row count.
_TRACKED_ADDRESSES = 10_000


def daily_summaries(events: DataFrame) -> DataFrame:
    """Compute row counts and HLL sketches of principals and source IPs per account and day."""

    def build_sketch(col_name: str) -> Column:
        # Hash the values first because HLL sketches ignore empty strings.
        hashed = F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name))
        return F.hll_sketch_agg(hashed, _DISTINCT_PRECISION)

    return events.groupBy(
        "account_id", F.col("event_time").cast("date").alias("day")
    ).agg(
        F.count("*").alias("n_rows"),
        build_sketch("principal").alias("principals"),
        build_sketch("source_ip").alias("addresses"),
    )


def rolling_distinct_counts(summaries: DataFrame, n_days: int = 7) -> DataFrame:
    """Estimate distinct principals per day, and principals and IPs over the trailing ``n_days``."""
    is_current_day = F.col("offset") == 0

    def estimate_rolling_count(col_name: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(col_name))

    return (
        summaries.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(n_days - 1)))
        )
        .groupBy("account_id", F.date_add("day", F.col("offset")).alias("day"))
        .agg(
            F.max(F.when(is_current_day, F.col("n_rows"))).alias("n_rows"),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("principals"))).alias(
                "day_principals"
            ),
            estimate_rolling_count("principals").alias("week_principals"),
            estimate_rolling_count("addresses").alias("week_addresses"),
        )
        .filter(F.col("n_rows").isNotNull())
    )


def download_quantiles(events: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the maximum download size per account."""
    quantiles = F.percentile_approx("bytes_out", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        events.filter(F.col("bytes_out").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count("*").alias("n_downloads"),
            quantiles[0].alias("p50_bytes"),
            quantiles[1].alias("p90_bytes"),
            quantiles[2].alias("p99_bytes"),
            F.max("bytes_out").alias("max_bytes"),
        )
    )


def heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all source IPs that account for at least ``min_share`` of the rows.

    The result may include false positives, but none with less than half of ``min_share``.
    """
    share_cutoff = 0.75 * min_share
    max_items_tracked = max(_TRACKED_ADDRESSES, math.ceil(100 / min_share))
    top_k = F.expr(
        f"approx_top_k(source_ip, {math.ceil(2 / min_share)}, {max_items_tracked})"
    )
    return (
        events.filter(F.col("source_ip").isNotNull())
        .agg(top_k.alias("top"), F.count("*").alias("total_rows"))
        .select(F.inline("top").alias("source_ip", "est_rows"), "total_rows")
        .filter(F.col("est_rows") >= share_cutoff * F.col("total_rows"))
    )


def approx_distinct_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches per account and day, then estimate daily and weekly distinct principals."""
    summary_table = SnapshotTable(spark, scratch_folder(spark, "summaries"))
    summary_table.write(daily_summaries(read_table(spark, data_dir, "audit_events")))
    return rolling_distinct_counts(summary_table.read())


def approx_download_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report download size quantiles per account, as thresholds for data exfiltration alerts."""
    return download_quantiles(read_table(spark, data_dir, "audit_events"))


def heavy_hitter_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source IPs that each account for roughly 1% or more of all calls."""
    return heavy_hitters(read_table(spark, data_dir, "audit_events"))
