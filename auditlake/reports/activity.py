"""Reports on API call volume, errors, cross-account access and source networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake.functions.addresses import (
    ipv4_to_long,
    network_prefix,
    cidr_prefix_length,
)
from auditlake.operators.events import first_deliveries, is_change
from auditlake.sources.tables import read_table


def activity_totals(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Roll up calls, errors, principals and downloaded bytes by environment, account and day.

    ``level`` is the number of these dimensions that a row is grouped by. Events are pre-aggregated
    by account, day and principal to limit the number of rows the rollup expands.
    """
    day = F.col("event_time").cast("date").alias("day")
    failed = F.col("error_code").isNotNull().alias("failed")
    principal_totals = (
        first_deliveries(events, "account_id", day, "principal", failed, "bytes_out")
        .groupBy("account_id", "day", "principal")
        .agg(
            F.count("*").alias("n_events"),
            F.count_if("failed").alias("n_errors"),
            F.sum("bytes_out").alias("bytes_out"),
        )
    )
    rollup_cols = ("environment", "account_id", "day")
    return (
        principal_totals.join(
            accounts.select("account_id", "environment"), "account_id", "left"
        )
        .fillna({"environment": "unknown"})
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("level"),
            F.sum("n_events").alias("n_events"),
            F.sum("n_errors").alias("n_errors"),
            F.count_distinct("principal").alias("n_principals"),
            F.coalesce(F.sum("bytes_out"), F.lit(0)).alias("bytes_out"),
        )
        .select(
            "level", *rollup_cols, "n_events", "n_errors", "n_principals", "bytes_out"
        )
    )


def top_errors(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each service's ``top_n`` most frequent errors, with their rates per action."""
    action_cols = ("event_source", "event_name")
    failed = F.col("error_code").isNotNull()
    rank_window = Window.partitionBy("event_source").orderBy(
        F.desc("n_errors"), "event_name", "error_code"
    )
    return (
        events.groupBy(*action_cols, "error_code")
        .agg(
            F.count("*").alias("n_errors"),
            F.count_distinct(F.when(failed, F.col("principal"))).alias("n_principals"),
        )
        .withColumn(
            "error_rate",
            F.col("n_errors")
            / F.sum("n_errors").over(Window.partitionBy(*action_cols)),
        )
        .filter(failed)
        .withColumn("error_rank", F.row_number().over(rank_window))
        .filter(F.col("error_rank") <= top_n)
        .select(
            "event_source",
            "error_rank",
            "event_name",
            "error_code",
            "n_errors",
            "n_principals",
            "error_rate",
        )
    )


def cross_account_calls(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Summarize cross-account calls; ``outside`` flags caller accounts not in ``accounts``."""
    group_cols = ("caller_account_id", "account_id")
    is_cross_account = F.col("caller_account_id") != F.col("account_id")
    calls = first_deliveries(
        events,
        *group_cols,
        "principal",
        "event_time",
        "error_code",
        "read_only",
        where=is_cross_account,
    )
    totals = calls.groupBy(*group_cols).agg(
        F.count("*").alias("n_events"),
        F.count_if(F.col("error_code") == "AccessDenied").alias("n_denied"),
        F.count_if(is_change()).alias("n_changes"),
        F.count_distinct("principal").alias("n_principals"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    member_accounts = accounts.select(F.col("account_id").alias("member"))
    return totals.join(
        member_accounts, F.col("caller_account_id") == F.col("member"), "left"
    ).select(
        *group_cols,
        F.col("member").isNull().alias("outside"),
        *totals.columns[len(group_cols) :],
    )


def match_source_networks(events: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Look up each source IP in ``ip_ranges`` using longest-prefix matching.

    Each IP is equi-joined on its network prefix once per distinct prefix length, so the lookup
    cost does not grow with the number of ranges.
    """
    cidr, prefix_len = F.col("cidr"), F.col("length")
    networks = (
        ip_ranges.withColumn("length", cidr_prefix_length(cidr))
        .filter(prefix_len.isNotNull())
        .withColumn(
            "bits",
            network_prefix(ipv4_to_long(F.substring_index(cidr, "/", 1)), prefix_len),
        )
    )
    prefix_lengths = networks.agg(F.collect_set(prefix_len)).scalar()
    best_match = F.min(
        F.when(
            cidr.isNotNull(), F.struct(-prefix_len, cidr, "network_name", "category")
        )
    )
    return (
        events.filter(F.col("source_ip").isNotNull())
        .groupBy("source_ip")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("principal").alias("n_principals"),
        )
        .withColumn("address", ipv4_to_long(F.col("source_ip")))
        .withColumn("lengths", F.when(F.col("address").isNotNull(), prefix_lengths))
        .withColumn("length", F.explode_outer("lengths"))
        .withColumn("bits", network_prefix(F.col("address"), prefix_len))
        .join(networks, ["length", "bits"], "left")
        .groupBy(
            "source_ip",
            F.col("address").isNotNull().alias("is_ipv4"),
            "n_rows",
            "n_principals",
        )
        .agg(
            *(
                best_match[name].alias(name)
                for name in ("cidr", "network_name", "category")
            )
        )
        .select(
            "source_ip",
            "is_ipv4",
            "cidr",
            "network_name",
            "category",
            "n_rows",
            "n_principals",
        )
    )


def daily_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report activity by environment, account and day, with subtotals."""
    events = read_table(spark, data_dir, "audit_events")
    return activity_totals(events, read_table(spark, data_dir, "accounts"))


def top_errors_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three most frequent errors for each service."""
    return top_errors(read_table(spark, data_dir, "audit_events"))


def cross_account_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cross-account calls by caller account and target account."""
    events = read_table(spark, data_dir, "audit_events")
    return cross_account_calls(events, read_table(spark, data_dir, "accounts"))


def source_ip_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the known network, if any, that each source IP belongs to."""
    events = read_table(spark, data_dir, "audit_events")
    return match_source_networks(events, read_table(spark, data_dir, "ip_ranges"))
