"""Reports on identity and credential usage and misuse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake.functions.expressions import any_of
from auditlake.functions.times import MICROS_PER_SECOND, epoch_micros, utc_timestamp
from auditlake.operators.events import (
    first_deliveries,
    selective_first_deliveries,
    is_successful_call,
)
from auditlake.operators.timelines import with_overlapping_slots
from auditlake.sources.tables import read_table

SIGN_IN = "ConsoleLogin"


def compliance_findings(events: DataFrame) -> DataFrame:
    """Summarize root identity usage and successful console logins without MFA."""
    checks = {
        "root_use": F.col("identity_type") == "Root",
        "login_without_mfa": is_successful_call(SIGN_IN)
        & (F.col("mfa").isNull() | ~F.col("mfa")),
    }
    findings = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in checks.items()))
    )
    return (
        events.filter(any_of(checks.values()))
        .withColumn("finding", F.explode(findings))
        .groupBy("finding", "account_id", "principal")
        .agg(
            F.count_distinct("event_id").alias("n_events"),
            F.count_distinct("source_ip").alias("n_addresses"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )


def detect_brute_force_logins(
    events: DataFrame, window_seconds: int = 600, min_failures: int = 5
) -> DataFrame:
    """Find successful logins with at least ``min_failures`` failures in the lookback window.

    Uses a sweep line over each principal's timeline to avoid joining successes to failures.
    A failure increments the running counts when it occurs and decrements them when it expires.
    """
    is_attempt = (F.col("event_name") == SIGN_IN) & F.col("principal").isNotNull()
    failed = F.col("error_code").isNotNull().alias("failed")
    columns = ("principal", "event_time", "source_ip", failed)
    attempts = selective_first_deliveries(events, *columns, where=is_attempt)
    attempts = with_overlapping_slots(
        attempts, "event_time", back_seconds=window_seconds
    )
    steps = _sweep_steps(attempts.repartition("principal", "slot"), window_seconds)

    slot_window = Window.partitionBy("principal", "slot")
    asc_window = slot_window.orderBy("moment")
    desc_window = slot_window.orderBy(F.desc("moment"))
    failure_time = F.when(F.col("failures") == 1, F.col("event_time"))
    return (
        steps.withColumn("n_failures", F.sum("failures").over(asc_window))
        .withColumn("n_addresses", F.sum("addresses").over(asc_window))
        .withColumn("next_failure_at", F.min(failure_time).over(desc_window))
        .filter(~F.col("failed"))
        .groupBy("event_id", "principal", "event_time", "source_ip")
        .agg(
            F.max_by("n_failures", "moment").alias("n_failures"),
            F.min("next_failure_at").alias("first_failure_at"),
            F.max_by("n_addresses", "moment").alias("n_addresses"),
        )
        .filter(F.col("n_failures") >= min_failures)
    )


def _sweep_steps(attempts: DataFrame, window_seconds: int) -> DataFrame:
    """Emit two rows per attempt, each with a ``moment`` and ``failures``/``addresses`` deltas.

    A failure emits +1 on entering the window and -1 on leaving it. The address count changes only
    if no other failure from that IP is in the window. A success emits zero deltas that mark the
    bounds of its lookback window.
    """
    ts = epoch_micros(F.col("event_time"))
    window_micros = window_seconds * MICROS_PER_SECOND
    ip_window = Window.partitionBy("principal", "slot", "source_ip", "failed").orderBy(
        ts
    )

    def ip_count_delta(gap: Column) -> Column:
        changes_count = F.col("source_ip").isNotNull() & (
            gap.isNull() | (gap > window_micros)
        )
        return changes_count.cast("int")

    def make_step(step_ts: Column, failure_delta: int, ip_delta: Column) -> Column:
        fields = {
            "moment": step_ts,
            "failures": F.lit(failure_delta),
            "addresses": ip_delta,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    failure_steps = F.array(
        make_step(ts, 1, F.col("enters")),
        make_step(ts + window_micros + 1, -1, -F.col("leaves")),
    )
    success_steps = F.array(
        make_step(ts - window_micros, 0, F.lit(0)), make_step(ts, 0, F.lit(0))
    )
    steps = F.when(F.col("failed"), failure_steps).when(F.col("is_home"), success_steps)
    ip_deltas = {
        "enters": ip_count_delta(ts - F.lag(ts).over(ip_window)),
        "leaves": ip_count_delta(F.lead(ts).over(ip_window) - ts),
    }
    return attempts.withColumns(ip_deltas).select("*", F.inline(steps))


def find_first_seen_activity(events: DataFrame, cutoff: str) -> DataFrame:
    """Find regions, services and IPs that a principal first used at or after ``cutoff``.

    Only principals with activity before ``cutoff`` are included.
    """
    attributes = ["region", "event_source", "source_ip"]
    is_recent = F.col("event_time") >= utc_timestamp(cutoff)
    principal_events = events.filter(F.col("principal").isNotNull())
    return (
        principal_events.select(
            "principal",
            "event_time",
            F.when(is_recent, F.col("event_id")).alias("recent_id"),
            *attributes,
        )
        .unpivot(
            ["principal", "event_time", "recent_id"], attributes, "attribute", "value"
        )
        .filter(F.col("value").isNotNull())
        .groupBy("principal", "attribute", "value")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.count_distinct("recent_id").alias("n_events"),
        )
        .filter(F.col("first_seen") >= utc_timestamp(cutoff))
        .join(
            principal_events.filter(~is_recent).select("principal").distinct(),
            "principal",
            "semi",
        )
    )


def key_usage(keys: DataFrame, events: DataFrame, recent_since: str) -> DataFrame:
    """Return usage statistics and a ``status`` for each access key in the inventory.

    The status is the first match among ``used_after_disable``, ``disabled``, ``active`` (used
    since ``recent_since``) and ``new`` (created since then), defaulting to ``stale``.
    """
    has_key = F.col("access_key_id").isNotNull()
    latest_use = F.max(F.struct("event_time", "event_id", "event_source"))
    usage_stats = (
        first_deliveries(
            events, "access_key_id", "event_time", "event_source", where=has_key
        )
        .groupBy("access_key_id")
        .agg(
            F.count("*").alias("n_uses"),
            latest_use["event_time"].alias("last_used_at"),
            latest_use["event_source"].alias("last_service"),
        )
    )
    last_used_at = F.col("last_used_at")
    disabled_at = F.col("disabled_at")
    status = (
        F.when(last_used_at > disabled_at, "used_after_disable")
        .when(disabled_at.isNotNull(), "disabled")
        .when(last_used_at >= utc_timestamp(recent_since), "active")
        .when(F.col("created_at") >= utc_timestamp(recent_since), "new")
        .otherwise("stale")
    )
    return keys.join(usage_stats, "access_key_id", "left").select(
        "access_key_id",
        "principal",
        F.coalesce("n_uses", F.lit(0)).alias("n_uses"),
        "last_used_at",
        "last_service",
        status.alias("status"),
    )


def used_actions(events: DataFrame) -> DataFrame:
    """List successful actions and denied actions that never succeeded, by user or role and service.

    Calls are pre-aggregated to one row per action, so each collected list is bounded by the size
    of the service's API.
    """
    is_user_or_role = F.col("principal").isNotNull() & F.col("identity_type").isin(
        "User", "Role"
    )
    succeeded_at = F.when(F.col("error_code").isNull(), F.col("event_time"))
    was_used = F.col("last_success_at").isNotNull()

    def format_action_list(condition: Column) -> Column:
        return F.array_join(
            F.array_sort(F.collect_list(F.when(condition, F.col("event_name")))), ","
        )

    return (
        events.filter(is_user_or_role)
        .groupBy("principal", "event_source", "event_name")
        .agg(
            F.max(succeeded_at).alias("last_success_at"),
            F.bool_or(F.col("error_code") == "AccessDenied").alias("was_denied"),
        )
        .groupBy("principal", "event_source")
        .agg(
            format_action_list(was_used).alias("used_actions"),
            format_action_list(F.col("was_denied") & ~was_used).alias("denied_actions"),
            F.count_if(was_used).cast("int").alias("n_used"),
            F.max("last_success_at").alias("last_success_at"),
        )
    )


def root_use_and_weak_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the compliance checks for root usage and logins without MFA."""
    return compliance_findings(read_table(spark, data_dir, "audit_events"))


def failed_logins_before_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report logins that succeeded after five or more failures within ten minutes."""
    return detect_brute_force_logins(read_table(spark, data_dir, "audit_events"))


def first_seen_activity(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-03-25"
) -> DataFrame:
    """Report regions, services and IPs that existing principals recently started using."""
    return find_first_seen_activity(read_table(spark, data_dir, "audit_events"), cutoff)


def stale_access_keys(
    spark: SparkSession, data_dir: str, recent_since: str = "2024-03-18"
) -> DataFrame:
    """Report long-term key usage, flagging keys that are stale or were used while disabled."""
    keys = read_table(spark, data_dir, "access_keys")
    return key_usage(keys, read_table(spark, data_dir, "audit_events"), recent_since)


def actions_used_by_principal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the actions used by each user and role, as input for least-privilege policies."""
    return used_actions(read_table(spark, data_dir, "audit_events"))
