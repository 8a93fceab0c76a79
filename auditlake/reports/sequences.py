"""Detect principals that perform an ordered sequence of actions within a time window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake.functions.times import SECONDS_PER_HOUR, interval_seconds, time_bucket
from auditlake.operators.events import selective_first_deliveries, is_successful_call
from auditlake.sources.tables import read_table
from auditlake.workspace import stored

# A common attacker persistence technique: create a user, grant permissions, issue an access key.
BACKDOOR_SEQUENCE = ("CreateUser", "AttachUserPolicy", "CreateAccessKey")


def find_event_sequences(
    events: DataFrame, steps: Sequence[str], span_seconds: int
) -> DataFrame:
    """For each successful call of the first action, count the ``steps`` its principal completed.

    Each later step matches the principal's next successful call of that action, ordered by time
    and then ID, within ``span_seconds`` of the start. Other calls may occur in between, and one
    call may belong to several matches. Partial matches and candidate calls are unioned and sorted
    per principal and time bucket, which avoids a self-join.
    """
    is_step = is_successful_call(*steps) & F.col("principal").isNotNull()
    calls = selective_first_deliveries(
        events, "principal", "event_time", "event_name", where=is_step
    )
    calls = stored(calls.withColumn("at", F.struct("event_time", "event_id")))
    slot = time_bucket(F.col("event_time"), max(span_seconds, 1))
    matches = calls.filter(F.col("event_name") == steps[0]).select(
        "principal",
        slot.alias("slot"),
        "at",
        F.col("at").alias("start"),
        F.lit(1).alias("n_steps"),
    )

    # In descending order, a match sorts before its own last call, so its frame has only later calls.
    newest_first = Window.partitionBy("principal", "slot").orderBy(
        F.desc("at"), F.desc("n_steps")
    )
    lookahead = newest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    next_call = F.col("following")
    n_steps = F.col("n_steps")
    in_span = next_call["event_time"] <= F.col("start.event_time") + interval_seconds(
        span_seconds
    )
    for step_index, action in enumerate(steps[1:], start=1):
        candidates = calls.filter(F.col("event_name") == action).select(
            "principal", F.explode(F.array(slot - 1, slot)).alias("slot"), "at"
        )
        extends_match = (n_steps == step_index) & in_span
        matches = (
            matches.unionByName(candidates, allowMissingColumns=True)
            .withColumn(
                "following",
                F.min(F.when(n_steps.isNull(), F.col("at"))).over(lookahead),
            )
            .filter(n_steps.isNotNull())
            .withColumns(
                {
                    "at": F.when(extends_match, next_call).otherwise(F.col("at")),
                    "n_steps": F.when(extends_match, n_steps + 1).otherwise(n_steps),
                }
            )
            .drop("following")
        )
    return matches.select(
        F.col("start.event_id").alias("start_event_id"),
        "principal",
        F.col("start.event_time").alias("started_at"),
        n_steps,
        F.col("at.event_id").alias("last_event_id"),
        F.col("at.event_time").alias("last_at"),
        (n_steps == len(steps)).alias("complete"),
    )


def match_event_sequences(
    spark: SparkSession,
    data_dir: str,
    steps: Sequence[str] = BACKDOOR_SEQUENCE,
    span_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Match ``steps`` against the audit events; defaults to ``BACKDOOR_SEQUENCE`` within an hour."""
    return find_event_sequences(
        read_table(spark, data_dir, "audit_events"), steps, span_seconds
    )
