"""Skew-resistant window operations over each key's time-ordered rows.

A window partitioned by key alone would sort a hot key in a single task. These operators split each
key's rows into time slots, process each slot separately, and link the slots through one summary
row each. For any key, a task handles at most one slot's rows or one row per slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions.times import SECONDS_PER_HOUR, interval_seconds, time_bucket
from auditlake.workspace import checkpointed

_SLOT = "_slot"


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    name: str,
    following: bool = False,
) -> DataFrame:
    """Add a column ``name`` with the per-key lag of ``value``, or its lead if ``following``.

    ``order_cols`` must start with a time column and be unique within a key. Keys must not be null.
    """
    shift, boundary_agg = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    # Wrap the value in a struct to distinguish a null value from a missing neighbour.
    slot = time_bucket(F.col(order_cols[0]), SECONDS_PER_HOUR)
    wrapped = F.struct(value.alias(name))
    slotted = checkpointed(df.withColumns({_SLOT: slot, "_value": wrapped}))
    key_window = Window.partitionBy(*keys).orderBy(_SLOT)
    boundaries = (
        slotted.groupBy(*keys, _SLOT)
        .agg(boundary_agg("_value", F.struct(*order_cols)).alias("_edge"))
        .select(*keys, _SLOT, shift("_edge").over(key_window).alias("_carried"))
    )
    slot_window = Window.partitionBy(*keys, _SLOT).orderBy(*order_cols)
    neighbour = F.coalesce(shift("_value").over(slot_window), "_carried")
    return slotted.join(boundaries, [*keys, _SLOT]).select(
        *df.columns, neighbour[name].alias(name)
    )


def sessionize(
    df: DataFrame,
    key: str,
    time_col: str,
    idle_seconds: int,
    group_cols: Sequence[str] = (),
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Split each key's rows into sessions at inactivity gaps longer than ``idle_seconds``.

    The result has ``key``, ``session_start``, ``session_end``, ``group_cols`` and ``measures``.
    The measures are partial aggregates per slot, which the caller must aggregate again.

    The slot width equals the idle timeout, so a slot never contains more than one session.
    """
    partial_aggs = checkpointed(
        df.groupBy(
            key, time_bucket(F.col(time_col), idle_seconds).alias(_SLOT), *group_cols
        ).agg(
            F.min(time_col).alias("_first"), F.max(time_col).alias("_last"), *measures
        )
    )
    key_window = Window.partitionBy(key).orderBy(_SLOT)
    gap = F.col("_first") - F.lag("_last").over(key_window)
    is_new_session = gap.isNull() | (gap > interval_seconds(idle_seconds))
    sessions = (
        partial_aggs.groupBy(key, _SLOT)
        .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
        .withColumn("_opened", F.when(is_new_session, F.col("_first")))
        .withColumn("session_start", F.max("_opened").over(key_window))
        .withColumn(
            "session_end", F.max("_last").over(Window.partitionBy(key, "session_start"))
        )
        .select(key, _SLOT, "session_start", "session_end")
    )
    return partial_aggs.join(sessions, [key, _SLOT]).drop(_SLOT, "_first", "_last")


def with_overlapping_slots(
    df: DataFrame, time_col: str, back_seconds: int = 0, ahead_seconds: int = 0
) -> DataFrame:
    """Add ``slot`` and ``is_home``, replicating rows near a boundary into the adjacent slot.

    For each row with ``is_home``, a window partitioned by key and ``slot`` then contains all rows
    up to ``back_seconds`` before and ``ahead_seconds`` after it.
    """
    slot_seconds = max(SECONDS_PER_HOUR, 4 * (back_seconds + ahead_seconds))
    ts = F.col(time_col)
    start = ts - interval_seconds(ahead_seconds)
    end = ts + interval_seconds(back_seconds)
    slots = F.sequence(time_bucket(start, slot_seconds), time_bucket(end, slot_seconds))
    return df.withColumn("slot", F.explode(slots)).withColumn(
        "is_home", F.col("slot") == time_bucket(ts, slot_seconds)
    )
