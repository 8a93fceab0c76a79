"""Alert on bursts of denied calls, tolerating late, out-of-order and duplicate events.

A late event can extend or merge bursts of any age, which a watermarked session window cannot
handle. Denials are therefore partitioned by day, and each batch recomputes only adjacent bursts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditlake.functions.times import explode_date_range, interval_seconds, time_bucket
from auditlake.operators.timelines import sessionize
from auditlake.sources.batches import read_daily_partitions, write_daily_partitions
from auditlake.sources.snapshots import SnapshotTable, distinct_days
from auditlake.streaming.runner import format_batch_id, update_snapshots
from auditlake.workspace import cached, checkpointed

_DENIAL_SCHEMA = (
    "principal string, event_time timestamp_ntz, event_id string, event_name string"
)
_BURST_KEY_COLUMNS = ["principal", "burst_start", "burst_end"]
_SLOT_KEY_COLUMNS = ["principal", "slot"]


def track_denied_bursts(
    events: DataFrame,
    folder: str,
    gap_seconds: int = 300,
    min_events: int = 5,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Sessionize each principal's denied calls into bursts with gaps of at most ``gap_seconds``.

    A burst with at least ``min_events`` distinct events is an alert; see ``read_burst_alerts``.
    """
    burst_store = _BurstStore(events.sparkSession, folder, gap_seconds, min_events)
    is_denial = (F.col("error_code") == "AccessDenied") & F.col("principal").isNotNull()
    denials = events.filter(is_denial).select(
        "principal", "event_time", "event_id", "event_name"
    )
    return update_snapshots(
        denials, burst_store.table, burst_store.update, trigger_interval
    )


def read_burst_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current alerts written by ``track_denied_bursts``."""
    is_first_day = F.col("day") == F.col("burst_start").cast("date")
    alerts = (
        _bursts_table(spark, folder).read().filter(F.col("is_alert") & is_first_day)
    )
    return alerts.drop("is_alert", "day")


def _bursts_table(spark: SparkSession, folder: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{folder}/bursts", day_of="day")


class _BurstStore:
    """Storage for denials and their bursts, including bursts below the alert threshold.

    Time is bucketed into slots as wide as the gap, so a slot belongs to at most one burst per
    principal and a new event can only affect bursts in its own or an adjacent slot. A burst is
    stored in every day partition it spans, so a batch does not need to scan earlier partitions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int, min_events: int
    ) -> None:
        self.table = _bursts_table(spark, folder)
        self._denials_folder = f"{folder}/denials"
        self._gap_seconds = gap_seconds
        self._min_events = min_events

    def update(self, new_denials: DataFrame, batch_number: int) -> None:
        with cached(new_denials):
            write_daily_partitions(
                new_denials,
                self._denials_folder,
                format_batch_id(batch_number),
                F.col("event_time"),
            )
            periods = checkpointed(self._affected_periods(new_denials))

        start = F.col("burst_start")
        end = F.col("burst_end")
        days = distinct_days(
            periods,
            explode_date_range(start, end + interval_seconds(self._gap_seconds)),
        )
        bursts = self._count(self._denials_within(periods, days))
        bursts = bursts.withColumn("day", explode_date_range(start, end))
        if self.table.version >= 0:
            bursts = bursts.unionByName(
                self.table.read(days).join(periods, _BURST_KEY_COLUMNS, "anti")
            )
        self.table.write(bursts, days, batch_number)

    def _affected_periods(self, new_denials: DataFrame) -> DataFrame:
        """Return new denials as zero-length periods, plus the stored bursts they may merge with."""
        new_periods = (
            new_denials.select("principal", "event_time", "event_time")
            .toDF(*_BURST_KEY_COLUMNS)
            .distinct()
        )
        if self.table.version < 0:
            return new_periods
        gap = interval_seconds(self._gap_seconds)
        event_time = F.col("event_time")
        candidate_bursts = self.table.read(
            distinct_days(
                new_denials, explode_date_range(event_time - gap, event_time + gap)
            )
        )
        nearby_slots = (
            self._with_slots(new_periods, margin=1).select(_SLOT_KEY_COLUMNS).distinct()
        )
        affected_bursts = self._with_slots(candidate_bursts).join(
            nearby_slots, _SLOT_KEY_COLUMNS, "semi"
        )
        return new_periods.union(affected_bursts.select(_BURST_KEY_COLUMNS).distinct())

    def _denials_within(self, periods: DataFrame, days: list[date]) -> DataFrame:
        denials = read_daily_partitions(
            self.table.spark, self._denials_folder, _DENIAL_SCHEMA, days
        )
        slotted_denials = denials.withColumn(
            "slot", time_bucket(F.col("event_time"), self._gap_seconds)
        )
        return slotted_denials.join(
            self._with_slots(periods).select(_SLOT_KEY_COLUMNS).distinct(),
            _SLOT_KEY_COLUMNS,
            "semi",
        )

    def _with_slots(self, periods: DataFrame, margin: int = 0) -> DataFrame:
        first_slot = time_bucket(F.col("burst_start"), self._gap_seconds) - margin
        last_slot = time_bucket(F.col("burst_end"), self._gap_seconds) + margin
        return periods.withColumn("slot", F.explode(F.sequence(first_slot, last_slot)))

    def _count(self, denials: DataFrame) -> DataFrame:
        detail_columns = ["event_id", "event_name"]
        n_events = F.count_distinct("event_id")
        return (
            sessionize(
                denials, "principal", "event_time", self._gap_seconds, detail_columns
            )
            .withColumnsRenamed(
                {"session_start": "burst_start", "session_end": "burst_end"}
            )
            .groupBy(_BURST_KEY_COLUMNS)
            .agg(
                n_events.alias("n_events"),
                F.count_distinct("event_name").alias("n_actions"),
                (n_events >= self._min_events).alias("is_alert"),
            )
        )
