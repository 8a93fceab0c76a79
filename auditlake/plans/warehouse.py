"""Validate, deduplicate, upsert and export events for a SQL warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from auditlake.functions.expressions import column, once
from auditlake.functions.json_values import starts_like_object, parse_strict, get_string
from auditlake.functions.times import parse_event_time
from auditlake.sources.delimited import read_delimited, write_delimited
from auditlake.sources.snapshots import SnapshotTable, distinct_days
from auditlake.sources.tables import read_table, read_text_table
from auditlake.workspace import scratch_folder, stored

EVENT_VALUE_COLUMNS = ("event_time", "event_name", "error_code")

_LINE_ORDER = ("written_at", "flat_key", "line_no")
_RECORD_FIELDS = (
    "struct<eventID:variant,eventTime:variant,eventName:variant,errorCode:variant>"
)


def parse_event_columns(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with the parsed ``is_object``, ``event_id`` and ``EVENT_VALUE_COLUMNS``.

    Values of the wrong type, empty IDs and invalid timestamps become null.
    """
    line, record = F.col("line"), F.col("record")
    parsed = F.when(starts_like_object(line), parse_strict(line, _RECORD_FIELDS))
    event_columns = {
        "is_object": record.isNotNull(),
        "event_id": F.nullif(get_string(record["eventID"]), F.lit("")),
        "event_time": parse_event_time(get_string(record["eventTime"])),
        "event_name": get_string(record["eventName"]),
        "error_code": get_string(record["errorCode"]),
    }
    return (
        lines.withColumn("record", once(parsed))
        .withColumns(event_columns)
        .drop("line", "record")
    )


def validate_records(lines: DataFrame, quarantine_dir: str) -> DataFrame:
    """Assign each flat line a ``verdict`` and write rejected lines unchanged to ``quarantine_dir``.

    The verdict is the first match among ``not_object``, ``bad_id``, ``bad_time``, ``bad_name``
    and ``repeat`` (an earlier valid line has the same ID), or ``ok`` if none applies.
    """
    failure_reason = (
        F.when(~F.col("is_object"), "not_object")
        .when(F.col("event_id").isNull(), "bad_id")
        .when(F.col("event_time").isNull(), "bad_time")
        .when(F.coalesce("event_name", F.lit("")) == "", "bad_name")
    )
    valid_id = F.when(F.col("fault").isNull(), F.col("event_id")).alias("event_id")
    validated = stored(
        parse_event_columns(lines)
        .withColumn("fault", failure_reason)
        .select(*_LINE_ORDER, "fault", valid_id)
    )
    sort_key = F.struct(*_LINE_ORDER)
    duplicates = stored(
        validated.filter(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("n_copies"))
        .filter(F.col("n_copies") > 1)
    )
    verdict = F.coalesce(
        "fault", F.when(sort_key > F.col("first"), "repeat"), F.lit("ok")
    )
    results = stored(
        validated.join(duplicates, "event_id", "left").select(
            *_LINE_ORDER, verdict.alias("verdict")
        )
    )
    rejected_lines = lines.join(
        results.filter(F.col("verdict") != "ok"), list(_LINE_ORDER)
    )
    SnapshotTable(lines.sparkSession, quarantine_dir).write(rejected_lines)
    return results


def deduplicate(events: DataFrame) -> DataFrame:
    """Keep the earliest-delivered row per event, adding ``last_delivered_at`` and ``n_copies``.

    Reports that count distinct events detect this output and skip their own deduplication.
    """
    non_key_columns = [name for name in events.columns if name != "event_id"]
    return (
        events.groupBy("event_id")
        .agg(
            F.min_by(F.struct(*non_key_columns), "delivered_at").alias("row"),
            F.max("delivered_at").alias("last_delivered_at"),
            F.count("*").alias("n_copies"),
        )
        .select("event_id", "row.*", "last_delivered_at", "n_copies")
    )


def latest_events(events: DataFrame, *order_by: str) -> DataFrame:
    """Return each non-null ``event_id`` with its latest ``EVENT_VALUE_COLUMNS`` by ``order_by``."""
    latest = F.max_by(F.struct(*EVENT_VALUE_COLUMNS), F.struct(*order_by)).alias("row")
    events_with_id = events.filter(F.col("event_id").isNotNull())
    return events_with_id.groupBy("event_id").agg(latest).select("event_id", "row.*")


class EventTable:
    """A warehouse table with one row per event, partitioned by event day.

    Each row records the type and version of its last change. A merge rewrites only the affected
    day partitions and commits atomically.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._snapshots = SnapshotTable(spark, folder, day_of="event_time")

    def create(self, events: DataFrame) -> None:
        """Initialize the table from ``events``, which must have unique IDs."""
        self._snapshots.write(
            events.withColumns(self._stamp(F.lit("inserted"), 0)), version=0
        )

    def merge(self, source: DataFrame) -> int:
        """Upsert ``source``, which must have unique IDs, and return the new version.

        The merge is idempotent, so an interrupted run can safely be retried.
        """
        version = self._snapshots.version + 1
        values = F.struct(*EVENT_VALUE_COLUMNS)
        source, old_values = stored(source), F.col("old")
        # The semi-join lets Spark filter the table at scan time when the source is small.
        matched = self._snapshots.read().join(source, "event_id", "semi")
        change_type = F.when(old_values.isNull(), "inserted").otherwise("updated")
        changes = stored(
            source.join(
                matched.select("event_id", values.alias("old")), "event_id", "left"
            )
            .filter(~old_values.eqNullSafe(values))
            .withColumns(self._stamp(change_type, version))
        )
        previous_time = F.when(old_values.isNull(), F.col("event_time")).otherwise(
            old_values["event_time"]
        )
        affected_days = distinct_days(
            changes, F.explode(F.array("event_time", previous_time))
        )
        unchanged = self._snapshots.read(affected_days).join(
            changes, "event_id", "anti"
        )
        self._snapshots.write(
            unchanged.unionByName(changes.drop("old")), affected_days, version
        )
        return version

    def read(self, since_version: int) -> DataFrame:
        """Read all events, marking those last changed before ``since_version`` as ``unchanged``."""
        change_type = F.when(
            F.col("version") >= since_version, F.col("change")
        ).otherwise("unchanged")
        return self._snapshots.read().select(
            "event_id", *EVENT_VALUE_COLUMNS, change_type.alias("change")
        )

    @staticmethod
    def _stamp(change_type: Column, version: int) -> dict[str, Column]:
        return {"change": change_type, "version": F.lit(version)}


def export_events(events: DataFrame, output_dir: str) -> DataFrame:
    """Export scalar columns as delimited files and read them back to profile string widths."""
    exported = events.drop("resources")
    write_delimited(exported, output_dir)
    string_columns = [
        field.name
        for field in exported.schema
        if isinstance(field.dataType, StringType)
    ]

    def build_size_stats(column_name: str) -> Column:
        byte_length = F.octet_length(column(column_name))
        return F.struct(
            F.lit(column_name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(byte_length.isNull()).alias("n_null"),
            F.count_if(byte_length == 0).alias("n_empty"),
            F.max(byte_length).alias("max_bytes"),
            F.coalesce(F.sum(byte_length), F.lit(0)).alias("total_bytes"),
        )

    reloaded = read_delimited(events.sparkSession, output_dir, exported.schema)
    return reloaded.agg(
        F.array(*map(build_size_stats, string_columns)).alias("sizes")
    ).select(F.inline("sizes"))


def record_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flat lines that a warehouse load would accept or reject, by day and reason."""
    lines = read_text_table(spark, data_dir, "flat_lines")
    return (
        validate_records(lines, scratch_folder(spark, "quarantine"))
        .groupBy(F.col("written_at").cast("date").alias("day"), "verdict")
        .agg(
            F.count("*").alias("n_lines"), F.count_distinct("flat_key").alias("n_files")
        )
    )


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated event table and return each event with its delivery count."""
    table = SnapshotTable(spark, scratch_folder(spark, "events"))
    table.write(deduplicate(read_table(spark, data_dir, "audit_events")))
    return table.read().select(
        "event_id",
        "event_time",
        "event_name",
        "principal",
        "error_code",
        F.col("delivered_at").alias("first_delivered_at"),
        "last_delivered_at",
        "n_copies",
    )


def warehouse_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert flat lines into a table of previously loaded events and report each row's change."""
    table = EventTable(spark, scratch_folder(spark, "warehouse"))
    table.create(
        latest_events(read_table(spark, data_dir, "audit_events"), "delivered_at")
    )
    incoming_events = parse_event_columns(
        read_text_table(spark, data_dir, "flat_lines")
    )
    return table.read(
        since_version=table.merge(latest_events(incoming_events, *_LINE_ORDER))
    )


def warehouse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the event table for bulk loading and report each string column's required width."""
    events = read_table(spark, data_dir, "audit_events")
    return export_events(events, scratch_folder(spark, "export"))
