"""Normalize raw log files into flat files and quarantine invalid files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.expressions import once
from auditlake.functions.json_text import NestedFields, all_keys, count_key_characters
from auditlake.functions.json_values import is_json, starts_like_object, get_string
from auditlake.functions.keys import FLAT_PREFIX
from auditlake.operators.envelopes import (
    OK,
    UNREADABLE,
    UNWANTED_FIELDS,
    Cleaning,
    check_files,
)
from auditlake.sources.arrivals import ArrivalLog
from auditlake.sources.flat_files import (
    read_flat_files,
    write_flat_files,
    write_flat_lines,
)
from auditlake.sources.logs import filter_log_files, read_logs
from auditlake.sources.objects import decompress
from auditlake.sources.snapshots import SnapshotTable
from auditlake.sources.tables import read_text_table
from auditlake.workspace import bounded_batches, scratch_folder, stored

VERDICT_COLUMNS = ("object_key", "status", "bad_line_no", "n_records")


def flat_folder(target_dir: str) -> str:
    """Return the flat file directory under ``target_dir``."""
    return f"{target_dir}/{FLAT_PREFIX}".rstrip("/")


def arrival_log(spark: SparkSession, target_dir: str) -> ArrivalLog:
    """Return the log in which cleaning jobs record the flat files written to ``target_dir``."""
    return ArrivalLog(spark, f"{target_dir}/_arrivals")


def clean_and_write_files(
    files: DataFrame, target_dir: str, config: Cleaning = Cleaning()
) -> DataFrame:
    """Write a flat file per valid log file and return all validation results, without ``body``.

    If a previously written file is now invalid, its flat file is truncated, unless the ``found``
    column marks the source as missing. Validation, cleaning and writing run lazily in a single
    stage when the result is evaluated.
    """
    validated = check_files(files, config).drop("body")
    return write_flat_files(validated, flat_folder(target_dir))


def normalize_files(
    files: DataFrame, target_dir: str, config: Cleaning = Cleaning()
) -> DataFrame:
    """Normalize ``files`` (``object_key``, ``body``) into ``<target_dir>/flatfiles``.

    Returns the run report, saved in ``<target_dir>/file_report``: each file's status, its first
    invalid line, and the path and size of its flat file. A rerun overwrites both outputs. The
    files are then recorded in the target's ``arrival_log``.
    """
    report = SnapshotTable(files.sparkSession, f"{target_dir}/file_report")
    with bounded_batches(files.sparkSession):
        report.write(
            clean_and_write_files(
                files.select("object_key", "body"), target_dir, config
            )
        )
    arrival_log(files.sparkSession, target_dir).announce(report.read())
    return report.read()


def normalize_folder(
    spark: SparkSession, source_dir: str, target_dir: str, config: Cleaning = Cleaning()
) -> DataFrame:
    """Run ``normalize_files`` on all gzipped log files in the bucket at ``source_dir``."""
    return normalize_files(
        read_logs(spark, source_dir, config.keys), target_dir, config
    )


def quarantine_bad_files(
    files: DataFrame, quarantine_dir: str, fail_on_bad_file: bool = False
) -> DataFrame:
    """Validate files, quarantine invalid ones with their failure reasons, and return all results.

    With ``fail_on_bad_file``, the job fails on the first invalid file and nothing is written.
    """
    validated = check_files(files, Cleaning(fail_on_bad_file=fail_on_bad_file))
    is_invalid = F.col("status") != OK
    results = stored(
        validated.select(
            *VERDICT_COLUMNS, F.when(is_invalid, F.col("body")).alias("body")
        )
    )
    SnapshotTable(files.sparkSession, quarantine_dir).write(
        results.filter(is_invalid).drop("n_records")
    )
    return results.drop("body")


def repair_records(
    lines: DataFrame, fields: NestedFields, output_dir: str
) -> DataFrame:
    """Drop ``fields`` from flat file lines and write the result as flat files to ``output_dir``.

    Every line keeps its ``file_key`` and ``line_no``. Lines that are not JSON objects are written
    unchanged. Returns only the JSON records, each with its dropped field count in ``n_dropped``.
    """
    line = F.col("line")
    is_record = F.col("is_record")
    repaired = stored(
        lines.withColumn(
            "is_record", once(starts_like_object(line) & is_json(line))
        ).select(
            "file_key",
            "line_no",
            F.when(is_record, fields.count_in(line)).alias("n_dropped"),
            F.when(is_record, fields.drop_from(line)).otherwise(line).alias("line"),
        )
    )
    write_flat_lines(repaired, output_dir)
    return repaired.filter(F.col("n_dropped").isNotNull())


def outcome() -> Column:
    """Map a file's ``status`` to ``written``, ``unreadable`` or ``rejected``."""
    status = F.col("status")
    return (
        F.when(status == OK, "written")
        .when(status == UNREADABLE, status)
        .otherwise("rejected")
    )


def backfill_gzip_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill flat files from archived logs and report each object's status and output counts."""
    target_dir = scratch_folder(spark, "backfill")
    archived_logs = filter_log_files(read_text_table(spark, data_dir, "gzip_objects"))
    report = normalize_files(decompress(archived_logs), target_dir)
    output_counts = (
        read_flat_files(spark, flat_folder(target_dir))
        .groupBy(F.col("file_key").alias("object_key"))
        .agg(
            F.count("*").alias("n_records"),
            F.sum(count_key_characters(F.col("line"))).alias("key_chars"),
        )
    )
    outcomes = report.select("object_key", outcome().alias("status"))
    return outcomes.join(output_counts, "object_key", "left").fillna(0)


def validate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each stored log file as a whole and return the validation results."""
    files = read_text_table(spark, data_dir, "log_files")
    return quarantine_bad_files(files, scratch_folder(spark, "quarantine"))


def drop_fields_any_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop unwanted fields from flat records, including case variants that cleaning missed."""
    lines = read_text_table(spark, data_dir, "flat_lines").withColumnRenamed(
        "flat_key", "file_key"
    )
    fields_to_drop = NestedFields(UNWANTED_FIELDS, ignore_case=True)
    return repair_records(
        lines, fields_to_drop, scratch_folder(spark, "repaired")
    ).select(
        F.col("file_key").alias("flat_key"),
        "line_no",
        "n_dropped",
        F.size(all_keys(F.col("line"))).alias("n_keys"),
        F.col("line").alias("record"),
    )


def sink_ndjson_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a flat file for each valid stored log file and summarize each output file."""
    target_dir = scratch_folder(spark, "flat")
    report = normalize_files(
        filter_log_files(read_text_table(spark, data_dir, "log_files")), target_dir
    )
    event_id = get_string(F.try_parse_json("line"), "$.eventID")
    file_stats = (
        read_flat_files(spark, flat_folder(target_dir))
        .select(
            F.col("file_key").alias("object_key"), "line_no", event_id.alias("event_id")
        )
        .groupBy("object_key")
        .agg(
            F.count("*").alias("n_lines"),
            F.min_by("event_id", "line_no").alias("first_event_id"),
            F.max_by("event_id", "line_no").alias("last_event_id"),
        )
    )
    written_files = report.filter(F.col("status") == OK).select("object_key", "path")
    return written_files.join(file_stats, "object_key", "left").fillna(0)
