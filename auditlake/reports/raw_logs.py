"""Inspect raw log files, one cleaning step at a time.

These reports preview a step's effect on delivered logs before a job relies on it.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions import json_text, keys
from auditlake.functions.expressions import once
from auditlake.functions.json_text import NestedFields
from auditlake.functions.json_values import (
    is_json,
    get_members,
    starts_like_object,
    parse_strict,
    get_string,
)
from auditlake.operators.envelopes import UNWANTED_FIELDS, explode_lines, unnest
from auditlake.sources.filesystem import make_folder
from auditlake.sources.objects import decompress
from auditlake.sources.tables import read_table, read_text_table
from auditlake.workspace import scratch_folder, stored

_LOG = logging.getLogger(__name__)

_RECORD_KEY_COLUMNS = ("object_key", "line_no", "record_pos")


def filter_objects_by_prefix(files: DataFrame, prefix: str) -> DataFrame:
    """Return files whose key starts with the literal ``prefix``, with relative depth and size."""
    key = F.col("object_key")
    relative_key = F.substring(key, len(prefix) + 1, F.length(key))
    return files.filter(key.startswith(prefix)).select(
        "object_key",
        F.regexp_count(relative_key, F.lit("/")).alias("depth"),
        "delivered_at",
        F.octet_length("body").cast("long").alias("n_bytes"),
    )


def decompress_lines(objects: DataFrame, report_folder: str) -> DataFrame:
    """Decompress gzip ``content`` into lines in a single pass, without materializing the text.

    Corrupt objects are skipped. ``list_corrupt_objects`` lists them once the result is evaluated.
    """
    make_folder(objects.sparkSession, report_folder)
    _LOG.info("Unreadable objects are reported in %s.", report_folder)
    return explode_lines(
        decompress(objects.select("object_key", "content"), report_folder)
    )


def list_corrupt_objects(spark: SparkSession, report_folder: str) -> DataFrame:
    """Return the ``object_key`` of each corrupt object reported by ``decompress_lines``."""
    return spark.read.json(report_folder, schema="object_key string")


def find_flat_key_collisions(files: DataFrame) -> DataFrame:
    """Return each file's flat key, how many files share it, and which would overwrite the rest."""
    key = F.col("object_key")
    keyed_files = files.select(
        key, "delivered_at", keys.flat_key(key).alias("flat_key")
    )
    collisions = stored(
        keyed_files.groupBy("flat_key")
        .agg(
            F.count("*").cast("int").alias("n_sharing"),
            F.max(F.struct("delivered_at", key))["object_key"].alias("last_key"),
        )
        .filter(F.col("n_sharing") > 1)
    )
    return keyed_files.join(collisions, "flat_key", "left").select(
        key,
        "flat_key",
        F.coalesce("n_sharing", F.lit(1)).alias("n_sharing"),
        (key == F.coalesce("last_key", key)).alias("is_last"),
    )


def profile_json_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its JSON type (or ``invalid``), depth, and number and null counts."""
    line = F.col("line")
    masked = F.col("bare")
    numbers = F.col("numbers")
    n_longs = F.array_size(
        F.filter(numbers, lambda number: number.try_cast("long").isNotNull())
    )
    kind_by_first_char = F.expr(
        "map('{','struct', '[','array', '\"','string', 't','boolean', 'f','boolean', 'n','null')"
    )
    kind = F.coalesce(
        F.try_element_at(kind_by_first_char, F.regexp_extract(masked, r"\S", 0)),
        F.when(n_longs > 0, "long")
        .when(masked.isNotNull(), "double")
        .otherwise("invalid"),
    )
    return (
        lines.withColumn(
            "bare", once(F.when(is_json(line), json_text.blank_strings(line)))
        )
        .withColumn("numbers", json_text.extract_number_literals(masked))
        .withColumns(
            {
                "kind": kind,
                "depth": json_text.nesting_depth(masked),
                "n_longs": n_longs.cast("long"),
                "n_doubles": (F.array_size(numbers) - n_longs).cast("long"),
                "n_nulls": F.regexp_count(masked, F.lit("null")).cast("long"),
            }
        )
        .drop("line", "bare", "numbers")
    )


def sanitize_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with key-sanitized ``cleaned``; ``status`` is ok, collision or not_json."""
    line, cleaned = F.col("line"), F.col("cleaned")
    status = (
        F.when(parse_strict(cleaned).isNotNull(), "ok")
        .when(is_json(line), "collision")
        .otherwise("not_json")
    )
    is_ok = F.col("status") == "ok"
    renamed_keys = F.filter(
        json_text.all_keys(line), lambda key: key.rlike(json_text.NON_WORD)
    )
    return (
        lines.withColumn("cleaned", once(json_text.sanitize_keys(line)))
        .withColumn("status", once(status))
        .select(
            *lines.drop("line").columns,
            "status",
            F.when(is_ok, F.size(renamed_keys)).alias("n_renamed"),
            F.when(is_ok, json_text.count_key_characters(cleaned))
            .cast("long")
            .alias("key_chars"),
            F.when(is_ok, cleaned).alias("cleaned"),
        )
    )


def build_key_mapping(lines: DataFrame) -> DataFrame:
    """Map each key in the valid lines to its sanitized form and count the raw keys sharing it."""
    line = F.col("line")
    key_counts = (
        lines.select(
            F.explode(F.when(is_json(line), json_text.all_keys(line))).alias("raw_key")
        )
        .groupBy("raw_key")
        .agg(F.count("*").alias("n_uses"))
    )
    mapping = stored(
        key_counts.withColumn("clean_key", json_text.strip_non_word(F.col("raw_key")))
    )
    spelling_counts = stored(mapping.groupBy("clean_key").count())
    return mapping.join(spelling_counts, "clean_key").select(
        "raw_key",
        "clean_key",
        "n_uses",
        F.col("count").cast("int").alias("n_spellings"),
    )


def drop_record_fields(records: DataFrame, fields: NestedFields) -> DataFrame:
    """Remove ``fields`` from each ``record``, and add ``n_dropped``."""
    record = F.col("record")
    with_counts = records.withColumn("n_dropped", fields.count_in(record))
    return with_counts.withColumn("record", once(fields.drop_from(record)))


def _read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_lines(
        read_text_table(spark, data_dir, "log_files").select("object_key", "body")
    )


def _read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return unnest(_read_raw_lines(spark, data_dir)).filter(
        starts_like_object(F.col("record"))
    )


def _count_members(value: Column, path: str = "$") -> Column:
    return F.array_size(F.map_keys(get_members(value, path)))


def scan_prefix(
    spark: SparkSession, data_dir: str, prefix: str = "AuditLogs/000011110000/Trail/"
) -> DataFrame:
    """List the stored log files under an account's key prefix."""
    return filter_objects_by_prefix(read_table(spark, data_dir, "log_files"), prefix)


def scan_gzip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the gzip objects line by line, skipping corrupt objects."""
    objects = read_text_table(spark, data_dir, "gzip_objects")
    return decompress_lines(objects, scratch_folder(spark, "unreadable"))


def flat_object_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the flat key of each stored log file and any key collisions."""
    return find_flat_key_collisions(read_table(spark, data_dir, "log_files"))


def json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parse each line of the stored log files and profile its structure."""
    return profile_json_lines(_read_raw_lines(spark, data_dir))


def json_serialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each raw record as a single ASCII-only JSON line."""
    line = json_text.to_ascii_line(F.col("record")).alias("line")
    return _read_raw_records(spark, data_dir).select(*_RECORD_KEY_COLUMNS, line)


def sanitize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize the JSON keys in each line of the stored log files."""
    return sanitize_lines(_read_raw_lines(spark, data_dir))


def strip_non_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw field name to its sanitized name."""
    return build_key_mapping(_read_raw_lines(spark, data_dir))


def unnest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each parseable envelope into one row per element, even in files with invalid lines."""
    parsed = F.col("parsed")
    records = unnest(_read_raw_lines(spark, data_dir)).withColumn(
        "parsed", F.try_parse_json("record")
    )
    return records.select(
        *_RECORD_KEY_COLUMNS,
        get_string(parsed, "$.eventID").alias("event_id"),
        _count_members(parsed).alias("n_fields"),
        "record",
    )


def drop_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the unwanted fields from each raw record and count the keys left in both parents."""
    records = drop_record_fields(
        _read_raw_records(spark, data_dir), NestedFields(UNWANTED_FIELDS)
    )
    (response_field, _), (request_field, _) = UNWANTED_FIELDS
    parsed = F.col("parsed")
    return records.withColumn("parsed", F.try_parse_json("record")).select(
        *_RECORD_KEY_COLUMNS,
        "n_dropped",
        _count_members(parsed, f"$.{response_field}").alias("response_keys"),
        _count_members(parsed, f"$.{request_field}").alias("request_keys"),
        "record",
    )


def drop_response_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop only ``responseelements.version`` from each raw record."""
    records = drop_record_fields(
        _read_raw_records(spark, data_dir), NestedFields(UNWANTED_FIELDS[:1])
    )
    return records.select(*_RECORD_KEY_COLUMNS, "n_dropped", "record")


def drop_request_maxitems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop only ``requestparameters.maxitems`` from each raw record."""
    records = drop_record_fields(
        _read_raw_records(spark, data_dir), NestedFields(UNWANTED_FIELDS[1:])
    )
    return records.select(*_RECORD_KEY_COLUMNS, "n_dropped", "record")
