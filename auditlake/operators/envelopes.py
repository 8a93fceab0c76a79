"""Validate raw log files and extract cleaned records.

Each line of a log file is an envelope, ``{"Records": [record, ...]}``. A file is one row, so it
is validated and unnested within its input partition: nothing here shuffles or leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.expressions import array_sum, let, once, split_lines
from auditlake.functions.json_text import (
    NestedFields,
    extract_array_elements,
    exceeds_parser_limits,
    extract_array_objects,
    sanitize_keys,
    to_ascii_line,
)
from auditlake.functions.json_values import is_json, starts_like_object, parse_strict
from auditlake.functions.keys import LogKeys

# The key of the envelope's record array, and the (parent, member) pairs dropped from every record.
RECORDS_KEY = "Records"
UNWANTED_FIELDS = (("responseelements", "version"), ("requestparameters", "maxitems"))

OK = "ok"
UNREADABLE = "unreadable"

# Variants are limited to 128 MiB. A valid line over this size that fails to parse is too large.
_MAX_LINE_BYTES = 100 << 20


@dataclass(frozen=True)
class Cleaning:
    """Options for selecting and cleaning log files.

    keys: the filter for the objects that a job reads from a bucket or a stream.
    drop: the nested fields to drop from records, identified by their sanitized keys.
    ascii_only: write records as printable ASCII instead of UTF-8.
    fail_on_bad_file: fail the job on an invalid file instead of reporting it.
    """

    keys: LogKeys = LogKeys()
    drop: NestedFields = NestedFields(UNWANTED_FIELDS)
    ascii_only: bool = False
    fail_on_bad_file: bool = False


def explode_lines(files: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per line, with a zero-based ``line_no`` and ``line``."""
    lines = F.posexplode(split_lines(F.col("body"))).alias("line_no", "line")
    return files.select(*_other_columns(files, "body"), lines)


def unnest(lines: DataFrame, key: str = RECORDS_KEY) -> DataFrame:
    """Explode ``line`` into one row per envelope element, with ``record_pos`` and ``record``.

    Elements are not cleaned and may be of any type. A line that is not an envelope produces no
    rows and does not affect other lines.
    """
    line = F.col("line")
    elements = F.when(
        starts_like_object(line) & is_json(line), extract_array_elements(line, key)
    )
    records = F.posexplode(elements).alias("record_pos", "record")
    return lines.select(*_other_columns(lines, "line"), records)


def check_files(files: DataFrame, config: Cleaning = Cleaning()) -> DataFrame:
    """Validate each file (``object_key``, ``body``) as a whole and clean the valid ones.

    Adds these columns:

    status: ``ok``; ``unreadable`` for a null body; else the error on the first invalid line:
        ``malformed_json``, ``duplicate_key`` (two keys of an object collide once sanitized),
        ``bad_envelope`` (not an object with an array of objects under ``Records``) or
        ``too_large`` (exceeds Spark's parser limits on total size, string length or depth).
    bad_line_no: the zero-based index of that line.
    n_records: the number of records, 0 unless ok.
    records: their cleaned JSON in input order, null unless ok. Not computed if unused.
    """
    lines = split_lines(F.col("body"))
    cleaned = F.col("cleaned")
    counts = F.col("counts")
    bad_line_no = F.col("bad_line_no")
    first_bad_pos = F.array_position(
        F.transform(counts, lambda count: count.isNull()), True
    )
    status = (
        F.when(cleaned.isNull(), UNREADABLE)
        .when(bad_line_no.isNull(), OK)
        .otherwise(
            _rejection_reason(F.get(lines, bad_line_no), F.get(cleaned, bad_line_no))
        )
    )
    if config.fail_on_bad_file:
        status = let(status, _ok_or_raise)

    is_ok = F.col("status") == OK
    records = F.flatten(
        F.transform(cleaned, lambda line: extract_array_objects(line, RECORDS_KEY))
    )
    return (
        files.withColumn("cleaned", once(F.transform(lines, sanitize_keys)))
        .withColumn("counts", once(F.transform(cleaned, _count_records)))
        .withColumn("bad_line_no", (F.nullif(first_bad_pos, F.lit(0)) - 1).cast("int"))
        .withColumn("status", once(status))
        .select(
            *files.columns,
            "status",
            "bad_line_no",
            F.when(is_ok, array_sum(counts)).otherwise(0).alias("n_records"),
            F.when(
                is_ok, F.transform(records, lambda r: _format_record(r, config))
            ).alias("records"),
        )
    )


def accepted_records(checked_files: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per record of the accepted files: ``keep_cols``, ``record_no``, ``line``."""
    records = F.coalesce("records", F.array())
    return checked_files.select(
        *keep_cols, F.posexplode(records).alias("record_no", "line")
    )


def _count_records(line: Column) -> Column:
    """Count the records on a cleaned line; null if the line is invalid."""
    return let(
        parse_strict(line, f"struct<{RECORDS_KEY}:array<struct<>>>")[RECORDS_KEY],
        lambda records: F.when(
            F.forall(records, lambda r: r.isNotNull()), F.size(records)
        ),
    )


def _rejection_reason(raw_line: Column, cleaned_line: Column) -> Column:
    invalid = "malformed_json"
    return (
        F.when(
            ~is_json(raw_line),
            F.when(exceeds_parser_limits(raw_line), "too_large").otherwise(invalid),
        )
        .when(F.octet_length(cleaned_line) > _MAX_LINE_BYTES, "too_large")
        .when(parse_strict(cleaned_line).isNull(), "duplicate_key")
        .otherwise("bad_envelope")
    )


def _ok_or_raise(status: Column) -> Column:
    message = F.concat(F.lit("Rejected log file "), "object_key", F.lit(": "), status)
    return F.when(status == OK, status).otherwise(F.raise_error(message))


def _format_record(record: Column, config: Cleaning) -> Column:
    record = config.drop.drop_from(record)
    return to_ascii_line(record) if config.ascii_only else record


def _other_columns(df: DataFrame, excluded: str) -> list[str]:
    return [name for name in df.columns if name != excluded]
