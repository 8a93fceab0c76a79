"""Discover the schema of a folder of flat files, and publish the folder as a catalog table."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auditlake.functions.expressions import split_lines
from auditlake.functions.json_values import starts_like_object, parse_strict
from auditlake.functions.keys import (
    FLAT_PARTITION_PATTERN,
    get_parent_folder,
    parse_key_from_path,
)
from auditlake.operators.budget import ColumnBudget, extend_schema
from auditlake.operators.census import describe_types, find_fields
from auditlake.operators.choice import typed_select
from auditlake.operators.schema import Field
from auditlake.sources import catalog
from auditlake.sources.flat_files import text_table
from auditlake.sources.objects import repartition_by_size, read_file_text, list_objects
from auditlake.sources.snapshots import SnapshotTable
from auditlake.workspace import checkpointed, materialize_with_metric

FLAT_TABLE = "flatfiles"
# View column that holds the partition date of each record's source file.
FILE_DAY = "_day"


def register_flat_folder(
    spark: SparkSession, folder: str, name: str = FLAT_TABLE
) -> None:
    """Create or refresh ``<name>_text``, with one row per line of the flat files in ``folder``.

    The folder is listed on the executors. Each subfolder with files is registered as a ``day`` and
    ``shard`` partition, which enables partition pruning. Files outside this directory layout get a
    null day and use their subfolder's path as the shard.
    """
    table = text_table(name)
    schema = StructType.fromDDL("value string, day date, shard string")
    options = {"lineSep": "\n"}
    catalog.ensure_table(
        spark, table, folder, schema.fields, ["day", "shard"], "text", options
    )

    path = F.col("path")
    day = _day_of(path)
    is_partition_path = path.rlike(rf"{FLAT_PARTITION_PATTERN}\z") & day.isNotNull()
    # Hash long paths because catalogs limit the length of partition values.
    fallback_shard = F.when(F.length(path) <= 64, path).otherwise(F.sha2(path, 256))
    shard = F.when(
        is_partition_path, F.regexp_extract(path, FLAT_PARTITION_PATTERN, 2)
    ).otherwise(fallback_shard)
    files = list_objects(spark, folder, skip_hidden=True)
    folders = files.select(
        get_parent_folder(F.col("object_key")).alias("path")
    ).distinct()
    catalog.set_partitions(
        table, folders.select(day.alias("day"), shard.alias("shard"), path)
    )


def crawl_flat_folder(
    spark: SparkSession,
    folder: str,
    name: str = FLAT_TABLE,
    budget: ColumnBudget = ColumnBudget(),
) -> Field:
    """Discover the schema of the flat files, and publish their records as the typed view ``name``.

    The view reads the files directly and has one column per top-level field; see
    ``choice.resolve_choices`` for the types. Its fields and types reflect the latest crawl.
    Filtering on its last column, ``_day``, prunes partitions.

    Returns the view's schema, which is also stored as a column comment on the text table. Spark
    would redact a table property if any field name contained a word like "secret". The full field
    list is not limited by ``budget`` and is stored in a separate table; see ``crawled_fields``.
    """
    register_flat_folder(spark, folder, name)
    table = text_table(name)
    fields = find_fields(fetch_lines(spark, name).select("line"))
    digest_expr = F.bit_xor(F.xxhash64(F.to_json("keys"), "kinds"))
    fields, digest = materialize_with_metric(checkpointed, fields, digest_expr)
    if (_load_last_crawl(spark, name) or {}).get("digest") != digest:
        _fields_table(spark, name).write(fields.select("keys", "kinds"))
    schema = Field.record([FILE_DAY])
    extend_schema(schema, fields, budget)
    crawl_metadata = {"digest": digest, "schema": schema.to_json()}
    catalog.set_column_comment(spark, table, "value", json.dumps(crawl_metadata))
    catalog.replace_view(
        spark, name, typed_select(schema, table, "value", {"day": FILE_DAY})
    )
    return schema


def fetch_lines(spark: SparkSession, name: str) -> DataFrame:
    """Read each ``line`` of a registered table's files, with its ``file_key`` and ``day``.

    Unlike a table scan, which collects every file status on the driver, this keeps the listing on
    the executors. Filtering on ``day`` still avoids opening files from other days.
    """
    folder = catalog.table_location(spark, text_table(name))
    key = F.col("object_key")
    # Skip in-progress Hadoop shell copies, as Spark's own readers do.
    files = list_objects(spark, folder, skip_hidden=True).filter(
        ~key.endswith("._COPYING_")
    )
    file_contents = repartition_by_size(files).select(
        parse_key_from_path(key).alias("file_key"),
        _day_of(key).alias("day"),
        read_file_text(F.lit(folder), key).alias("text"),
    )
    return file_contents.select(
        "file_key", "day", F.explode(split_lines(F.col("text"))).alias("line")
    )


def crawled_fields(spark: SparkSession, name: str) -> DataFrame:
    """Return the ``keys`` and ``kinds`` of every field found by the latest crawl."""
    return _fields_table(spark, name).read()


def view_schema(spark: SparkSession, name: str) -> Field:
    """Return the view schema saved by the latest crawl."""
    if (crawl_metadata := _load_last_crawl(spark, name)) is None:
        raise ValueError(f"Table {name} has not been crawled.")
    return Field.from_json(crawl_metadata["schema"], [FILE_DAY])


def describe_flat_table(spark: SparkSession, name: str) -> DataFrame:
    """Return each top-level field's type, and count the records and files where it is non-null."""
    line = F.col("line")
    is_non_null = ~F.is_variant_null("value")
    top_level_fields = F.when(
        starts_like_object(line), parse_strict(line, "map<string,variant>")
    )
    field_counts = (
        fetch_lines(spark, name)
        .select("file_key", F.explode(top_level_fields).alias("column_name", "value"))
        .groupBy("column_name")
        .agg(
            F.count_if(is_non_null).alias("n_records"),
            F.count_distinct(F.when(is_non_null, F.col("file_key"))).alias("n_files"),
        )
    )
    return describe_types(crawled_fields(spark, name)).join(field_counts, "column_name")


def _day_of(path: Column) -> Column:
    return F.regexp_extract(path, FLAT_PARTITION_PATTERN, 1).try_cast("date")


def _load_last_crawl(spark: SparkSession, name: str) -> dict | None:
    metadata_json = catalog.column_comment(spark, text_table(name), "value")
    return metadata_json and json.loads(metadata_json)


def _fields_table(spark: SparkSession, name: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{catalog.metadata_folder(spark, name)}/fields")
