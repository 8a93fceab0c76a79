"""Register and manage external tables, partitions and views in the Spark catalog."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from auditlake.functions.expressions import quote_name, quote_text
from auditlake.functions.keys import percent_decode
from auditlake.sources.filesystem import qualify_path

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITIONS_PER_STATEMENT = 500


def table_location(spark: SparkSession, name: str) -> str:
    """Return the fully qualified storage location of a catalog table."""
    description = _describe_table(spark, name)
    if "location" not in description:
        raise ValueError(f"{name} is not a table over a folder.")
    return qualify_path(spark, description["location"])


def metadata_folder(spark: SparkSession, name: str) -> str:
    """Return the job metadata folder for table ``name``, under its database location."""
    database, _, table = name.rpartition(".")
    location = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return f"{location}/{table.lower()}.notes"


def ensure_table(
    spark: SparkSession,
    name: str,
    folder: str,
    fields: Sequence[StructField],
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> bool:
    """Create an external table at ``folder``, or add missing columns to the existing table.

    Returns whether the table was created. Nothing is ever dropped: raises ``ValueError`` if the
    existing table has a different location or a conflicting column type.
    """
    folder = qualify_path(spark, folder)
    if not spark.catalog.tableExists(name):
        clauses = [f"CREATE TABLE {name} ({_columns_ddl(fields)}) USING {file_format}"]
        if options:
            clauses.append(f"OPTIONS ({_key_value_sql(options)})")
        if partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quote_name, partition_by))})"
            )
        spark.sql(" ".join([*clauses, f"LOCATION {quote_text(folder)}"]))
        return True

    if table_location(spark, name) != folder:
        raise ValueError(f"Table {name} exists, but not over {folder}.")
    table_types = {
        field.name: field.dataType.simpleString() for field in spark.table(name).schema
    }
    conflicting_columns = [
        field.name
        for field in fields
        if table_types.get(field.name) not in (None, field.dataType.simpleString())
    ]
    if conflicting_columns:
        raise ValueError(
            f"Table {name} has other types for the columns {conflicting_columns}."
        )
    missing_fields = [field for field in fields if field.name not in table_types]
    if missing_fields:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_columns_ddl(missing_fields)})")
    spark.catalog.refreshTable(name)
    return False


def publish_parquet(spark: SparkSession, name: str, folder: str) -> None:
    """Create or update a table using the merged schema of the Parquet files in ``folder``.

    Columns missing from a file are read as null. Conflicting column types raise an error; use
    ``plans.parquet_crawl`` for batches whose types may conflict.
    """
    merged_df = spark.read.parquet(folder, mergeSchema=True)
    segments = merged_df.inputFiles()[0].split("/")[:-1]
    path_columns = [
        unquote(segment).partition("=")[0] for segment in segments if "=" in segment
    ]
    partition_by = [column for column in merged_df.columns if column in path_columns]
    ensure_table(spark, name, folder, merged_df.schema.fields, partition_by)
    if partition_by:
        spark.catalog.recoverPartitions(name)


def add_partitions(
    spark: SparkSession, name: str, column: str, values: Iterable[str]
) -> None:
    """Register the given partitions in the catalog without listing the table's other folders."""
    specs = [
        f"PARTITION ({quote_name(column)} = {quote_text(value)})" for value in values
    ]
    if specs:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(specs)}")


def set_partitions(name: str, target: DataFrame) -> None:
    """Sync an external table's catalog partitions to ``target`` without modifying any files.

    ``target`` has the partition columns, in order, and each partition's ``path`` relative to the
    table location. The comparison runs on the cluster; only the differences reach the driver.
    """
    spark = target.sparkSession
    columns = [column for column in target.columns if column != "path"]
    folder = table_location(spark, name)
    if not _is_external(spark, name):
        raise ValueError(
            f"Table {name} owns its files, and would lose them with a partition."
        )
    target_values = [
        F.coalesce(F.col(c).cast("string"), F.lit(_NULL_PARTITION)) for c in columns
    ]
    current_values = F.transform(
        F.split("partition", "/"),
        lambda part: percent_decode(F.substring_index(part, "=", -1)),
    )
    current = spark.sql(f"SHOW PARTITIONS {name}").select(
        current_values.alias("values"), "partition"
    )
    differences = (
        target.select(F.array(*target_values).alias("values"), "path")
        .join(current, "values", "full")
        .filter("path IS NULL OR partition IS NULL")
    )
    for rows in batched(differences.toLocalIterator(), _PARTITIONS_PER_STATEMENT):
        to_add, to_drop = [], []
        for row in rows:
            pairs = (
                f"{quote_name(c)} = {quote_text(v)}"
                for c, v in zip(columns, row["values"])
            )
            spec = f"PARTITION ({', '.join(pairs)})"
            if row.path is None:
                to_drop.append(spec)
            else:
                location = folder if row.path == "." else f"{folder}/{row.path}"
                to_add.append(f"{spec} LOCATION {quote_text(location)}")
        if to_add:
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(to_add)}")
        if to_drop:
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(to_drop)}")


def drop_external_table(spark: SparkSession, name: str, folder: str) -> None:
    """Drop a table if it is external and located at ``folder``. Its data files are preserved."""
    if _is_external(spark, name) and table_location(spark, name) == qualify_path(
        spark, folder
    ):
        spark.sql(f"DROP TABLE {name}")


def overwrite_table(name: str, df: DataFrame) -> None:
    """Create or overwrite a small table: write ``df`` to a new folder, then point the table to it."""
    spark = df.sparkSession
    folder = f"{metadata_folder(spark, name)}/{table_version(spark, name) + 1}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(folder)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {quote_text(folder)}")
    ensure_table(spark, name, folder, df.schema.fields)


def table_version(spark: SparkSession, name: str) -> int:
    """Return the number of times ``overwrite_table`` has written the table."""
    if not spark.catalog.tableExists(name):
        return 0
    parent_folder, _, version_folder = table_location(spark, name).rpartition("/")
    if parent_folder != qualify_path(spark, metadata_folder(spark, name)):
        raise ValueError(f"Table {name} exists, and belongs to another job.")
    return int(version_folder.partition("-")[0])


def list_tables_by_prefix(spark: SparkSession, prefix: str) -> list[str]:
    """List table names starting with ``prefix``, qualified if ``prefix`` includes a database."""
    database, dot, table_prefix = prefix.rpartition(".")
    in_clause = f"IN {database}" if database else ""
    rows = spark.sql(
        f"SHOW TABLES {in_clause} LIKE {quote_text(table_prefix + '*')}"
    ).collect()
    return [
        f"{database}{dot}{table_prefix}{row.tableName[len(table_prefix) :]}"
        for row in rows
    ]


def replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view."""
    # Use schema evolution: a fixed-schema view matches each column against all others per query.
    spark.sql(f"CREATE OR REPLACE VIEW {name} WITH SCHEMA EVOLUTION AS {query}")


def column_comment(spark: SparkSession, name: str, column: str) -> str | None:
    """Return a column's comment, or ``None`` if it has none."""
    return spark.table(name).schema[column].metadata.get("comment")


def set_column_comment(
    spark: SparkSession, name: str, column: str, comment: str
) -> None:
    """Set a column's comment, skipping the update if it is unchanged."""
    if column_comment(spark, name, column) != comment:
        spark.sql(
            f"ALTER TABLE {name} ALTER {quote_name(column)} COMMENT {quote_text(comment)}"
        )


def _describe_table(spark: SparkSession, name: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0])


def _is_external(spark: SparkSession, name: str) -> bool:
    return spark.catalog.getTable(name).tableType == "EXTERNAL"


def _columns_ddl(fields: Sequence[StructField]) -> str:
    return ", ".join(
        f"{quote_name(field.name)} {field.dataType.simpleString()}" for field in fields
    )


def _key_value_sql(values: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quote_text(key)} = {quote_text(value)}" for key, value in values.items()
    )
