"""Publish a Parquet folder with inconsistent types, nesting and column names as a single table.

Each subfolder is a batch. Subsequent crawls detect added, overwritten and deleted batches, read
schemas only for added or overwritten ones, and produce the same catalog state as a full crawl.
Crawl state is stored in the table's database; the source folder is never modified.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from auditlake.functions.expressions import column, quote_name
from auditlake.operators.schema import NameRegistry
from auditlake.plans.batch_tables import StoredColumn, publish_batches
from auditlake.sources import catalog
from auditlake.sources.filesystem import VersionLog
from auditlake.sources.footers import BatchSchemas, discover_batch_schemas

BATCH = "_batch"

_KINDS = {"timestamp_ntz": "timestamp"}
_COLUMNS_PER_SCAN = 32
_CHANGES_SCHEMA = (
    "column_name string, kind string, batches_before int, batches_after int, "
    "values_before bigint, values_after bigint, change string"
)


class SourceColumn(NamedTuple):
    """A leaf column in the source files: its case-sensitive field path and its data type."""

    path: tuple[str, ...]
    data_type: DataType

    @property
    def kind(self) -> str:
        type_name = self.data_type.typeName()
        return _KINDS.get(type_name, type_name)

    @property
    def label(self) -> tuple[str, str]:
        return ".".join(self.path), self.kind


def crawl_foreign_folder(
    spark: SparkSession, folder: str, name: str
) -> dict[str, SourceColumn]:
    """Create or update the view ``name``, and return the source column for each view column.

    Structs are flattened into dotted columns. A path with multiple types gets one column per type,
    such as ``size.long`` and ``size.string``, so no value is cast. Names that differ only by case
    get separate columns. Columns missing from a batch are null; ``_batch`` identifies the batch.
    """
    return _crawl(spark, folder, name)[0]


def recrawl_folder(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Crawl the folder, and report schema drift since the previous report.

    Returns one row per source ``column_name`` and ``kind`` found in either crawl, with batch counts
    and non-null value counts suffixed ``_before`` and ``_after``. ``change`` is ``added``,
    ``removed`` or ``kept``. Counting the values reads the table once.
    """
    columns, batch_schemas = _crawl(spark, folder, name)
    n_batches, n_values = Counter(), Counter()
    for layout_id, schema in batch_schemas.schemas.items():
        n_batches.update(
            {leaf.label: batch_schemas.sizes[layout_id] for leaf in _leaves(schema)}
        )
    for group in batched(columns.items(), _COLUMNS_PER_SCAN):
        counts = (
            spark.table(name)
            .select(*(F.count(column(col_name)) for col_name, _ in group))
            .first()
        )
        for (_, leaf), count in zip(group, counts):
            n_values[leaf.label] += count

    report_log = VersionLog(spark, f"{catalog.metadata_folder(spark, name)}/columns")
    version, previous_report = report_log.latest()
    before = {tuple(label): tuple(counts) for label, counts in previous_report or ()}
    after = {label: (n_batches[label], n_values[label]) for label in n_batches}
    if after != before:
        report_log.add(version + 1, list(after.items()))

    def diff_column(label: tuple[str, str]) -> tuple:
        batch_counts, value_counts = zip(
            before.get(label, (0, 0)), after.get(label, (0, 0))
        )
        change = (
            "added" if label not in before else "kept" if label in after else "removed"
        )
        return *label, *batch_counts, *value_counts, change

    return spark.createDataFrame(
        [diff_column(label) for label in sorted(before | after)], _CHANGES_SCHEMA
    )


def _crawl(
    spark: SparkSession, folder: str, name: str
) -> tuple[dict[str, SourceColumn], BatchSchemas]:
    batch_schemas = discover_batch_schemas(
        spark, folder, f"{catalog.metadata_folder(spark, name)}/layouts"
    )
    # Assign names from the earliest batches first, so later batches cannot claim existing names.
    leaves = (
        leaf for schema in batch_schemas.schemas.values() for leaf in _leaves(schema)
    )
    columns = _assign_column_names(list(dict.fromkeys(leaves)))

    def build_projection(stored_columns: list[StoredColumn]) -> list[str]:
        stored_leaves = set(
            _leaves(
                StructType([StructField(c.name, c.data_type) for c in stored_columns])
            )
        )
        exprs = {
            col_name: (
                ".".join(map(quote_name, leaf.path))
                if leaf in stored_leaves
                else "NULL"
            )
            for col_name, leaf in columns.items()
        }
        return [
            BATCH,
            *(f"{expr} AS {quote_name(col_name)}" for col_name, expr in exprs.items()),
        ]

    layouts = {
        layout_id: [StoredColumn(field.name, field.dataType) for field in schema]
        for layout_id, schema in batch_schemas.schemas.items()
    }
    batches = batch_schemas.batches.withColumn(BATCH, F.col("batch"))
    publish_batches(batches, layouts, folder, name, BATCH, build_projection)
    return columns, batch_schemas


def profile_source_columns(
    spark: SparkSession, name: str, columns: dict[str, SourceColumn]
) -> DataFrame:
    """Return counts and a total for each populated view column, by source name and type.

    The total is the sum of numeric values, the sum of string or array lengths, or the count of
    true values. ``conflict`` is true if another populated column has the same top-level name.
    """

    def profile_column(col_name: str, leaf: SourceColumn) -> Column:
        value = column(col_name)
        if isinstance(leaf.data_type, (ArrayType, StringType)):
            measure = F.array_size(value) if leaf.kind == "array" else F.length(value)
        else:
            is_summable = (
                isinstance(leaf.data_type, NumericType) or leaf.kind == "boolean"
            )
            measure = value if is_summable else F.lit(None)
        return F.struct(
            F.lit(".".join(leaf.path)).alias("column_name"),
            F.lit(leaf.path[0]).alias("top"),
            F.lit(leaf.kind).alias("kind"),
            F.count(value).alias("n_values"),
            F.sum(measure.cast("double")).alias("total"),
        )

    def profile_by_batch(group: tuple[tuple[str, SourceColumn], ...]) -> DataFrame:
        profiles = F.array(*(profile_column(*pair) for pair in group)).alias("profiles")
        return (
            spark.table(name).groupBy(BATCH).agg(profiles).select(F.inline("profiles"))
        )

    profile_schema = (
        "column_name string, top string, kind string, n_values bigint, total double"
    )
    profile_dfs = map(profile_by_batch, batched(columns.items(), _COLUMNS_PER_SCAN))
    return (
        reduce(DataFrame.union, profile_dfs, spark.createDataFrame([], profile_schema))
        .filter(F.col("n_values") > 0)
        .groupBy("column_name", "kind", "top")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.count("*").cast("int").alias("n_batches"),
            F.sum("total").alias("total"),
        )
        .withColumn("conflict", F.count("*").over(Window.partitionBy("top")) > 1)
        .drop("top")
    )


def _leaves(schema: StructType, path: tuple[str, ...] = ()) -> Iterator[SourceColumn]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _leaves(field.dataType, (*path, field.name))
        else:
            yield SourceColumn((*path, field.name), field.dataType)


def _assign_column_names(leaves: list[SourceColumn]) -> dict[str, SourceColumn]:
    n_types = Counter(leaf.path for leaf in leaves)
    registry = NameRegistry([BATCH])
    name_parts = (
        leaf.path if n_types[leaf.path] == 1 else (*leaf.path, leaf.kind)
        for leaf in leaves
    )
    return {
        registry.claim(".".join(parts)): leaf for parts, leaf in zip(name_parts, leaves)
    }
