"""Normalize array contents, which the root table omits, into child tables."""

from __future__ import annotations

import hashlib
import re
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.json_values import SCALAR_TYPES, get_elements
from auditlake.operators.budget import ColumnBudget, discover_schema
from auditlake.operators.census import Shapes
from auditlake.operators.choice import resolve_choices
from auditlake.operators.relational import (
    ROOT_TABLE,
    ROW_KEY,
    SPARSE_SUFFIX,
    ChildTable,
    child_tables,
    find_column,
    flatten,
    sparse_child_table,
)
from auditlake.operators.schema import Field, path_of
from auditlake.operators.sparse import SPARSE, count_cells
from auditlake.plans.convert import TABLE_FOLDER, keyed_flat_lines, new_batch_id
from auditlake.plans.flat_table import FlatTable
from auditlake.sources.filesystem import exists
from auditlake.workspace import run_concurrently, scratch_folder, stored

SPARSE_TABLE = ROOT_TABLE + SPARSE_SUFFIX

_ELEMENT_COLUMNS = (
    "id string, index int, child_path string, kind string, n_values int, text string"
)


def table_folder(target: str, name: str) -> str:
    """Return a table's directory. Unsafe names are sanitized, truncated and given a hash suffix."""
    safe_name = re.sub(r"[^0-9A-Za-z_.~]", "_", name)[:200]
    if safe_name != name:
        safe_name += "-" + hashlib.sha256(name.encode()).hexdigest()[:12]
    return f"{target}/{safe_name}"


def write_all_tables(
    lines: DataFrame, target: str, budget: ColumnBudget = ColumnBudget()
) -> tuple[DataFrame, list[ChildTable]]:
    """Write the root table and one child table per array path to a new directory; read them back.

    ``lines`` has ``line`` and ``_row_key`` columns. Records are parsed once into nested Parquet,
    from which each table reads only its own columns. Arrays under dynamic keys share one additional
    child table; see ``read_sparse_table``.
    """
    spark = lines.sparkSession
    schema = discover_schema(lines, budget, [ROW_KEY, SPARSE])
    records = stored(resolve_choices(lines, schema).select(ROW_KEY, "record"))
    children = child_tables(records, schema)

    def write_table(table: tuple[str, DataFrame]) -> DataFrame:
        name, df = table
        df.write.parquet(table_folder(target, name))
        return spark.read.schema(df.schema).parquet(table_folder(target, name))

    tables = [(ROOT_TABLE, flatten(records, schema))]
    tables += [(f"{ROOT_TABLE}_{child.name}", child.rows) for child in children]
    if (sparse_df := sparse_child_table(records, schema)) is not None:
        tables.append((SPARSE_TABLE, sparse_df))
    root_df, *child_dfs = run_concurrently(spark, write_table, tables)
    return root_df, [replace(child, rows=df) for child, df in zip(children, child_dfs)]


def read_sparse_table(spark: SparkSession, target: str) -> DataFrame | None:
    """Read the saved ``relational.sparse_child_table``, or return None if it does not exist."""
    path = table_folder(target, SPARSE_TABLE)
    return spark.read.parquet(path) if exists(spark, path) else None


def summarize_arrays(lines: DataFrame) -> DataFrame:
    """Summarize the content omitted from the root table for each outermost array path."""
    keys, weight = F.col("keys"), F.col("weight")
    first_element_pos = F.array_position(
        F.transform(keys, lambda key: key.isNull()), True
    )
    is_outermost = (first_element_pos == 0) & (F.col("kind") == "array")
    is_scalar_in_array = (first_element_pos > 0) & F.col("kind").isin(*SCALAR_TYPES)
    outer_keys = F.when(is_outermost, keys).otherwise(
        F.slice(keys, 1, first_element_pos - 1)
    )
    length = F.col("length")
    return (
        Shapes(lines)
        .walk("keys")
        .filter(is_outermost | is_scalar_in_array)
        .select(
            F.array_join(outer_keys, ".").alias("path"),
            F.when(is_outermost, F.size(get_elements(F.col("value")))).alias("length"),
            weight,
        )
        .groupBy("path")
        .agg(
            F.sum(weight * length.isNotNull().cast("int")).alias("n_arrays"),
            F.sum(weight * (length == 0).cast("int")).alias("n_empty"),
            F.sum(weight * length).alias("n_elements"),
            F.max(length).alias("max_length"),
            F.sum(weight * length.isNull().cast("int")).alias("n_lost_values"),
        )
    )


def resources_by_action(lines: DataFrame) -> DataFrame:
    """Join resources and their labels to the root rows; aggregate by action and resource type."""
    prefix = ("resources", None)
    schema = Field.declared(
        ("eventName",), (*prefix, "type"), (*prefix, "ARN"), (*prefix, "labels", None)
    )
    records = stored(resolve_choices(lines, schema).select(ROW_KEY, "record"))
    resources, labels = child_tables(records, schema)

    root_columns = {leaf.name: leaf for leaf in schema.leaves()}
    actions = flatten(records, schema).select(
        find_column(root_columns, ("resources",), "array").alias("id"),
        find_column(root_columns, ("eventName",), "string").alias("event_name"),
    )
    label_counts = labels.rows.groupBy(F.col("id").alias("labels_id")).agg(
        F.count(labels.value((), "string")).alias("n_labels")
    )
    resources_df = resources.rows.filter(F.col("kind") == "struct").select(
        "id",
        resources.value(("type",), "string").alias("resource_type"),
        resources.value(("ARN",), "string").alias("arn"),
        F.concat_ws("/", "id", "index").alias("labels_id"),
    )
    return (
        resources_df.join(label_counts, "labels_id", "left")
        .join(actions, "id")
        .groupBy("event_name", "resource_type")
        .agg(
            F.count_distinct("id").alias("n_records"),
            F.count("*").alias("n_resources"),
            F.count_distinct("arn").alias("n_distinct_arns"),
            F.coalesce(F.sum("n_labels"), F.lit(0)).alias("n_labels"),
        )
    )


def relationalize_arrays(
    spark: SparkSession, data_dir: str, budget: ColumnBudget = ColumnBudget()
) -> DataFrame:
    """Write the flat lines as a root table with child tables, and list all child rows."""
    target = scratch_folder(spark, "split")
    _, children = write_all_tables(keyed_flat_lines(spark, data_dir), target, budget)

    def summarize_child(child: ChildTable) -> DataFrame:
        path = F.lit(path_of(child.keys))
        text = child.value((), "string")
        return child.rows.select("id", "index", path, "kind", child.n_values(), text)

    summaries = [
        spark.createDataFrame([], _ELEMENT_COLUMNS),
        *map(summarize_child, children),
    ]
    if (sparse_df := read_sparse_table(spark, target)) is not None:
        text = F.when(F.col("kind") == "string", F.col(SPARSE)[F.col("path")]["string"])
        summaries.append(
            sparse_df.select("id", "index", "path", "kind", count_cells(), text)
        )
    elements = reduce(DataFrame.union, summaries)
    # The id format is <flat_key>:<line_no>/<index>/<index>...
    index_path = F.concat_ws("/", F.substring_index("id", ":", -1), "index")
    return elements.select(
        F.regexp_replace("id", r":[^:]*\z", "").alias("flat_key"),
        F.substring_index(index_path, "/", 1).cast("int").alias("line_no"),
        "child_path",
        F.regexp_replace(index_path, r"\A[^/]*/", "").alias("position"),
        "kind",
        "n_values",
        F.col("text").alias("text_value"),
    )


def select_root_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the root table of the flat lines, and report the omitted array content."""
    lines = keyed_flat_lines(spark, data_dir)
    FlatTable(spark, scratch_folder(spark, TABLE_FOLDER)).append(lines, new_batch_id())
    return summarize_arrays(lines)


def rejoin_child_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize resources by action and resource type from the flat lines' child tables."""
    return resources_by_action(keyed_flat_lines(spark, data_dir))
