"""Publish independently converted flat Parquet batches as a single table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake.functions.expressions import quote_name
from auditlake.functions.json_values import SCALAR_TYPES
from auditlake.operators.budget import ColumnBudget
from auditlake.operators.census import find_fields
from auditlake.operators.relational import ROW_KEY
from auditlake.operators.sparse import (
    known_kinds,
    sparse_path,
    explode_cells,
    with_labels,
)
from auditlake.plans.batch_tables import StoredColumn, publish_batches
from auditlake.plans.convert import TABLE_FOLDER, keyed_flat_lines
from auditlake.plans.flat_table import Layout, metadata_schema, flatten_lines
from auditlake.plans.profiles import column_cells
from auditlake.sources.batches import BATCH_ID, write_batch
from auditlake.sources.footers import discover_batch_schemas
from auditlake.sources.snapshots import distinct_days
from auditlake.workspace import (
    run_concurrently,
    scratch_database,
    scratch_folder,
    stored,
)

_PATH_AND_KIND = "path string, kind string"


@dataclass(frozen=True)
class CrawledBatches:
    """The result of crawling and publishing a directory of Parquet batches.

    name, united: the view name and its unified layout.
    layouts: the distinct batch layouts, keyed by layout ID.
    batches: the ``layout`` of each ``batch_id``.
    """

    name: str
    united: Layout
    layouts: dict[str, Layout]
    batches: DataFrame


def convert_alone(
    lines: DataFrame,
    table_dir: str,
    batch_id: str,
    budget: ColumnBudget = ColumnBudget(),
) -> None:
    """Write one batch with its own inferred schema, so conversions can run concurrently."""
    layout = Layout.empty(metadata_schema(lines))
    layout.admit(find_fields(lines, into_arrays=False), budget)
    write_batch(flatten_lines(lines, layout), table_dir, batch_id)


def crawl_parquet_folder(
    spark: SparkSession, table_dir: str, view_name: str = TABLE_FOLDER
) -> CrawledBatches:
    """Publish independently converted batches as a single view without rewriting them.

    Across batches, the same column name may refer to different types or to fields that differ in
    case. Each batch's layout is therefore read from its Parquet footers, and columns are matched
    by field path and kind. Schemas are cached in ``<table_dir>/_crawls``, so only new and
    rewritten batches are opened.
    """
    discovered = discover_batch_schemas(spark, table_dir, f"{table_dir}/_crawls")
    layouts = {
        layout_id: Layout.of_files(schema)
        for layout_id, schema in discovered.schemas.items()
    }
    if not all(layouts.values()):
        raise ValueError(
            f"Some batches of {table_dir} were not written by a conversion."
        )
    unified = Layout.uniting(list(layouts.values()))

    def get_stored_columns(layout: Layout) -> list[StoredColumn]:
        identity_by_name = {
            column: identity for identity, column in layout.stored_names.items()
        }
        fields = layout.stored_schema()
        return [
            StoredColumn(f.name, f.dataType, identity_by_name.get(f.name, f.name))
            for f in fields
        ]

    batch_id = F.substring_index("batch", f"{BATCH_ID}=", -1)
    batches = discovered.batches.select("batch", "layout", batch_id.alias(BATCH_ID))
    columns = {
        layout_id: get_stored_columns(layout) for layout_id, layout in layouts.items()
    }
    publish_batches(
        batches,
        columns,
        table_dir,
        view_name,
        BATCH_ID,
        lambda cols: _unified_projection(unified, cols),
    )
    return CrawledBatches(view_name, unified, layouts, batches.drop("batch"))


def _unified_projection(unified: Layout, columns: list[StoredColumn]) -> list[str]:
    """Build the SQL expressions that project ``columns`` onto the unified layout."""
    names_by_identity: dict[object, list[str]] = {}
    for column in columns:
        names_by_identity.setdefault(column.meaning, []).append(quote_name(column.name))

    def coalesce_columns(identity: object, data_type: str, alias: str) -> str:
        candidates = names_by_identity.get(identity, [f"CAST(NULL AS {data_type})"])
        expr = (
            candidates[0]
            if len(candidates) == 1
            else f"coalesce({', '.join(candidates)})"
        )
        return f"{expr} AS {quote_name(alias)}"

    return [
        *(
            coalesce_columns(f.name, f.dataType.simpleString(), f.name)
            for f in unified.bookkeeping
        ),
        BATCH_ID,
        *(
            coalesce_columns(
                leaf.identity, SCALAR_TYPES.get(leaf.kind, "string"), leaf.name
            )
            for leaf in unified.leaves()
        ),
    ]


def count_batch_columns(crawled: CrawledBatches) -> DataFrame:
    """Count a crawled view's non-null values by batch, ``united_name`` and batch column name."""
    spark = crawled.batches.sparkSession
    unified = crawled.united
    df = spark.table(crawled.name)
    unified_names = {leaf.identity: leaf.name for leaf in unified.leaves()}
    labels = spark.createDataFrame(
        [
            (layout_id, unified_names[leaf.identity], leaf.label)
            for layout_id, layout in crawled.layouts.items()
            for leaf in layout.leaves()
        ],
        "layout string, united_name string, column_name string",
    )
    column_counts = (
        column_cells(df, unified.leaves(), lambda leaf: leaf.name, F.col(BATCH_ID))
        .groupBy(BATCH_ID, F.col("path").alias("united_name"), "kind")
        .agg(F.count("*").alias("n_values"))
        .join(crawled.batches, BATCH_ID)
        .join(labels, ["layout", "united_name"])
        .drop("layout")
    )
    return (
        column_counts.unionByName(_count_sparse_cells(crawled))
        if unified.has_sparse
        else column_counts
    )


def _count_sparse_cells(crawled: CrawledBatches) -> DataFrame:
    """Count sparse values per batch, using the names they would have as dedicated columns."""
    spark = crawled.batches.sparkSession
    unified = crawled.united
    create_df = spark.createDataFrame
    layout_kinds = [
        (key, *pair)
        for key, layout in crawled.layouts.items()
        for pair in known_kinds(layout.schema)
    ]
    batch_kinds = crawled.batches.join(
        create_df(layout_kinds, f"layout string, {_PATH_AND_KIND}"), "layout"
    )
    unified_names = [
        (sparse_path(leaf.keys), leaf.kind, leaf.name) for leaf in unified.leaves()
    ]
    cells = explode_cells(spark.table(crawled.name), BATCH_ID).groupBy(
        BATCH_ID, "path", "kind"
    )
    cells = with_labels(
        stored(cells.agg(F.count("*").alias("n_values"))), batch_kinds, [BATCH_ID]
    )
    cells = stored(cells.withColumnRenamed("label", "column_name"))
    return (
        with_labels(cells, create_df(known_kinds(unified.schema), _PATH_AND_KIND))
        .join(
            create_df(unified_names, f"{_PATH_AND_KIND}, name string"),
            ["path", "kind"],
            "left",
        )
        .filter(F.col("kind") != "struct")
        .withColumn("united_name", F.coalesce("name", "label"))
        .drop("path", "name", "label")
    )


def _crawl_daily_batches(spark: SparkSession, data_dir: str) -> CrawledBatches:
    lines = keyed_flat_lines(spark, data_dir)
    written_at = F.col("written_at")
    table_dir = scratch_folder(spark, TABLE_FOLDER)

    def convert_day(day: date) -> None:
        daily_lines = lines.filter(written_at.cast("date") == day).select(
            ROW_KEY, "line"
        )
        convert_alone(daily_lines, table_dir, day.isoformat())

    run_concurrently(spark, convert_day, distinct_days(lines, written_at))
    return crawl_parquet_folder(
        spark, table_dir, f"{scratch_database(spark)}.{TABLE_FOLDER}"
    )


def crawl_parquet_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert flat lines in independent daily batches, publish one table and report its columns."""
    day = F.col(BATCH_ID).cast("date")
    return (
        count_batch_columns(_crawl_daily_batches(spark, data_dir))
        .groupBy("column_name", "kind")
        .agg(
            F.count("*").cast("int").alias("n_batches"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            F.sum("n_values").alias("n_values"),
        )
        .withColumn(
            "conflict", F.count("*").over(Window.partitionBy("column_name")) > 1
        )
    )


def discover_parquet_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unified columns of daily Parquet batches, matched by path and kind, not name."""
    return (
        count_batch_columns(_crawl_daily_batches(spark, data_dir))
        .groupBy(F.col("united_name").alias("column_name"), "kind")
        .agg(
            F.count("*").cast("int").alias("n_batches"),
            F.sum("n_values").alias("n_values"),
        )
    )
