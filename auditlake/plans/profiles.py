"""Compute per-field value counts and totals for arbitrarily wide flat tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.operators.relational import filled_cells
from auditlake.operators.schema import Leaf
from auditlake.operators.sparse import (
    known_kinds,
    unescape_path,
    explode_cells,
    with_labels,
)
from auditlake.plans.flat_table import FlatTable
from auditlake.sources.batches import BATCH_ID
from auditlake.workspace import stored

# Limit the scan width because a task allocates a buffer for each column it reads.
_COLUMNS_PER_SCAN = 2048


def profile_columns(table: FlatTable) -> DataFrame:
    """Return the kind, non-null count and ``total`` of each populated column in a flat table.

    ``total`` is the sum for numbers, the combined length for strings and the true count for
    booleans. Sparse values are reported under the names they would have as dedicated columns.
    """

    def aggregate_cells(cells: DataFrame) -> DataFrame:
        total = _total(_integer_amount())
        return cells.groupBy("path", "kind").agg(F.count("*").alias("n_values"), total)

    df, layout = table.read(), table.layout()
    profiles = aggregate_cells(
        column_cells(df, layout.leaves(), lambda leaf: leaf.label)
    )
    if layout.has_sparse:
        kinds = table.spark.createDataFrame(
            known_kinds(layout.schema), "path string, kind string"
        )
        sparse_profiles = with_labels(
            stored(aggregate_cells(explode_cells(df))), kinds
        ).filter("kind != 'struct'")
        profiles = profiles.union(
            sparse_profiles.select("label", "kind", "n_values", "total")
        )
    return profiles.withColumnRenamed("path", "column_name")


def profile_fields(table: FlatTable, table_name: str) -> DataFrame:
    """Profile each populated ``field`` and ``kind`` in the published table ``table_name``.

    Columns: ``n_values``, ``first_batch`` (earliest batch with a value), ``n_event_names``
    (distinct event names that populate the field) and ``total`` (see ``profile_columns``).
    """
    df = table.spark.table(table_name)
    layout = table.layout()
    id_columns = [F.col(BATCH_ID), layout.value("eventName").alias("event_name")]
    cells = column_cells(
        df, layout.leaves(), lambda leaf: ".".join(leaf.keys), *id_columns
    )
    if layout.has_sparse:
        sparse_cells = explode_cells(df, *id_columns).filter("kind != 'struct'")
        cells = cells.union(
            sparse_cells.withColumn("path", unescape_path(F.col("path")))
        )
    # Pre-aggregate the cells because min() on strings forces a sort-based aggregation.
    subtotals = cells.groupBy("path", "kind", BATCH_ID, "event_name").agg(
        F.count("*").alias("n_values"),
        F.sum(_integer_amount()).alias("whole"),
        F.sum("double").alias("double"),
    )
    return subtotals.groupBy(F.col("path").alias("field"), "kind").agg(
        F.sum("n_values").alias("n_values"),
        F.min(BATCH_ID).alias("first_batch"),
        F.count_distinct("event_name").alias("n_event_names"),
        _total(F.col("whole")),
    )


def profile_plain_folder(table: FlatTable, *origin_columns: str) -> DataFrame:
    """Profile populated scalar columns by ``field`` and ``kind``, reading the files directly.

    Columns: ``n_values``, ``n_objects`` (distinct ``origin_columns`` values among rows with the
    field) and ``column_name`` (the physical name that external tools see).
    """
    layout, spark = table.layout(), table.spark
    df = (
        spark.read.parquet(table.folder, mergeSchema=True)
        if table.batches()
        else table.read()
    )
    existing_columns = set(df.columns)
    leaves = [
        replace(leaf, names=(layout.stored_names[leaf.identity],))
        for leaf in layout.leaves()
        if leaf.kind != "array"
        and layout.stored_names[leaf.identity] in existing_columns
    ]
    fields = [(leaf.name, ".".join(leaf.keys)) for leaf in leaves]
    return (
        column_cells(
            df,
            leaves,
            lambda leaf: leaf.name,
            F.struct(*origin_columns).alias("origin"),
        )
        .groupBy(F.col("path").alias("column_name"), "kind")
        .agg(
            F.count("*").alias("n_values"),
            F.count_distinct("origin").alias("n_objects"),
        )
        .join(
            spark.createDataFrame(fields, "column_name string, field string"),
            "column_name",
        )
        .select("field", "kind", "n_values", "n_objects", "column_name")
    )


def column_cells(
    df: DataFrame,
    leaves: Sequence[Leaf],
    label_fn: Callable[[Leaf], str],
    *id_columns: Column,
) -> DataFrame:
    """Unpivot ``leaves`` to one row per non-null value: ``id_columns`` plus ``filled_cells``."""
    groups = list(batched(leaves, _COLUMNS_PER_SCAN)) or [()]
    return reduce(
        DataFrame.union,
        (df.select(*id_columns, filled_cells(g, label_fn)) for g in groups),
    )


def _integer_amount() -> Column:
    # Check the kind because sparse arrays store their row key in ``string``.
    length = F.when(F.col("kind") == "string", F.length("string"))
    return F.coalesce("long", length, F.col("boolean").cast("int")).cast(
        "decimal(28, 0)"
    )


def _total(integer_amount: Column) -> Column:
    return F.coalesce(F.sum(integer_amount).cast("double"), F.sum("double")).alias(
        "total"
    )
