"""Publish Parquet batches with different schemas as one view, without rewriting them.

Layouts with no conflicting column definitions can be read in one scan. Each compatible group is a
catalog table partitioned by batch, and the view unions these few tables. Table names contain a
schema hash, so a table in use never needs a schema change. The view references no batch directly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Hashable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField

from auditlake.sources import catalog


class StoredColumn(NamedTuple):
    """A batch column, with the metadata that determines if same-named columns are compatible."""

    name: str
    data_type: DataType
    meaning: Hashable = None


def publish_batches(
    batches: DataFrame,
    layouts: Mapping[str, Sequence[StoredColumn]],
    location: str,
    view_name: str,
    partition_col: str,
    build_projection: Callable[[list[StoredColumn]], list[str]],
) -> None:
    """Create or update the view ``view_name`` to reflect added, removed and changed batches.

    ``batches`` has the columns ``batch`` (the path), ``layout`` and the one named by
    ``partition_col``. ``build_projection`` maps a table's columns to the view's SQL expressions.
    """
    spark = batches.sparkSession
    prefix = f"{view_name}_schema_"
    queries = {}
    for layout_ids, columns in _compatible_groups(layouts):
        table = prefix + hashlib.sha256(repr(columns).encode()).hexdigest()[:16]
        fields = [StructField(column.name, column.data_type) for column in columns]
        fields.append(StructField(partition_col, StringType()))
        catalog.ensure_table(spark, table, location, fields, [partition_col])
        partitions = batches.filter(F.col("layout").isin(layout_ids))
        catalog.set_partitions(
            table, partitions.select(partition_col, F.col("batch").alias("path"))
        )
        queries[table] = f"SELECT {', '.join(build_projection(columns))} FROM {table}"

    empty_query = f"SELECT CAST(NULL AS string) AS {partition_col} WHERE false"
    catalog.replace_view(
        spark, view_name, " UNION ALL ".join(queries.values()) or empty_query
    )
    for table in catalog.list_tables_by_prefix(spark, prefix):
        if table not in queries and re.fullmatch(
            "[0-9a-f]{16}", table.removeprefix(prefix)
        ):
            catalog.drop_external_table(spark, table, location)


def _compatible_groups(
    layouts: Mapping[str, Sequence[StoredColumn]],
) -> list[tuple[list[str], list[StoredColumn]]]:
    groups: list[tuple[list[str], dict[str, StoredColumn]]] = []
    for layout_id, columns in layouts.items():
        by_name = {column.name.lower(): column for column in columns}
        for layout_ids, group_columns in groups:
            if all(
                group_columns.get(name, column) == column
                for name, column in by_name.items()
            ):
                layout_ids.append(layout_id)
                group_columns.update(by_name)
                break
        else:
            groups.append(([layout_id], by_name))
    return [
        (layout_ids, list(group_columns.values()))
        for layout_ids, group_columns in groups
    ]
