"""Assign globally ordered row numbers without moving all rows to a single partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.workspace import Scratch

# monotonically_increasing_id stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33


def add_row_numbers(
    df: DataFrame, scratch: Scratch, *sort_cols: Column | str
) -> DataFrame:
    """Add a zero-based ``number`` column. ``df`` is read twice, so it should be materialized.

    Each task sorts and counts one range partition. Only the per-partition row counts are
    combined and broadcast.
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed_df = scratch.store(
        sorted_df.withColumn("number", F.monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn("range", F.shiftright("number", _ROW_BITS))
    n_preceding = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    offset = (n_preceding - F.shiftleft("range", _ROW_BITS)).alias("shift")
    offsets_df = scratch.store(
        indexed_df.groupBy("range").count().select("range", offset)
    )
    row_number = (F.col("number") + F.col("shift")).alias("number")
    return indexed_df.join(scratch.for_join(offsets_df), "range").select(
        *df.columns, row_number
    )
