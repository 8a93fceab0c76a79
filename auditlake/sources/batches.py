"""Parquet datasets partitioned by batch ID, with idempotent batch writes."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from auditlake.sources.filesystem import list_names

BATCH_ID = "batch_id"

_DAY = "day"


def batch_path(folder: str, batch_id: str) -> str:
    """Return the path of a batch that has no parent partitions."""
    return f"{folder}/{BATCH_ID}={batch_id}"


def write_batch(
    df: DataFrame, folder: str, batch_id: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` to the ``batch_id`` partition, overwriting any earlier attempt at that batch.

    With ``partition_by``, the batch ID is the innermost partition column. Other batches are never
    modified, so retrying a failed job neither loses nor duplicates rows. An empty ``df`` clears the
    batch, except with ``partition_by``, where only the partitions present in ``df`` are overwritten.
    """
    if not re.fullmatch(r"[0-9A-Za-z_-]+", batch_id):
        raise ValueError(
            f"A batch id may hold only letters, digits, - and _, not {batch_id!r}."
        )
    if not partition_by:
        df.drop(BATCH_ID).write.parquet(batch_path(folder, batch_id), mode="overwrite")
        return
    writer = df.withColumn(BATCH_ID, F.lit(batch_id)).write.partitionBy(
        *partition_by, BATCH_ID
    )
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(folder)


def read_batches(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read all batches, including ``batch_id``. Columns missing from a batch are null."""
    return spark.read.schema(_with_batch_id(schema)).parquet(folder)


def write_daily_partitions(
    df: DataFrame, folder: str, batch_id: str, timestamp: Column
) -> None:
    """Write a batch partitioned by the date of ``timestamp``, for ``read_daily_partitions``."""
    dated_df = df.withColumn(_DAY, timestamp.cast("date")).hint("rebalance", _DAY)
    write_batch(dated_df, folder, batch_id, [_DAY])


def read_daily_partitions(
    spark: SparkSession, folder: str, schema: StructType | str, days: Iterable[date]
) -> DataFrame:
    """Read the given days, including ``batch_id``, without listing files in other partitions."""
    return read_partitions(spark, folder, schema, _DAY, days)


def read_partitions(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    column: str,
    values: Iterable,
) -> DataFrame:
    """Read only the top-level ``column`` partitions matching ``values``, including ``batch_id``."""
    subdirs = sorted(
        {f"{column}={value}" for value in values} & set(list_names(spark, folder))
    )
    read_schema = _with_batch_id(schema)
    reader = spark.read.schema(read_schema).options(
        **({"basePath": folder} if subdirs else {})
    )
    return reader.parquet(*(f"{folder}/{subdir}" for subdir in subdirs)).select(
        read_schema.names
    )


def list_batches(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted IDs of the batches directly under ``folder``."""
    prefix = f"{BATCH_ID}="
    names = list_names(spark, folder)
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def _with_batch_id(schema: StructType | str) -> StructType:
    fields = (
        StructType.fromDDL(schema).fields if isinstance(schema, str) else schema.fields
    )
    return StructType(list(fields)).add(BATCH_ID, StringType())
