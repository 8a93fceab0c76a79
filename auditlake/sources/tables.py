"""Read the input tables of a data lake folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlake.sources.filesystem import total_size

_SMALL_BYTES_PER_CORE = 8 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of JSON strings, whose rows cost far more to process than to shuffle.

    A table too small to give every core a task is repartitioned across all cores. Larger tables
    are not shuffled.
    """
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) < parallelism:
        if (
            total_size(spark, table_path(data_dir, name))
            < parallelism * _SMALL_BYTES_PER_CORE
        ):
            return df.repartition(parallelism)
    return df
