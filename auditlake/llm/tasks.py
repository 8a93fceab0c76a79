"""Shared helpers for passing text to Python tasks and joining the results back to their rows."""

from __future__ import annotations

import ctypes
import os
import sys
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from auditlake.llm.arrays import BATCH_BYTES, balanced_slices, byte_lengths
from auditlake.workspace import bounded_batches

Built = TypeVar("Built")

ROW_KEY = ["row_id", "row_tag"]


def text_as_bytes(name: str = "text") -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(F.col(name).cast("binary"), F.lit(b""))


def row_key(id_column: str = "doc_id", text_column: str = "text") -> list[Column]:
    """Return the two ``ROW_KEY`` columns, a join key that is stable across reads.

    The columns are never null, and they distinguish rows with null or equal ids but different
    text. Rows with the same id and text share a key.
    """
    text = text_as_bytes(text_column)
    return [
        F.coalesce(F.col(id_column).cast("long"), F.xxhash64(text)).alias("row_id"),
        F.hash(text).alias("row_tag"),
    ]


def join_row_results(
    rows: DataFrame, results: DataFrame, key: list[Column]
) -> DataFrame:
    """Left join ``results`` to ``rows`` on ``ROW_KEY``, returning structs ``row`` and ``result``.

    ``row`` comes first and nests the original columns to avoid name collisions. ``result`` holds
    the non-key columns of ``results`` and is null for unmatched rows.
    """
    value_columns = [name for name in results.columns if name not in ROW_KEY]
    keyed_results = results.select(*ROW_KEY, F.struct(*value_columns).alias("result"))
    keyed_rows = rows.select(F.struct("*").alias("row"), *key)
    return keyed_rows.join(keyed_results, ROW_KEY, "left").select("row", "result")


def per_worker(
    spark: SparkSession, build: Callable[..., Built], *data: object
) -> Callable[[], Built]:
    """Broadcast plain, bounded-size ``data`` and lazily call ``build`` on it once per worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(*cache["data"])
        return cache["built"]

    return get_or_build


def make_batched_text_udf(
    batch_fn: Callable[..., pa.Array], result_type: str, batch_bytes: int = BATCH_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``batch_fn`` on batches of roughly equal byte size.

    Batches are sized by the UDF's first argument, the text column. Any other columns are sliced
    at the same boundaries.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def run(*columns: pa.Array) -> pa.Array:
        batch_slices = balanced_slices(byte_lengths(columns[0]) + 1, batch_bytes)
        results = [
            batch_fn(*(column[rows] for column in columns)).cast(arrow_type)
            for rows in batch_slices
        ]
        return pa.concat_arrays([pa.array([], arrow_type), *results])

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for each filter on its result.
    return F.arrow_udf(run, result_type).asNondeterministic()


def limit_arrow_batch_size(
    spark: SparkSession, n_bytes: int = 2 * BATCH_BYTES
) -> AbstractContextManager[None]:
    """Return a ``bounded_batches`` context with a size limit suited to text.

    A task whose rows pass through two Python workers holds several copies of each batch.
    """
    return bounded_batches(spark, n_bytes)


def release_free_memory() -> None:
    """Return memory freed by this worker, in this job or an earlier one, to the OS.

    The Arrow and libc allocators retain freed memory for reuse, even while the worker is idle.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(ctypes.c_size_t(0))


def total_bytes(texts: DataFrame) -> int:
    """Return the total byte size of the ``text`` column, used to choose a bucket count."""
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def read_vocabulary(name: str) -> bytes:
    """Read a tokenizer file by path, or by name within ``TOKENIZER_DIR``.

    Only the driver needs the file; executors receive its contents by broadcast.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()
