"""Physically delete rows from Parquet files, so that the deletion is visible to every reader.

Spark finds the files that contain matching rows. A task then rewrites each file without them and
atomically replaces the original. No file is deleted, files without matching rows are untouched,
and the operation is idempotent.
"""

from __future__ import annotations

import struct
import sys
import zlib
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.sources.batches import batch_path
from auditlake.sources.objects import ObjectStore
from auditlake.workspace import (
    checkpointed,
    materialize_with_metric,
    default_num_partitions,
)

FILE_COLUMN = "_file"

# A decoded row group is many times its on-disk size, so it is copied in small batches.
_ROWS_PER_READ = 1024
_BYTES_PER_ROW_GROUP = 16 << 20

# Hadoop checksum file format: magic bytes, the chunk size, then the CRC-32 of each chunk.
_CHECKSUM_MAGIC = b"crc\0"
_BYTES_PER_CHECKSUM = 512


def with_source_file(df: DataFrame) -> DataFrame:
    """Add each row's source path as ``_file``. ``df`` must come directly from a Parquet scan."""
    return df.withColumn(FILE_COLUMN, F.col("_metadata.file_path"))


def remove_from_batches(
    delete_keys: DataFrame, folder: str, batch_ids: Iterable[str]
) -> int:
    """Delete rows from the given batches that match ``delete_keys`` on all of its columns."""
    paths = [batch_path(folder, batch_id) for batch_id in batch_ids]
    df = with_source_file(
        delete_keys.sparkSession.read.schema(delete_keys.schema).parquet(*paths)
    )
    return remove_rows(
        df.distinct().join(delete_keys, delete_keys.columns, "semi"),
        delete_keys.columns,
    )


def remove_rows(df: DataFrame, key_cols: Sequence[str]) -> int:
    """Delete rows matching ``df`` on ``key_cols`` from each ``_file``; return the number deleted.

    Key columns must not be null. A task holds one compressed file in memory at a time and decodes
    it in batches. Concurrent queries on a rewritten file may fail, and any catalog table over the
    files must be refreshed.
    """

    def rewrite_file(
        group_key: tuple[pa.Scalar, ...], delete_keys: pa.Table
    ) -> pa.Table:
        folder, _, name = unquote(group_key[0].as_py()).rpartition("/")
        store = ObjectStore(folder)
        with store.open(name) as source:
            content, n_removed = _rewrite_without_keys(
                source, delete_keys.select(list(key_cols))
            )
        _replace(store, name, content)
        return pa.table({"n_removed": [n_removed]})

    # Checkpoint to truncate the lineage, so a retried task never depends on the old file contents.
    delete_keys, n_keys = materialize_with_metric(
        checkpointed, df.select(FILE_COLUMN, *key_cols).distinct(), F.count("*")
    )
    if not n_keys:
        return 0
    keys_by_file = delete_keys.repartition(
        min(n_keys, default_num_partitions(df.sparkSession)), FILE_COLUMN
    ).groupBy(FILE_COLUMN)
    return (
        keys_by_file.applyInArrow(rewrite_file, "n_removed long")
        .agg(F.sum("n_removed"))
        .first()[0]
    )


def _rewrite_without_keys(
    source: pa.NativeFile, delete_keys: pa.Table
) -> tuple[pa.Buffer, int]:
    file = pq.ParquetFile(source, coerce_int96_timestamp_unit="us")
    # Spark stores timestamps as INT96, which Arrow would write back without a time zone.
    int96_cols = {
        column.path for column in file.schema if column.physical_type == "INT96"
    }
    utc_timestamp_type = pa.timestamp("us", "UTC")
    fields = [
        f.with_type(utc_timestamp_type) if f.name in int96_cols else f
        for f in file.schema_arrow
    ]
    schema = pa.schema(fields, file.schema_arrow.metadata)
    key_cols = delete_keys.column_names
    delete_key_set = set(
        _iter_row_tuples(
            delete_keys.cast(pa.schema([schema.field(name) for name in key_cols]))
        )
    )

    def iter_filtered_batches() -> Iterator[pa.RecordBatch]:
        for row_group in range(file.num_row_groups):
            for batch in file.iter_batches(
                _ROWS_PER_READ, [row_group], use_threads=False
            ):
                rows = batch.cast(schema)
                yield rows.filter(
                    pa.array(
                        row not in delete_key_set
                        for row in _iter_row_tuples(rows.select(key_cols))
                    )
                )

    sink, n_written = pa.BufferOutputStream(), 0
    with pq.ParquetWriter(sink, schema, store_decimal_as_integer=True) as writer:
        for rows in _iter_row_groups(iter_filtered_batches()):
            writer.write_table(rows)
            n_written += len(rows)
    return sink.getvalue(), file.metadata.num_rows - n_written


def _iter_row_tuples(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in rows.columns))


def _iter_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    row_group, n_bytes = [], 0
    for batch in filter(len, batches):
        row_group.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _BYTES_PER_ROW_GROUP:
            yield pa.Table.from_batches(row_group)
            row_group, n_bytes = [], 0
    if row_group:
        yield pa.Table.from_batches(row_group)


def _replace(store: ObjectStore, name: str, content: pa.Buffer) -> None:
    """Overwrite a file and immediately update its ``.crc`` sidecar, if it has one.

    Spark writes these checksum files on local disks, and they must stay in sync with the data.
    """
    checksum_name = f".{name}.crc"
    checksums = _encode_checksums(content) if store.has(checksum_name) else None
    store.put(name, content)
    if checksums:
        store.put(checksum_name, checksums)


def _encode_checksums(content: pa.Buffer) -> bytes:
    view = memoryview(content)
    offsets = range(0, len(content), _BYTES_PER_CHECKSUM)
    checksums = [
        zlib.crc32(view[offset : offset + _BYTES_PER_CHECKSUM]) for offset in offsets
    ]
    return _CHECKSUM_MAGIC + struct.pack(
        f">{len(checksums) + 1}I", _BYTES_PER_CHECKSUM, *checksums
    )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
