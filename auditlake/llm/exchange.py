"""Shuffle billions of small fixed-width entries as packed arrays, one row per batch and bucket.

One Spark row per entry would multiply disk usage and run time. So would one row per bucket with a
million buckets, since a batch has fewer entries than that. Above ``_FAN_OUT`` buckets, entries go
through a multi-stage radix shuffle, in which each stage resolves one digit of the bucket id.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from auditlake.llm.arrays import (
    balanced_batches,
    from_binary,
    run_start_mask,
    to_binary,
)
from auditlake.llm.tasks import release_free_memory

Entries = dict[str, np.ndarray]

# Sentinel bucket id for pass-through entries, which need not be co-located with any others.
PASSING = -1

_ENTRIES_PER_BUCKET = 400_000
_FAN_OUT = 2048


def estimate_bucket_count(df: DataFrame, n_entries: float) -> int:
    """Return a bucket count high enough to fit each bucket in task memory and use all partitions."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(2 * n_partitions, math.ceil(n_entries / _ENTRIES_PER_BUCKET))


def exchange(
    texts_df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, Entries]],
    dtypes: Mapping[str, str],
    reduce_fn: Callable[[int, Entries], pa.Table],
    schema: str,
    batch_bytes: int,
    n_buckets: int,
) -> DataFrame:
    """Bucket each batch of ``text`` rows with ``map_fn``, then apply ``reduce_fn`` to each bucket.

    ``map_fn`` returns a bucket id below ``n_buckets`` for each entry, and the entries as arrays of
    ``dtypes``. It must pre-aggregate by key so that hot keys do not skew a bucket. ``PASSING``
    entries are reduced under negative bucket ids. These depend on the batch's position rather than
    its content, so that duplicate rows do not concentrate in one bucket.
    """
    # After each shuffle stage, an entry is in the range of `span` buckets that contains its target.
    spans = [1]
    while spans[0] * _FAN_OUT < n_buckets:
        spans.insert(0, spans[0] * _FAN_OUT)

    def get_payload_dtypes(span: int) -> Mapping[str, str]:
        return {**dtypes, "target": "<i4"} if span > 1 else dtypes

    def build_packed_schema(span: int) -> str:
        return ", ".join(
            ["bucket long", *(f"{name} binary" for name in get_payload_dtypes(span))]
        )

    def pack(entries: Entries, source_id: int, span: int) -> pa.RecordBatch:
        target = entries["target"].astype(np.int64)
        buckets = np.where(
            target < 0, target, target - target % span + source_id % span
        )
        order = np.argsort(buckets, kind="stable")
        starts = np.flatnonzero(run_start_mask(buckets[order]))
        offsets = np.append(starts, len(order))
        packed_columns = {
            name: to_binary(entries[name][order].astype(dtype), offsets)
            for name, dtype in get_payload_dtypes(span).items()
        }
        return pa.record_batch({"bucket": buckets[order[starts]], **packed_columns})

    def unpack(rows: pa.Table, span: int) -> Entries:
        return {
            name: from_binary(rows[name].combine_chunks(), dtype)[0]
            for name, dtype in get_payload_dtypes(span).items()
        }

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_hash = zlib.crc32(str(TaskContext.get().partitionId()).encode())
        for source_id, batch in enumerate(
            balanced_batches(batches, "text", batch_bytes), partition_hash
        ):
            buckets, entries = map_fn(batch)
            target = np.where(buckets == PASSING, -1 - source_id % n_buckets, buckets)
            yield pack({**entries, "target": target}, source_id, spans[0])
        # Executor memory demand peaks in the shuffles that follow.
        release_free_memory()

    def reshuffle(packed_df: DataFrame, span: int, next_span: int) -> DataFrame:
        def repack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [pack(unpack(rows, span), key[0].as_py(), next_span)]
            )

        return packed_df.groupBy("bucket").applyInArrow(
            repack, build_packed_schema(next_span)
        )

    def reduce_bucket(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return reduce_fn(key[0].as_py(), unpack(rows, 1))

    packed_df = texts_df.mapInArrow(map_batches, build_packed_schema(spans[0]))
    for span, next_span in pairwise(spans):
        packed_df = reshuffle(packed_df, span, next_span)
    return packed_df.groupBy("bucket").applyInArrow(reduce_bucket, schema)


def select_entries(entries: Entries, selector: np.ndarray) -> Entries:
    """Select entries by boolean mask or index array."""
    return {name: values[selector] for name, values in entries.items()}
