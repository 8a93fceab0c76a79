"""Sum a fixed-size array, such as a gradient, over all texts of a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from auditlake.llm.arrays import balanced_batches, from_binary, to_binary

# Cell indices within a block must fit in 16 bits.
_BLOCK_CELLS = 1 << 16
_BLOCK_SCHEMA = "block int, cells binary, values binary"


def sum_over_texts(
    texts: DataFrame,
    accumulate: Callable[[np.ndarray, pa.Array], None],
    shape: tuple[int, ...],
    batch_bytes: int,
) -> np.ndarray:
    """Aggregate all texts into a float32 array using ``accumulate(totals, text_batch)``.

    Each task updates a zero-initialized array in place and emits only its nonzero cells. These
    partial sums are repartitioned by block and merged as they stream in, so the driver receives
    each cell only once.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.float32)
        for batch in balanced_batches(batches, "text", batch_bytes):
            accumulate(totals, batch["text"])
        split_points = range(_BLOCK_CELLS, totals.size, _BLOCK_CELLS)
        yield from _serialize_blocks(
            dict(enumerate(np.split(totals.reshape(-1), split_points)))
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells, values in _deserialize_blocks(batch):
                if block not in sums:
                    sums[block] = np.zeros(_BLOCK_CELLS)
                sums[block][cells] += values
        yield from _serialize_blocks(sums)

    totals = np.zeros(shape, np.float32)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(parallelism, totals.size // _BLOCK_CELLS + 1)
    partial_sums = texts.mapInArrow(sum_partition, _BLOCK_SCHEMA).repartitionById(
        num_partitions, "block"
    )
    for batch in (
        partial_sums.mapInArrow(merge_partial_sums, _BLOCK_SCHEMA)
        .toArrow()
        .to_batches()
    ):
        for block, cells, values in _deserialize_blocks(batch):
            totals.reshape(-1)[block * _BLOCK_CELLS :][cells] = values
    return totals


def _serialize_blocks(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for block, values in blocks.items():
        if len(cells := np.flatnonzero(values != 0)):
            offsets = np.array([0, len(cells)])
            yield pa.record_batch(
                {
                    "block": pa.array([block], pa.int32()),
                    "cells": to_binary(cells.astype("<u2"), offsets),
                    "values": to_binary(values[cells].astype("<f4"), offsets),
                }
            )


def _deserialize_blocks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    cells, offsets = from_binary(batch["cells"], "<u2")
    values = from_binary(batch["values"], "<f4")[0]
    split_points = offsets[1:-1]
    return zip(
        batch["block"].to_pylist(),
        np.split(cells, split_points),
        np.split(values, split_points),
    )
