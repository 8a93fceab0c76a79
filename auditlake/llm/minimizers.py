"""Prefilter the byte windows that need ranking, without missing any duplicates.

A window's anchor is the position, among its first ``width``, of the 8-byte n-gram with the lowest
hash (a minimizer; Roberts et al., 2004). Its seed is the ``length - width + 1`` bytes starting at
the anchor, which always fit inside the window. Both depend only on the window's content, so equal
windows have equal seeds. Consecutive windows with the same anchor form a piece. Then:

- a piece with a unique seed contains no repeated window;
- identical pieces are deduplicated: all their windows repeat, and one copy is the representative;
- the remaining pieces stay ``open`` (unresolved), as does a representative that shares their seed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from auditlake.llm.arrays import from_binary, ranges, run_start_mask
from auditlake.llm.exchange import (
    PASSING,
    Entries,
    estimate_bucket_count,
    exchange,
    select_entries,
)
from auditlake.llm.tasks import total_bytes
from auditlake.llm.words import uint64_windows

GRAM_BYTES = 8

_BATCH_BYTES = 1 << 20
_MARK_DTYPES = {
    "row_id": "<i8",
    "row_tag": "<i4",
    "base": "<i4",
    "offset": "<i4",
    "n_windows": "<i2",
    "repeated": "?",
    "open": "?",
}
_MARK_SCHEMA = (
    "row_id long, row_tag int, base int, offset int, n_windows short, "
    "repeated boolean, open boolean"
)


def screen_for_repeats(chunks_df: DataFrame, length: int, width: int) -> DataFrame:
    """Flag the pieces of ``text`` that are fully ``repeated``, still ``open``, or both.

    Each row has its chunk's ``ROW_KEY`` and ``base``, its ``offset`` in it, and ``n_windows``.
    """
    if not 1 <= width <= min(length - GRAM_BYTES + 1, 1 << 14):
        raise ValueError(
            f"A screen of width {width} does not fit windows of {length} bytes."
        )
    n_buckets = estimate_bucket_count(
        chunks_df, total_bytes(chunks_df) * 2 / (width + 1)
    )

    def partition_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, Entries]:
        pieces = _split_into_pieces(batch, length, width)
        is_representative = _compare_pieces(pieces, is_whole_seed=False)
        # Send one piece per seed to the seed's bucket; the rest are resolved and pass through.
        # This limits skew: even a very common seed adds only one entry per batch to its bucket.
        is_resolved = ~is_representative
        seed_buckets = (pieces["seed"] % n_buckets).astype(np.int64)
        buckets = np.where(is_resolved, PASSING, seed_buckets)
        pieces["seed"][is_resolved] = pieces["content"][is_resolved] = 0
        return buckets, pieces

    def reduce_bucket(bucket: int, pieces: Entries) -> pa.Table:
        if bucket >= 0:
            _compare_pieces(pieces, is_whole_seed=True)
        flagged = select_entries(pieces, pieces["repeated"] | pieces["open"])
        return pa.table({name: flagged[name] for name in _MARK_DTYPES})

    dtypes = {"seed": "<u8", "content": "<u8", **_MARK_DTYPES}
    return exchange(
        chunks_df,
        partition_batch,
        dtypes,
        reduce_bucket,
        _MARK_SCHEMA,
        _BATCH_BYTES,
        n_buckets,
    )


def _split_into_pieces(batch: pa.RecordBatch, length: int, width: int) -> Entries:
    data, offsets = from_binary(batch["text"])
    content = data.tobytes() + bytes(width)
    # Pack the position into the low 32 bits so the minimum also gives the argmin, leftmost on ties.
    minimizers = uint64_windows(content) * np.uint64(0x9E3779B97F4A7C15)
    minimizers &= np.uint64(0xFFFFFFFF00000000)
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step

    windows = ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))
    anchors = minimizers.astype(np.uint32)[windows]
    run_starts = np.flatnonzero(run_start_mask(anchors))
    starts = windows[run_starts]
    n_windows = np.diff(run_starts, append=len(windows))
    rows = np.searchsorted(offsets, starts, side="right") - 1

    def hash_spans(span_starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        spans = zip(span_starts.tolist(), (span_starts + sizes).tolist())
        return np.array(
            [xxh3_64_intdigest(content[start:end]) for start, end in spans], np.uint64
        )

    return {
        **{
            name: batch[name].to_numpy()[rows] for name in ("row_id", "row_tag", "base")
        },
        "offset": starts - offsets[rows],
        "n_windows": n_windows,
        "seed": hash_spans(anchors[run_starts], length - width + 1),
        "content": hash_spans(starts, n_windows + length - 1),
        "repeated": np.zeros(len(starts), bool),
        "open": np.zeros(len(starts), bool),
    }


def _compare_pieces(pieces: Entries, is_whole_seed: bool) -> np.ndarray:
    """Update ``repeated`` and ``open`` in place and return a mask selecting one piece per seed.

    Distinct pieces with the same seed can skip ranking only if all are known to be repeated, which
    requires seeing every entry for that seed (``is_whole_seed``).
    """
    order = np.lexsort((pieces["content"], pieces["seed"]))
    seeds = pieces["seed"][order]
    contents = pieces["content"][order]
    is_new_seed = run_start_mask(seeds)
    is_new_content = run_start_mask(seeds, contents)
    seed_ids = np.cumsum(is_new_seed) - 1
    content_ids = np.cumsum(is_new_content) - 1

    def any_in_group(group_ids: np.ndarray, flags: np.ndarray) -> np.ndarray:
        return (np.bincount(group_ids, flags) > 0)[group_ids]

    is_repeated = any_in_group(content_ids, pieces["repeated"][order] | ~is_new_content)
    was_open = pieces["open"][order]
    is_ambiguous = any_in_group(seed_ids, is_new_content & ~is_new_seed)
    if is_whole_seed:
        is_ambiguous = (
            is_ambiguous & any_in_group(seed_ids, ~is_repeated)
        ) | any_in_group(seed_ids, was_open)
    is_open = was_open | (is_ambiguous & is_new_content)

    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    pieces["repeated"], pieces["open"] = (
        is_repeated[inverse_order],
        is_open[inverse_order],
    )
    return is_new_seed[inverse_order]
