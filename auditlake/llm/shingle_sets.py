"""Compute each document's shingle set and prefilter near-duplicate candidates."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from auditlake.llm.arrays import (
    BATCH_BYTES,
    RaggedArray,
    deduplicate_within_rows,
    offsets_to_row_indices,
    run_start_mask,
    select,
    to_lists,
)
from auditlake.llm.exchange import PASSING, Entries, estimate_bucket_count, exchange
from auditlake.llm.tasks import (
    ROW_KEY,
    make_batched_text_udf,
    row_key,
    total_bytes,
    text_as_bytes,
)
from auditlake.llm.words import as_bytes, shingle_hashes, split_on_whitespace

# A 128-bit hash of the whole shingle set, stored as four 32-bit columns.
SET_KEY = ["set_0", "set_1", "set_2", "set_3"]

_BYTES_PER_SCREENED_SHINGLE = 12
# Per-document statistics go through the same shuffle as the shingles, one entry per statistic.
_STAT_COLUMNS = ("size", "n_unmatched", *SET_KEY, "has_id")
_COUNT_SCHEMA = "row_id long, row_tag int, fact byte, value int"


def shingles(text: Column, width: int) -> Column:
    """Return an array column with the hashes of each text's distinct shingles."""
    return make_batched_text_udf(
        lambda texts: to_lists(*_build_shingle_sets(texts, width)), "array<long>"
    )(text)


def compute_shingle_set_stats(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return ``doc_id``, ``n_rows``, set ``size``, ``SET_KEY`` and ``may_link`` per ``ROW_KEY``.

    At most ``100 - percent`` percent of a document's shingles can be missing from a near-duplicate.
    Shingles in the lower half of the hash range are matched against the whole corpus. If the unique
    shingles in that half already exceed the limit, the document has no near-duplicate. This rules
    out most documents while shuffling only half of the shingles.
    """
    has_id = F.col("doc_id").isNotNull().alias("has_id")
    texts = docs.select(*row_key(), has_id, text_as_bytes().alias("text"))
    n_buckets = estimate_bucket_count(
        docs, total_bytes(texts) / _BYTES_PER_SCREENED_SHINGLE
    )

    def partition_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, Entries]:
        hashes, offsets = _build_shingle_sets(batch["text"], width)
        digests = b"".join(
            xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(offsets.tolist())
        )
        lower_hashes, lower_offsets = select(hashes, offsets, hashes < 0)
        # A shingle shared within the batch is emitted once and not counted as unmatched for any row.
        is_first, is_singleton = _first_and_singleton_masks(lower_hashes)
        rows = offsets_to_row_indices(lower_offsets)
        n_unmatched = np.bincount(rows[is_singleton], minlength=batch.num_rows)
        stats = np.column_stack(
            (
                np.diff(offsets),
                n_unmatched,
                np.frombuffer(digests, np.int32).reshape(-1, len(SET_KEY)),
                batch["has_id"].to_numpy(zero_copy_only=False),
            )
        )
        ids = batch["row_id"].to_numpy()
        tags = batch["row_tag"].to_numpy()
        buckets = (lower_hashes[is_first] % n_buckets, np.full(stats.size, PASSING))
        rows = np.concatenate(
            (rows[is_first], np.repeat(np.arange(len(ids)), len(_STAT_COLUMNS)))
        )
        # 32 bits distinguish shingles within a bucket; a collision only keeps an extra candidate.
        return np.concatenate(buckets), {
            "value": np.concatenate((lower_hashes[is_first] >> 31, stats.ravel())),
            "kind": np.concatenate(
                (is_singleton[is_first], np.tile(range(len(_STAT_COLUMNS)), len(ids)))
            ),
            "row_id": ids[rows],
            "row_tag": tags[rows],
        }

    def reduce_bucket(bucket: int, entries: Entries) -> pa.Table:
        table = pa.table({name: entries[name] for name in (*ROW_KEY, "kind", "value")})
        if bucket >= 0:
            matched = table.filter(
                (entries["kind"] == 1)
                & ~_first_and_singleton_masks(entries["value"])[1]
            )
            counts = matched.group_by(ROW_KEY, use_threads=False).aggregate(
                [([], "count_all")]
            )
            kind = pa.array(np.full(len(counts), len(_STAT_COLUMNS), np.int8))
            table = counts.select(ROW_KEY).append_column("kind", kind)
            table = table.append_column("value", counts["count_all"].cast(pa.int32()))
        return table.rename_columns([*ROW_KEY, "fact", "value"])

    def stat_value(index: int) -> Column:
        return F.when(F.col("fact") == index, F.col("value"))

    dtypes = {"value": "<i4", "kind": "i1", "row_id": "<i8", "row_tag": "<i4"}
    doc_stats = (
        exchange(
            texts,
            partition_batch,
            dtypes,
            reduce_bucket,
            _COUNT_SCHEMA,
            BATCH_BYTES,
            n_buckets,
        )
        .groupBy(*ROW_KEY)
        .agg(
            *(
                F.max(stat_value(index)).alias(name)
                for index, name in enumerate(_STAT_COLUMNS)
            ),
            F.count(stat_value(0)).alias("n_rows"),
            F.coalesce(F.sum(stat_value(len(_STAT_COLUMNS))), F.lit(0)).alias(
                "n_matched_later"
            ),
        )
    )
    size = F.col("size").cast("long")
    n_unique = F.col("n_unmatched") - F.col("n_matched_later")
    return doc_stats.select(
        *ROW_KEY,
        F.when(F.col("has_id") == 1, F.col("row_id")).alias("doc_id"),
        "n_rows",
        size.alias("size"),
        *SET_KEY,
        ((size > 0) & (100 * n_unique <= (100 - percent) * size)).alias("may_link"),
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    return deduplicate_within_rows(
        *shingle_hashes(split_on_whitespace(as_bytes(texts)), width, keep_short=True)
    )


def _first_and_singleton_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for one occurrence of each value and for values that occur exactly once."""
    order = np.argsort(values)
    run_starts = run_start_mask(values[order])
    is_first = np.empty_like(run_starts)
    is_singleton = np.empty_like(run_starts)
    is_first[order], is_singleton[order] = run_starts, run_starts & np.roll(
        run_starts, -1
    )
    return is_first, is_singleton
