"""Exact substring deduplication: remove all long repeated substrings (Lee et al., ACL 2022).

Suffixes are ranked by ``prefix_doubling``. Ranking all of them would shuffle a few hundred bytes
per byte of text, so ``minimizers`` first filters out provably unique text and collapses duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.arrays import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_binary,
)
from auditlake.llm.minimizers import GRAM_BYTES, screen_for_repeats
from auditlake.llm.prefix_doubling import find_repeated_windows
from auditlake.llm.tasks import (
    ROW_KEY,
    make_batched_text_udf,
    row_key,
    text_as_bytes,
    join_row_results,
)
from auditlake.workspace import Scratch, bounded_batches

_WINDOWS_PER_STRETCH = 1 << 20
_CHUNK_KEY = [*ROW_KEY, "base"]
_REMOVAL_RESULT_SCHEMA = "struct<kept:binary,spans:array<struct<start:long,end:long>>>"


def remove_repeated_substrings(
    docs: DataFrame, length: int = 200, screens: Sequence[int] = (64, 8)
) -> DataFrame:
    """Remove from each ``text`` all bytes covered by a repeated window of ``length`` bytes.

    Returns ``doc_id``, ``n_bytes``, ``kept`` (the remaining bytes) and ``spans`` (the maximal
    removed ``[start, end)`` ranges). Texts are compared as UTF-8 bytes, without normalization.
    Every occurrence is removed, including overlapping ones and repeats within a single document.
    Matches never cross document boundaries.

    ``screens`` lists the minimizer widths of successive prefilter passes. They affect only the
    cost; if it is empty, every position is ranked.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Each input row
    produces one output row, even with a null id. Duplicate rows match each other, so their text is
    removed. Other columns are ignored, and empty input returns no rows. Very long text is searched
    in overlapping chunks of about 1 MB, then a single task removes the spans from the full text.
    """
    deduplicated = _remove_repeats_from_rows(
        docs.select("doc_id", "text"), length, screens, whole_characters=False
    )
    n_bytes = F.octet_length(text_as_bytes("row.text")).cast("long").alias("n_bytes")
    return deduplicated.select("row.doc_id", n_bytes, "cut.kept", "cut.spans")


def with_deduplicated_text(
    docs: DataFrame, length: int = 200, screens: Sequence[int] = (64, 8)
) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_repeated_substrings``, preserving all other columns.

    Spans are extended to character boundaries, so the text remains valid UTF-8. Rows whose text
    is removed entirely are dropped; rows whose text was already empty or null are unchanged.
    """
    is_unchanged = F.size("cut.spans") == 0
    text = F.when(is_unchanged, F.col("row.text")).otherwise(
        F.col("cut.kept").cast("string")
    )
    return (
        _remove_repeats_from_rows(docs, length, screens, whole_characters=True)
        .filter(is_unchanged | (F.length("cut.kept") > 0))
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _remove_repeats_from_rows(
    docs: DataFrame, length: int, screens: Sequence[int], whole_characters: bool
) -> DataFrame:
    joined = join_row_results(
        docs, _find_repeated_ranges(docs, length, screens), row_key()
    )
    remove_udf = make_batched_text_udf(
        lambda texts, ranges: _remove_ranges(texts, ranges, whole_characters),
        _REMOVAL_RESULT_SCHEMA,
    )
    return joined.select(
        "row",
        remove_udf(text_as_bytes("row.text"), F.col("result.covered")).alias("cut"),
    )


def _find_repeated_ranges(
    docs: DataFrame, length: int, screens: Sequence[int]
) -> DataFrame:
    """Return the repeated byte ranges per ``ROW_KEY``, each packed as ``start << 32 | end``."""
    if length < 1:
        raise ValueError("The length must be at least 1.")
    scratch = Scratch(docs.sparkSession, "substrings")
    chunks = _split_into_chunks(docs, length)
    repeat_dfs = []
    temp_tables = []
    for width in (width for width in screens if width + GRAM_BYTES <= length):
        with bounded_batches(docs.sparkSession):
            segments = scratch.store(screen_for_repeats(chunks, length, width))
        chunks = scratch.store(
            _extract_unresolved_chunks(chunks, segments.filter("open"), length)
        )
        repeat_dfs.append(
            segments.filter("repeated").select(*_CHUNK_KEY, "offset", "n_windows")
        )
        temp_tables += [segments, chunks]

    indexed_chunks = scratch.store(
        chunks.withColumn("stretch", F.monotonically_increasing_id())
    )
    windows = find_repeated_windows(indexed_chunks, length, scratch)
    keyed_windows = windows.join(indexed_chunks.drop("text"), "stretch")
    repeat_dfs.append(
        keyed_windows.select(*_CHUNK_KEY, "offset", F.lit(1).alias("n_windows"))
    )

    start = F.col("base").cast("long") + F.col("offset")
    packed_range = F.shiftleft(start, 32) + start + F.col("n_windows") + (length - 1)
    repeats_by_row = reduce(DataFrame.union, repeat_dfs).groupBy(*ROW_KEY)
    result = scratch.store(
        repeats_by_row.agg(F.collect_set(packed_range).alias("covered"))
    )
    scratch.release(*temp_tables, indexed_chunks, windows)
    return result


def _split_into_chunks(docs: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping chunks of bounded size, with each window in exactly one."""
    texts = docs.select(*row_key(), text_as_bytes().alias("text")).filter(
        F.length("text") >= length
    )
    chunk_starts = F.sequence(
        F.lit(0), F.length("text") - length, F.lit(_WINDOWS_PER_STRETCH)
    )
    chunk_text = _slice_text(F.col("base"), F.lit(_WINDOWS_PER_STRETCH), length)
    return texts.withColumn("base", F.explode(chunk_starts)).select(
        *_CHUNK_KEY, chunk_text
    )


def _extract_unresolved_chunks(
    chunks: DataFrame, unresolved: DataFrame, length: int
) -> DataFrame:
    """Extract each unresolved segment as a separate chunk."""
    segments_by_chunk = unresolved.groupBy(*_CHUNK_KEY).agg(
        F.collect_set(F.struct("offset", "n_windows")).alias("pieces")
    )
    segments = chunks.join(segments_by_chunk, _CHUNK_KEY).select(
        "*", F.inline("pieces")
    )
    base = (F.col("base") + F.col("offset")).alias("base")
    return segments.select(
        *ROW_KEY, base, _slice_text(F.col("offset"), F.col("n_windows"), length)
    )


def _slice_text(offset: Column, n_windows: Column, length: int) -> Column:
    return F.substring("text", offset + 1, n_windows + (length - 1)).alias("text")


def _remove_ranges(
    texts: pa.Array, ranges: pa.Array, whole_characters: bool
) -> pa.Array:
    data, offsets = from_binary(texts)
    packed, range_offsets = from_lists(ranges)
    rows = offsets_to_row_indices(range_offsets)
    starts = offsets[rows] + (packed >> 32)
    ends = offsets[rows] + (packed & 0xFFFFFFFF)
    for _ in range(3 if whole_characters else 0):
        starts -= (data[starts] >> 6 == 2) & (starts > offsets[rows])
        ends += (data.take(ends, mode="clip") >> 6 == 2) & (ends < offsets[rows + 1])

    order = np.argsort(starts)
    rows = rows[order]
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    rows = rows[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    boundaries = np.concatenate(
        ([0], np.column_stack((starts, ends)).ravel(), [len(data)])
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    remaining_texts = to_binary(
        data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
    relative_bounds = [starts - offsets[rows], ends - offsets[rows]]
    spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
    span_lists = pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans)
    return pa.StructArray.from_arrays([remaining_texts, span_lists], ["kept", "spans"])
