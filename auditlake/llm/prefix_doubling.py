"""Find duplicate byte windows using distributed prefix doubling.

This is the Manber-Myers suffix array construction with the discarding technique of Dementiev et
al. Spark sorts the suffixes by their first few bytes and ranks them. Each later round pairs a
position's rank with the rank at a growing offset, then sorts and re-ranks the pairs, doubling the
prefix length that the ranks represent. A position is discarded as soon as its pair is unique, and
iteration stops at the window length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.expressions import any_of
from auditlake.workspace import Scratch

_FIRST_SORT_BYTES = 32


def find_repeated_windows(
    chunks_df: DataFrame, length: int, scratch: Scratch
) -> DataFrame:
    """Return the ``stretch`` and ``offset`` of each ``length``-byte window that has a duplicate.

    ``chunks_df`` has a unique ID ``stretch`` and binary ``text``. Windows never span two chunks.
    """
    prefix_lengths = [length]
    while prefix_lengths[0] > _FIRST_SORT_BYTES:
        prefix_lengths.insert(0, math.ceil(prefix_lengths[0] / 2))
    steps = [
        longer - shorter for shorter, longer in zip(prefix_lengths, prefix_lengths[1:])
    ]

    text_length = F.length("text")
    # A filter inside the generator would disable code generation, and Spark would then copy
    # the whole text for each position.
    suffixes_df = (
        chunks_df.filter(text_length >= length)
        .withColumn("n_windows", text_length - length + 1)
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), text_length - prefix_lengths[0]))
        )
        .filter(_is_needed(F.col("offset"), steps))
        .withColumn(
            "prefix", F.substring("text", F.col("offset") + 1, prefix_lengths[0])
        )
        .select("stretch", "n_windows", "offset", "prefix")
    )
    ranked_df, temp_tables = _rank_duplicate_keys(suffixes_df, ["prefix"], scratch)
    for round_number, step in enumerate(steps, 1):
        pairs_df = scratch.store(
            _build_rank_pairs(ranked_df, step, steps[round_number:])
        )
        scratch.release(*temp_tables)
        ranked_df, temp_tables = _rank_duplicate_keys(
            pairs_df, ["first", "second"], scratch
        )
        temp_tables.append(pairs_df)
    repeated_df = scratch.store(ranked_df.select("stretch", "offset"))
    scratch.release(*temp_tables)
    return repeated_df


def _rank_duplicate_keys(
    positions_df: DataFrame, key_cols: list[str], scratch: Scratch
) -> tuple[DataFrame, list[DataFrame]]:
    """Replace ``key_cols`` with their sort ``rank`` and drop positions whose key is unique.

    Keys are aggregated before sorting, and adaptive query execution splits the skewed join, so
    even a key shared by a third of all positions is never processed by a single task.
    """
    duplicate_keys_df = (
        positions_df.groupBy(*key_cols).count().filter(F.col("count") > 1)
    )
    ranks_df = duplicate_keys_df.orderBy(*key_cols).select(
        *key_cols, F.monotonically_increasing_id().alias("rank")
    )
    ranks_df = scratch.store(ranks_df)
    return positions_df.join(ranks_df, key_cols).drop(*key_cols), [ranks_df]


def _build_rank_pairs(
    ranked_df: DataFrame, step: int, remaining_steps: list[int]
) -> DataFrame:
    """Pair each position's rank (``first``) with the rank ``step`` bytes later (``second``)."""
    offset = F.col("offset")
    rank = F.col("rank")
    null_rank = F.lit(None).cast("long")
    as_first = F.struct(offset, rank.alias("first"), null_rank.alias("second"))
    shifted_offset = (offset - step).alias("offset")
    as_second = F.struct(shifted_offset, null_rank.alias("first"), rank.alias("second"))
    return (
        ranked_df.select("stretch", "n_windows", F.inline(F.array(as_first, as_second)))
        .filter(_is_needed(offset, remaining_steps))
        .groupBy("stretch", "n_windows", "offset")
        .agg(F.max("first").alias("first"), F.max("second").alias("second"))
        .dropna()
    )


def _is_needed(offset: Column, steps: list[int]) -> Column:
    """Check whether ``offset`` is reachable from a window start using a subset of ``steps``."""
    shifts = {0}
    for step in steps:
        shifts |= {shift + step for shift in shifts}
    return any_of(
        (offset - shift).between(0, F.col("n_windows") - 1) for shift in sorted(shifts)
    )
