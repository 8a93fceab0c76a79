"""Extract the main text of web pages by removing boilerplate repeated across each host.

The token streams of a host's pages are concatenated, and a suffix array finds the long token runs
(n-grams) shared by several distinct pages. Text blocks covered by these runs are boilerplate;
unique runs are kept. Markup handles the cases that frequency cannot: it removes a menu or an advert
that occurs only once, and it preserves a paragraph quoted by a few articles.

A host too large for one task is partitioned across several suffix arrays, without affecting the
result. Each partition generates candidate frequent runs, then counts all of the host's candidates
on its own pages. The totals are compared with the host's distinct page count.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from auditlake.llm.arrays import (
    RaggedArray,
    balanced_batches,
    from_binary,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    run_start_mask,
    to_binary,
)
from auditlake.llm.html_blocks import (
    MAIN,
    UNMARKED,
    TextBlock,
    select_main_zone,
    extract_page_blocks,
)
from auditlake.llm.tasks import make_batched_text_udf, text_as_bytes
from auditlake.llm.words import split_on_whitespace
from auditlake.workspace import Scratch

# Per-block metadata for a page's token stream: fingerprint, zone, and tag and word token counts.
_BLOCK_DTYPE = np.dtype(
    [("block", "<i8"), ("zone", "i1"), ("n_tags", "<i4"), ("n_words", "<i4")]
)
_PAGE_KEY = ["host", "page"]
_SUFFIX_ARRAY_KEY = ["host", "part"]
_RUN_COUNT_SCHEMA = "host long, run long, n_pages long"
_BATCH_BYTES = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class RepetitionThreshold(NamedTuple):
    """Minimum count and fraction of a host's distinct pages for a run to be boilerplate."""

    pages: int
    share: float


def extract_main_text(
    pages: DataFrame,
    run_tokens: int = 8,
    outside_article: RepetitionThreshold = RepetitionThreshold(2, 0.05),
    inside_article: RepetitionThreshold = RepetitionThreshold(5, 0.8),
    array_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text``, ``n_chars`` and ``n_repeated_blocks`` per row.

    Blocks keep their order and are separated by a blank line. A block is removed from all pages of
    a host if it is covered by runs of ``run_tokens`` tags and words that are frequent on that host;
    text marked up as the article has a higher threshold. A page whose main text is entirely
    repeated is treated as a duplicate and keeps that text. The zone with the most remaining text
    is selected as the main text. ``array_bytes`` is the approximate HTML size per suffix array and
    does not affect the result.

    Null or empty HTML yields empty text, and malformed markup is parsed on a best-effort basis. If
    the URL is null or has no host, extraction uses markup only. Each input row produces one output
    row, even with a null id; pages with identical HTML are counted once. Very long pages are
    processed in full by a single task. Empty input returns no rows, and other columns are ignored.
    """
    scratch = Scratch(pages.sparkSession, "html")
    keyed_pages = pages.select(
        "page_id",
        "url",
        _hash_host().alias("host"),
        F.xxhash64(text_as_bytes("html")).alias("page"),
        text_as_bytes("html").alias("html"),
    )
    pages_with_host = keyed_pages.filter(F.col("host").isNotNull())
    host_stats = scratch.store(
        _compute_host_stats(
            pages_with_host, array_bytes, outside_article, inside_article
        )
    )
    token_streams = scratch.store(
        _tokenize_pages(pages_with_host.select(*_PAGE_KEY, "html"))
        .join(scratch.for_join(host_stats), "host")
        .withColumn("part", F.pmod("page", "n_arrays"))
    )
    frequent_runs = _find_frequent_runs(token_streams, host_stats, run_tokens, scratch)

    def flag_blocks(partition: pa.Table, runs: pa.Table) -> pa.Table:
        return _flag_repeated_blocks(partition, runs, run_tokens)

    blocks = scratch.store(
        token_streams.groupBy(*_SUFFIX_ARRAY_KEY)
        .cogroup(_replicate_runs_per_array(frequent_runs))
        .applyInArrow(flag_blocks, "host long, page long, block long, covered boolean")
    )
    scratch.release(host_stats, token_streams, frequent_runs)
    boilerplate = scratch.store(
        blocks.filter("covered").select("host", "block").distinct()
    )
    page_boilerplate = scratch.store(
        blocks.join(boilerplate, ["host", "block"], "semi")
        .groupBy(*_PAGE_KEY)
        .agg(F.collect_set("block").alias("repeated"))
    )
    scratch.release(blocks, boilerplate)

    main_text_udf = make_batched_text_udf(
        _extract_main_text_batch, "struct<text:string,n_repeated:long>"
    )
    extracted = keyed_pages.join(
        scratch.for_join(page_boilerplate), _PAGE_KEY, "left"
    ).select("page_id", "url", main_text_udf("html", "repeated").alias("main"))
    return extracted.select(
        "page_id",
        "url",
        "main.text",
        F.length("main.text").cast("long").alias("n_chars"),
        F.col("main.n_repeated").alias("n_repeated_blocks"),
    )


def _hash_host() -> Column:
    hostname = F.regexp_extract(
        F.lower("url"), r"^\s*(?:[a-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
    )
    return F.when(hostname != "", F.xxhash64(hostname))


def _compute_host_stats(
    pages: DataFrame,
    array_bytes: int,
    outside_article: RepetitionThreshold,
    inside_article: RepetitionThreshold,
) -> DataFrame:
    """Compute each host's distinct page count, suffix array count and page count thresholds."""

    def min_pages(threshold: RepetitionThreshold) -> Column:
        return F.greatest(
            F.lit(threshold.pages), F.ceil(F.col("host_pages") * threshold.share)
        )

    # Include duplicates in the size: those read by different tasks all reach the same partition.
    n_arrays = F.greatest(F.lit(1), F.ceil(F.sum(F.length("html")) / array_bytes))
    return (
        pages.groupBy("host")
        .agg(F.count_distinct("page").alias("host_pages"), n_arrays.alias("n_arrays"))
        .withColumns(
            {
                "needed_outside": min_pages(outside_article),
                "needed_inside": min_pages(inside_article),
            }
        )
        .withColumn("needed", F.least("needed_outside", "needed_inside"))
    )


def _tokenize_pages(pages: DataFrame) -> DataFrame:
    """Return ``tokens`` (16-bit hashes) and ``blocks`` metadata for pages deduplicated per task."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in balanced_batches(batches, "html", _BATCH_BYTES):
            is_new = []
            for page_key in zip(*(batch[name].to_pylist() for name in _PAGE_KEY)):
                is_new.append(page_key not in seen)
                seen.add(page_key)
            batch = batch.filter(is_new)
            parsed_pages = [_parse_blocks(html) for html in batch["html"].to_pylist()]
            blocks = [block for page in parsed_pages for block in page]
            parts = [
                part for block in blocks for part in (" ".join(block.tags), block.text)
            ]
            tokens, offsets = split_on_whitespace(
                [part.encode() for part in parts]
            ).hashes()

            block_metadata = np.empty(len(blocks), _BLOCK_DTYPE)
            block_metadata["block"] = [_fingerprint_block(block) for block in blocks]
            block_metadata["zone"] = [block.zone for block in blocks]
            block_metadata["n_tags"], block_metadata["n_words"] = (
                np.diff(offsets).reshape(-1, 2).T
            )
            block_offsets = lengths_to_offsets([len(page) for page in parsed_pages])
            yield (
                batch.select(_PAGE_KEY)
                .append_column(
                    "tokens",
                    to_binary(tokens.astype("<u2"), offsets[2 * block_offsets]),
                )
                .append_column("blocks", to_binary(block_metadata, block_offsets))
            )

    return pages.mapInArrow(
        tokenize_partition, "host long, page long, tokens binary, blocks binary"
    )


def _find_frequent_runs(
    token_streams: DataFrame, host_stats: DataFrame, run_tokens: int, scratch: Scratch
) -> DataFrame:
    """Return runs found on at least ``needed`` pages of their host, with exact ``n_pages``.

    Local pruning undercounts a run by at most half the threshold across all partitions, so no
    frequent run is missed. Requiring candidates to reach the other half bounds their number by the
    host's mean page length and the threshold fraction, regardless of its page count.
    """

    def find_candidates(partition: pa.Table) -> pa.Table:
        return _find_candidate_runs(partition, run_tokens)

    def count_candidates(partition: pa.Table, runs: pa.Table) -> pa.Table:
        return _count_runs(partition, runs, run_tokens)

    def filter_by_support(counts: DataFrame, min_pages: Column) -> DataFrame:
        totals = counts.groupBy("host", "run").agg(F.sum("n_pages").alias("n_pages"))
        filtered = totals.join(scratch.for_join(host_stats), "host").filter(
            F.col("n_pages") >= min_pages
        )
        return scratch.store(filtered.select("host", "n_arrays", "run", "n_pages"))

    partitions = token_streams.drop("blocks").groupBy(*_SUFFIX_ARRAY_KEY)
    candidates = filter_by_support(
        partitions.applyInArrow(find_candidates, _RUN_COUNT_SCHEMA), F.col("needed") / 2
    )
    counts = partitions.cogroup(_replicate_runs_per_array(candidates)).applyInArrow(
        count_candidates, _RUN_COUNT_SCHEMA
    )
    frequent_runs = filter_by_support(counts, F.col("needed"))
    scratch.release(candidates)
    return frequent_runs


def _replicate_runs_per_array(runs: DataFrame) -> GroupedData:
    """Replicate a host's runs to each of its suffix array partitions."""
    partition_id = F.explode(F.sequence(F.lit(0), F.col("n_arrays") - 1)).alias("part")
    return runs.select("host", partition_id, "run", "n_pages").groupBy(
        *_SUFFIX_ARRAY_KEY
    )


def _find_candidate_runs(partition: pa.Table, run_tokens: int) -> pa.Table:
    """Return page counts for runs exceeding this partition's share of half the host threshold."""
    partition, (tokens, page_offsets) = _deduplicate_pages(partition)
    host, host_pages, min_pages = (
        partition[name][0].as_py() for name in ("host", "host_pages", "needed")
    )
    suffixes, ranks = build_suffix_array(tokens, run_tokens)
    page_indices = offsets_to_row_indices(page_offsets)
    suffixes = suffixes[
        suffixes + run_tokens <= page_offsets[page_indices[suffixes] + 1]
    ]
    # Suffixes that start with the same run are adjacent and ordered by page.
    sorted_ranks = ranks[suffixes]
    group_starts = np.flatnonzero(run_start_mask(sorted_ranks))
    n_pages = np.add.reduceat(
        run_start_mask(sorted_ranks, page_indices[suffixes]),
        group_starts,
        dtype=np.int64,
    )
    is_candidate = n_pages > min_pages * len(partition) // (2 * host_pages)
    runs = _hash_runs(tokens, run_tokens)[suffixes[group_starts[is_candidate]]]
    return pa.table(
        {
            "host": np.full(len(runs), host),
            "run": runs,
            "n_pages": n_pages[is_candidate],
        }
    )


def _count_runs(partition: pa.Table, runs: pa.Table, run_tokens: int) -> pa.Table:
    """Count the pages in this partition that contain each run, without applying a threshold."""
    _, (tokens, page_offsets) = _deduplicate_pages(partition)
    starts, run_indices = _find_runs(tokens, page_offsets, runs, run_tokens)
    distinct_page_runs = (
        np.unique(offsets_to_row_indices(page_offsets)[starts] << 32 | run_indices)
        & 0xFFFFFFFF
    )
    matched_indices, n_pages = np.unique(distinct_page_runs, return_counts=True)
    return (
        runs.select(["host", "run"])
        .take(matched_indices)
        .append_column("n_pages", [n_pages])
    )


def _flag_repeated_blocks(
    partition: pa.Table, runs: pa.Table, run_tokens: int
) -> pa.Table:
    """Flag each block whose text is fully covered by runs that meet its zone's page threshold."""
    partition, (tokens, page_offsets) = _deduplicate_pages(partition)
    blocks, block_offsets = from_binary(
        partition["blocks"].combine_chunks(), _BLOCK_DTYPE
    )

    starts, run_indices = _find_runs(tokens, page_offsets, runs, run_tokens)
    n_pages = runs["n_pages"].to_numpy()[run_indices]
    token_support = np.zeros(len(tokens), np.int64)
    for offset in range(run_tokens):
        token_support[starts + offset] = np.maximum(
            token_support[starts + offset], n_pages
        )
    bounds = lengths_to_offsets(
        np.column_stack((blocks["n_tags"], blocks["n_words"])).ravel()
    )
    block_support = np.minimum.reduceat(token_support, bounds[:-1])[1::2]
    rows = partition.select([*_PAGE_KEY, "needed_inside", "needed_outside"]).take(
        offsets_to_row_indices(block_offsets)
    )
    min_pages = np.where(
        blocks["zone"] >= MAIN, rows["needed_inside"], rows["needed_outside"]
    )
    rows = rows.select(_PAGE_KEY).append_column("block", [blocks["block"].copy()])
    return rows.append_column("covered", [block_support >= min_pages])


def _deduplicate_pages(partition: pa.Table) -> tuple[pa.Table, RaggedArray]:
    """Return distinct pages and their tokens. Duplicates are always in the same partition."""
    partition = partition.take(
        np.unique(partition["page"].to_numpy(), return_index=True)[1]
    )
    return partition, from_binary(partition["tokens"].combine_chunks(), "<u2")


def _find_runs(
    tokens: np.ndarray, page_offsets: np.ndarray, runs: pa.Table, run_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and ``runs`` row index of each match contained in a single page."""
    starts = ranges(
        page_offsets[:-1], np.maximum(np.diff(page_offsets) - run_tokens + 1, 0)
    )
    hashes = _hash_runs(tokens, run_tokens)[starts]
    run_indices = (
        pc.index_in(hashes, runs["run"].combine_chunks()).fill_null(-1).to_numpy()
    )
    return starts[run_indices >= 0], run_indices[run_indices >= 0]


def _hash_runs(tokens: np.ndarray, run_tokens: int) -> np.ndarray:
    """Hash the run at each position to 64 bits. Unlike ranks, hashes match across partitions."""
    hashes = np.zeros(max(len(tokens) - run_tokens + 1, 0), np.uint64)
    for offset in range(run_tokens):
        hashes += tokens[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes.view(np.int64)


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffixes sorted by their first ``depth`` tokens, then by position, and their ranks."""
    ranks = tokens.astype(np.int64) + 1
    prefix_length = 1
    while prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        next_ranks = np.zeros_like(ranks)
        next_ranks[:-step] = ranks[step:]
        ranks = np.unique(ranks << 32 | next_ranks, return_inverse=True)[1] + 1
        prefix_length += step
    return np.sort(ranks << 32 | np.arange(len(tokens))) & 0xFFFFFFFF, ranks


def _extract_main_text_batch(htmls: pa.Array, repeated: pa.Array) -> pa.Array:
    texts, repeated_counts = [], []
    for html, fingerprints in zip(htmls.to_pylist(), repeated.to_pylist()):
        blocks, boilerplate = _parse_blocks(html), set(fingerprints or ())
        unique_blocks = [
            block for block in blocks if _fingerprint_block(block) not in boilerplate
        ]
        # If the top-ranked zone is entirely repeated, the page is a duplicate: consider all blocks.
        top_zone = max([UNMARKED, *(block.zone for block in blocks)])
        zone = select_main_zone(
            unique_blocks
            if any(block.zone == top_zone for block in unique_blocks)
            else blocks
        )
        main_blocks = [b for b in unique_blocks if b.zone == zone] or [
            b for b in blocks if b.zone == zone
        ]
        texts.append("\n\n".join(block.text for block in main_blocks))
        repeated_counts.append(len(blocks) - len(unique_blocks))
    return pa.StructArray.from_arrays(
        [pa.array(texts), pa.array(repeated_counts)], ["text", "n_repeated"]
    )


def _parse_blocks(html: bytes) -> list[TextBlock]:
    return extract_page_blocks(html.decode(errors="replace"))


def _fingerprint_block(block: TextBlock) -> int:
    """Hash the text and zone, so a paragraph is kept even if its text is an advert elsewhere."""
    return xxh3_64_intdigest(block.text.encode(), seed=block.zone) >> 1
