"""Find benchmark items in documents using MinHash containment search with exact verification.

A document contains an item if it has at least a given fraction of the item's shingles. Jaccard
signatures cannot detect this, because a short item is a tiny part of a long document. Instead,
only the items are sketched, using their smallest shingle hashes (Broder's bottom-k MinHash), and
every shingle of every document is checked against the sketches.

Items are bucketed by size in powers of two. Each bucket's sketch length is the number of shingles
its largest item may be missing, plus a few extra hashes. A containing document must match at least
that many extra hashes, so there are no false negatives and small items get short sketches. Common
shingles, shared by many items, are only added to a sketch if they alone could meet the item's
containment threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.arrays import (
    RaggedArray,
    balanced_batches,
    deduplicate_within_rows,
    select,
    to_lists,
)
from auditlake.llm.tasks import (
    ROW_KEY,
    make_batched_text_udf,
    per_worker,
    row_key,
    text_as_bytes,
)
from auditlake.llm.words import (
    as_bytes,
    normalized_word_list,
    normalized_words,
    shingle_hashes,
)
from auditlake.workspace import Scratch, stored

_EXTRA_SKETCH_HASHES = 3
_COMMON_SHINGLE_ITEM_THRESHOLD = 8
# Size of the broadcast bitmap filter: 8 MB, regardless of the number of items.
_FILTER_BITS = 1 << 26


def find_contained_items(
    docs: DataFrame, items: DataFrame, percent: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Return document-item pairs where at least ``percent`` percent of the item's shingles match.

    Output columns: ``doc_id``, the document's ``ROW_KEY``, ``item_id`` and ``containment``. Words
    are case-insensitive runs of letters and digits, and shingles may match anywhere in the text.

    Null or empty texts and items with fewer than ``shingle_words`` words never match. Duplicate
    rows in either input count once, null ids are preserved, and other columns are ignored. The
    result is empty if either input is empty.
    """
    if not 0 < percent <= 100:
        raise ValueError("The percentage must be above 0 and at most 100.")
    scratch = Scratch(docs.sparkSession, "decontamination")
    sketches = scratch.store(_build_sketches(items, percent, shingle_words, scratch))
    candidate_docs = scratch.store(_find_candidate_docs(docs, sketches, shingle_words))

    sketch_hashes = sketches.select("item", "needed", F.explode("sketch").alias("hash"))
    candidates = (
        candidate_docs.select(*ROW_KEY, F.explode("hits").alias("hash"))
        .distinct()
        .join(sketch_hashes, "hash")
        .groupBy(*ROW_KEY, "item", "needed")
        .count()
        .filter(F.col("count") >= F.col("needed"))
    )
    item_texts = sketches.select("item", F.struct("item_id", "text").alias("candidate"))
    candidates_by_doc = (
        candidates.join(item_texts, "item")
        .groupBy(*ROW_KEY)
        .agg(F.collect_list("candidate").alias("candidates"))
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), *row_key(), text_as_bytes().alias("text")
    )
    candidates_by_doc = scratch.store(candidates_by_doc)
    candidate_keys = scratch.for_join(scratch.store(candidates_by_doc.select(*ROW_KEY)))
    pairs = texts.join(candidate_keys, ROW_KEY, "semi").join(candidates_by_doc, ROW_KEY)
    matches = stored(_verify_containment(pairs, percent, shingle_words).distinct())
    scratch.release_all()
    return matches


def flag_contaminated(docs: DataFrame, items: DataFrame, **options: int) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and matched item count, ``n_items``.

    ``item_id`` and ``containment`` describe the item with the highest containment, with ties
    broken by smallest id; they are null and 0 for a clean document. See ``find_contained_items``
    for options and edge cases.
    """
    sort_key = F.struct((-F.col("containment")).alias("lacking"), "item_id")
    summary = (
        find_contained_items(docs, items, **options)
        .groupBy(*ROW_KEY)
        .agg(F.count("*").alias("n_items"), F.min(sort_key).alias("best"))
    )
    keys = docs.select("doc_id", *row_key())
    return keys.join(summary, ROW_KEY, "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.col("best.item_id"),
        F.coalesce(-F.col("best.lacking"), F.lit(0.0)).alias("containment"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options: int) -> DataFrame:
    """Drop documents that contain any benchmark item, preserving all columns."""
    scratch = Scratch(docs.sparkSession, "verdicts")
    contaminated_keys = scratch.store(
        find_contained_items(docs, items, **options).select(*ROW_KEY).distinct()
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), *row_key())
    return keyed_docs.join(scratch.for_join(contaminated_keys), ROW_KEY, "anti").select(
        "row.*"
    )


def _build_sketches(
    items: DataFrame, percent: int, shingle_words: int, scratch: Scratch
) -> DataFrame:
    """Compute each item's ``sketch`` and ``needed``, the number of hashes a document must match."""

    def hash_distinct_shingles(texts: pa.Array) -> pa.Array:
        return to_lists(*deduplicate_within_rows(*_hash_shingles(texts, shingle_words)))

    def max_missing(n_shingles: Column) -> Column:
        return F.floor(n_shingles * (100 - percent) / 100).cast("int")

    n_shingles = F.size("shingles")
    shingle_sets = scratch.store(
        items.select(F.col("item_id").cast("long"), text_as_bytes().alias("text"))
        .distinct()
        .withColumn(
            "shingles",
            make_batched_text_udf(hash_distinct_shingles, "array<long>")("text"),
        )
        .filter(n_shingles > 0)
        .withColumn("item", F.monotonically_increasing_id())
    )
    postings = shingle_sets.select("item", F.explode("shingles").alias("hash"))
    common_counts = (
        postings.groupBy("hash")
        .count()
        .filter(F.col("count") >= _COMMON_SHINGLE_ITEM_THRESHOLD)
    )
    hashes_by_frequency = F.sort_array(F.collect_list(F.struct("count", "hash")))[
        "hash"
    ]
    common_by_item = postings.join(scratch.store(common_counts), "hash").groupBy("item")
    common_hashes = F.coalesce("stock", F.array())
    rare_hashes = F.array_except("shingles", common_hashes)

    bucket_limit = F.pow(F.lit(2), F.ceil(F.log2(n_shingles)))
    base_length = F.least(
        max_missing(bucket_limit) + _EXTRA_SKETCH_HASHES, F.size(rare_hashes)
    )
    sketch = F.slice(
        F.concat(rare_hashes, common_hashes),
        1,
        F.greatest(base_length, max_missing(n_shingles) + 1),
    )
    return shingle_sets.join(
        common_by_item.agg(hashes_by_frequency.alias("stock")), "item", "left"
    ).select(
        "item",
        "item_id",
        "text",
        sketch.alias("sketch"),
        (F.size(sketch) - max_missing(n_shingles)).alias("needed"),
    )


def _find_candidate_docs(
    docs: DataFrame, sketches: DataFrame, shingle_words: int
) -> DataFrame:
    """Prefilter documents against a bitmap of sketch hashes.

    Returns each candidate's row key and matching hashes, ``hits``. False positives are possible.
    """
    bit_index = F.col("hash").bitwiseAND(_FILTER_BITS - 1)
    bitmap_words = (
        sketches.select(F.explode("sketch").alias("hash"))
        .groupBy(F.shiftright(bit_index, 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(hash & 63))")).alias("bits"))
        .toArrow()
    )

    def build_bitmap(word_indices: np.ndarray, bits: np.ndarray) -> np.ndarray:
        bitmap = np.zeros(_FILTER_BITS // 64, "<i8")
        bitmap[word_indices] = bits
        return bitmap.view(np.uint8)

    get_bitmap = per_worker(
        docs.sparkSession,
        build_bitmap,
        *(column.to_numpy() for column in bitmap_words.columns),
    )

    def prefilter_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bitmap = get_bitmap()
        for batch in balanced_batches(batches, "text"):
            hashes, offsets = _hash_shingles(batch["text"], shingle_words)
            bit_indices = hashes & (_FILTER_BITS - 1)
            in_filter = (
                bitmap[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8)
            ) & 1
            hits, offsets = select(hashes, offsets, in_filter)
            keyed_hits = batch.select(ROW_KEY).append_column(
                "hits", to_lists(hits, offsets)
            )
            yield keyed_hits.filter(np.diff(offsets) > 0)

    texts = docs.select(*row_key(), text_as_bytes().alias("text"))
    return texts.mapInArrow(
        prefilter_batches, "row_id long, row_tag int, hits array<long>"
    )


def _hash_shingles(texts: pa.Array, shingle_words: int) -> RaggedArray:
    return shingle_hashes(
        normalized_words(as_bytes(texts)), shingle_words, keep_short=False
    )


def _verify_containment(
    pairs: DataFrame, percent: int, shingle_words: int
) -> DataFrame:
    """Verify candidates on exact word shingles so hash collisions cannot cause false positives."""

    def build_shingle_set(text: bytes) -> set[tuple[str, ...]]:
        words = normalized_word_list(text)
        return set(zip(*(words[offset:] for offset in range(shingle_words))))

    def find_matches(text: bytes, candidates: list[dict]) -> list[dict]:
        doc_shingles = build_shingle_set(text)
        matches = []
        for item in candidates:
            item_shingles = build_shingle_set(item["text"])
            n_shared = len(item_shingles & doc_shingles)
            if 100 * n_shared >= percent * len(item_shingles):
                matches.append(
                    {
                        "item_id": item["item_id"],
                        "containment": n_shared / len(item_shingles),
                    }
                )
        return matches

    result_type = pa.list_(
        pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])
    )

    def verify(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        rows = zip(texts, candidates)
        return pa.array(
            [find_matches(t.as_py(), c.as_py()) for t, c in rows], result_type
        )

    verify_udf = F.arrow_udf(verify, "array<struct<item_id:long,containment:double>>")
    return pairs.select("doc_id", *ROW_KEY, F.inline(verify_udf("text", "candidates")))
