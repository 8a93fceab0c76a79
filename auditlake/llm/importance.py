"""Sample documents similar to a target corpus using importance resampling on hashed n-grams.

Both corpora are summarized as counts over a fixed number of buckets. A document's weight is the log
ratio of the two distributions over its n-grams; adding Gumbel noise and keeping the top-k scores
samples without replacement in proportion to that ratio (Xie et al., "Data Selection for Language
Models via Importance Resampling", 2023). The texts are read twice and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.arrays import (
    RaggedArray,
    balanced_batches,
    lengths_to_offsets,
    ranges,
    row_sums,
)
from auditlake.llm.numbering import add_row_numbers
from auditlake.llm.span_crc import compute_span_crcs
from auditlake.llm.tasks import make_batched_text_udf, text_as_bytes
from auditlake.llm.words import as_bytes, split_on_ascii_separators
from auditlake.workspace import Scratch, materialize_with_metric

# Weights and scores are fixed-point integers (thousandths of a nat), so their sums are exact.
_UNITS_PER_NAT = 1000
_BATCH_BYTES = 1 << 20
_WEIGHT_COLUMNS = ("n_words", "n_features", "weight")


@dataclass(frozen=True)
class HashedNgrams:
    """Space-joined n-grams of up to ``max_words`` words, hashed into buckets with CRC-32."""

    max_words: int = 3
    n_buckets: int = 10_000

    def buckets(self, texts: pa.Array) -> Iterator[RaggedArray]:
        """Yield each text's bucket indices by n-gram order: unigrams, then bigrams, and so on."""
        words = split_on_ascii_separators(as_bytes(texts)).single_spaced()
        data = np.frombuffer(words.content, np.uint8)
        ends = words.starts + words.lengths
        for last_word_offset in range(self.max_words):
            counts = np.maximum(np.diff(words.offsets) - last_word_offset, 0)
            start_indices = ranges(words.offsets[:-1], counts)
            crcs = compute_span_crcs(
                data,
                words.starts[start_indices],
                ends[start_indices + last_word_offset],
            )
            yield crcs % self.n_buckets, lengths_to_offsets(counts)


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
    features: HashedNgrams = HashedNgrams(),
) -> DataFrame:
    """Compute importance weights for ``documents`` relative to ``target`` and select a sample.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` for each
    input row. Of the rows with at least ``min_words`` words, the top ``percent`` (rounded down) are
    ranked from 1 by descending score, then by id; all other rows have a null rank. The noise
    depends only on the seed and the id.

    Null or empty text has no features and a weight of 0. Very long texts are processed in full by a
    single task. Duplicate rows are counted separately and get consecutive ranks. A null id gets the
    same noise as an empty id and sorts last on ties. An empty target is treated as a uniform
    distribution. Empty input returns no rows, and other columns are ignored.
    """
    log_ratios = compute_bucket_log_ratios(
        count_features_by_bucket(documents, features),
        count_features_by_bucket(target, features),
    )

    def compute_weights(texts: pa.Array) -> pa.Array:
        counts, weights = [], []
        for buckets, offsets in features.buckets(texts):
            counts.append(np.diff(offsets))
            weights.append(row_sums(log_ratios[buckets], offsets))
        return pa.StructArray.from_arrays(
            [counts[0], sum(counts), sum(weights)], _WEIGHT_COLUMNS
        )

    weight_udf = make_batched_text_udf(
        compute_weights, ", ".join(f"{name} long" for name in _WEIGHT_COLUMNS)
    )
    scores = (
        documents.select("doc_id", weight_udf(text_as_bytes()).alias("weighed"))
        .select("doc_id", "weighed.*")
        .withColumn("score", F.col("weight") + _gumbel_noise(F.col("doc_id"), seed))
    )
    scratch = Scratch(documents.sparkSession, "resample")
    is_eligible = F.col("n_words") >= min_words
    scores, n_eligible = materialize_with_metric(
        scratch.store, scores, F.count_if(is_eligible)
    )
    sort_keys = [
        is_eligible.desc(),
        F.desc("score"),
        F.asc_nulls_last("doc_id"),
        "n_words",
    ]
    ranked = add_row_numbers(scores, scratch, *sort_keys)
    scratch.release(scores)
    rank = F.when(F.col("number") < percent * n_eligible // 100, F.col("number") + 1)
    return ranked.withColumn("rank", rank).drop("number")


def count_features_by_bucket(
    texts: DataFrame, features: HashedNgrams = HashedNgrams()
) -> np.ndarray:
    """Count features per bucket across all texts. Each task emits one row per non-empty bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.n_buckets, np.int64)
        for batch in balanced_batches(batches, "text", _BATCH_BYTES):
            for buckets, _ in features.buckets(batch["text"]):
                counts += np.bincount(buckets, minlength=features.n_buckets)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )

    partial_counts = texts.select(text_as_bytes().alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(features.n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def compute_bucket_log_ratios(
    source_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Compute each bucket's target-to-source log probability ratio, with add-one smoothing."""
    source_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (source_counts, target_counts)
    )
    ratios = (
        (target_counts + 1.0) * source_total / ((source_counts + 1.0) * target_total)
    )
    return np.array(
        [math.floor(_UNITS_PER_NAT * math.log(ratio)) for ratio in ratios], np.int64
    )


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), doc_id), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-_UNITS_PER_NAT * F.log(-F.log(uniform)))
