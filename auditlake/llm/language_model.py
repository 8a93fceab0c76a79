"""Score text likelihood under a maximum-entropy language model fitted on a corpus.

Fitting tokenizes the corpus three times: to count all words, to cluster the frequent ones into
classes, and for one epoch of gradient updates, each of which scans the table for its mini-batch.
Each update's gradient is summed across the cluster. Word counts stay in a distributed table
regardless of vocabulary size; only the most frequent words and the weights, both of fixed size, are
broadcast. See ``maxent`` for the model itself.

Text is split on ASCII whitespace, with A to Z lowercased and one end token appended to each text.
Words are identified by a 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm import maxent
from auditlake.llm.arrays import (
    RaggedArray,
    balanced_batches,
    row_sums,
    run_start_mask,
    select,
    to_lists,
)
from auditlake.llm.dense_sums import sum_over_texts
from auditlake.llm.tasks import make_batched_text_udf, per_worker, text_as_bytes
from auditlake.llm.words import as_bytes, split_on_whitespace
from auditlake.workspace import Scratch

# The hash of the empty word, which never occurs in a text.
_END_TOKEN = np.uint64(0)
_N_LANDMARKS = 63
_BATCH_BYTES = 2 << 20
_MAX_BUFFERED_WORDS_PER_TASK = 2_000_000
_PARTIAL_SCORE_FIELDS = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "lift": "double",
    "rare": "array<long>",
}


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    smoothing: additive smoothing applied to the count of each word, including the unknown word.
    table_rows: number of weight rows each feature type is hashed into; must be a power of two.
    n_updates: number of gradient updates; each training text is used in exactly one.
    classified_words, min_count: maximum number of words to cluster into classes, and their minimum
        count. All other words share one class, with probabilities based on their counts.
    shipped_words: maximum number of frequent words to broadcast; other counts are looked up with a
        join. The effective value is at least ``classified_words``, and it does not affect scores.
    """

    smoothing: float = 0.1
    table_rows: int = 1 << 15
    n_updates: int = 8
    classified_words: int = 1 << 17
    min_count: int = 3
    shipped_words: int = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Exact word counts for a corpus.

    table: the ``count`` of each ``word``, covering ``n_words`` words and ``n_tokens`` tokens.
    words, counts: the broadcast words (count at least ``shipped_from``), by descending count.
    """

    table: DataFrame
    n_tokens: int
    n_words: int
    shipped_from: int
    words: np.ndarray
    counts: np.ndarray

    def total(self, smoothing: float) -> float:
        """Return the sum of all smoothed counts, including the unknown word."""
        return self.n_tokens + smoothing * (self.n_words + 1)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: output ``units`` of clustered words, unit priors (``shares``) and weights."""

    vocabulary: Vocabulary
    smoothing: float
    units: np.ndarray
    shares: np.ndarray
    weights: np.ndarray


def fit_language_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit on the full ``text`` of all ``documents``; ``doc_id`` only determines the mini-batch.

    Null or empty text is a single end token, duplicate rows are counted separately, and ids may be
    null or duplicated. With no documents, every token is the unknown word and has probability 1.
    The model is independent of partitioning, up to floating-point rounding in sums.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "language-model")
    texts = documents.select(text_as_bytes().alias("text"))
    max_broadcast_words = max(
        config.shipped_words, config.classified_words, _N_LANDMARKS
    )
    vocabulary = _count_words(texts, max_broadcast_words, scratch)
    get_word_index = per_worker(spark, pd.Index, vocabulary.words)
    with scratch.step():
        units = _cluster_frequent_words(texts, vocabulary, get_word_index, config)
    smoothed_counts = vocabulary.counts[: len(units)] + config.smoothing
    priors = np.bincount(units, smoothed_counts, maxent.N_UNITS).astype(np.float64)
    priors[maxent.RARE_UNIT] = vocabulary.total(config.smoothing) - priors.sum()
    priors = (priors / priors.sum()).reshape(maxent.FANOUT, maxent.FANOUT)

    optimizer = maxent.AdaptiveGradientAscent(config.table_rows)
    minibatch_id = F.pmod(F.xxhash64("doc_id"), F.lit(config.n_updates))
    # Each task emits a full gradient, so coalesce to a full input partition's worth of text per task.
    n_partitions = max(1, round(texts.rdd.getNumPartitions() / config.n_updates))
    for update in range(config.n_updates):
        weights = spark.sparkContext.broadcast(optimizer.weights)

        def accumulate_counts(
            totals: np.ndarray, batch: pa.Array, weights=weights
        ) -> None:
            tokens, _ = _tokenize(batch, get_word_index(), units)
            maxent.add_feature_counts(totals, tokens, priors, weights.value)

        minibatch = (
            documents.where(minibatch_id == update)
            .select(text_as_bytes().alias("text"))
            .coalesce(n_partitions)
        )
        with scratch.step():
            optimizer.step(
                sum_over_texts(
                    minibatch, accumulate_counts, optimizer.counts_shape, _BATCH_BYTES
                )
            )
        weights.destroy()
    return LanguageModel(vocabulary, config.smoothing, units, priors, optimizer.weights)


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the full text, and ``base_score`` is its smoothed
    unigram log10 probability. ``n_known`` is the number of in-vocabulary tokens.

    Null or empty text is scored as a single end token. Very long texts are scored in full by a
    single task. Each input row produces one output row, even with a null or duplicate id. Empty
    input returns no rows, and other columns are ignored.
    """
    spark = documents.sparkSession
    vocabulary = model.vocabulary
    smoothing = model.smoothing
    log_total = math.log10(vocabulary.total(smoothing))
    get_word_index = per_worker(spark, pd.Index, vocabulary.words)
    # Words outside the broadcast vocabulary are scored as unknown, then corrected by the join below.
    unigram_log_probs = (
        np.log10(np.append(vocabulary.counts, 0) + smoothing) - log_total
    )
    broadcast_model = spark.sparkContext.broadcast(
        (unigram_log_probs, model.units, model.shares, model.weights)
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        unigram_log_probs, units, priors, weights = broadcast_model.value
        tokens, ranks = _tokenize(texts, get_word_index(), units)
        offsets = tokens.offsets
        columns = [
            np.diff(offsets),
            row_sums(ranks >= 0, offsets),
            np.add.reduceat(unigram_log_probs[ranks], offsets[:-1]),
            np.add.reduceat(
                maxent.compute_log10_lifts(tokens, priors, weights), offsets[:-1]
            ),
            to_lists(*select(tokens.words.view(np.int64), offsets, ranks < 0)),
        ]
        return pa.StructArray.from_arrays(columns, list(_PARTIAL_SCORE_FIELDS))

    result_type = ", ".join(
        f"{name} {data_type}" for name, data_type in _PARTIAL_SCORE_FIELDS.items()
    )
    score_struct = make_batched_text_udf(score_batch, result_type, _BATCH_BYTES)(
        text_as_bytes()
    ).alias("scored")
    partial_scores = Scratch(spark, "language-scores").store(
        documents.select("doc_id", score_struct).select(
            "doc_id", "scored.*", F.monotonically_increasing_id().alias("row")
        )
    )
    rare_word_corrections = (
        partial_scores.select("row", F.explode("rare").alias("word"))
        .join(vocabulary.table.where(F.col("count") < vocabulary.shipped_from), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") / smoothing + 1)).alias("above_unknown"),
        )
    )
    base_score = F.col("base_score") + F.coalesce("above_unknown", F.lit(0.0))
    return partial_scores.join(rare_word_corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("lift")).alias("score"),
    )


def _hash_words(texts: pa.Array) -> RaggedArray:
    words, offsets = split_on_whitespace(as_bytes(texts)).hashes()
    return np.insert(words, offsets[1:], _END_TOKEN), offsets + np.arange(len(offsets))


def _tokenize(
    texts: pa.Array, word_index: pd.Index, units: np.ndarray
) -> tuple[maxent.TokenBatch, np.ndarray]:
    """Return the tokens and their ranks in the broadcast vocabulary (-1 if absent)."""
    words, offsets = _hash_words(texts)
    ranks = word_index.get_indexer(words)
    unit_lookup = np.append(units, np.uint8(maxent.RARE_UNIT))
    return (
        maxent.TokenBatch(words, unit_lookup[np.minimum(ranks, len(units))], offsets),
        ranks,
    )


def _count_words(
    texts: DataFrame, max_broadcast_words: int, scratch: Scratch
) -> Vocabulary:
    def merge_counts(buffer: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        words, counts = map(np.concatenate, zip(*buffer))
        order = np.argsort(words)
        group_starts = np.flatnonzero(run_start_mask(words[order]))
        totals = np.add.reduceat(counts[order], group_starts)
        return pa.record_batch(
            {"word": words[order[group_starts]].view(np.int64), "count": totals}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in balanced_batches(batches, "text", _BATCH_BYTES):
            buffer.append(np.unique(_hash_words(batch["text"])[0], return_counts=True))
            if sum(len(words) for words, _ in buffer) > _MAX_BUFFERED_WORDS_PER_TASK:
                yield merge_counts(buffer)
                buffer = []
        if buffer:
            yield merge_counts(buffer)

    partial_counts = texts.mapInArrow(count_partition, "word long, count long")
    word_counts = scratch.store(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_words = word_counts.agg(F.sum("count"), F.count("*")).first()

    # Words with equal counts are either all broadcast or all excluded.
    histogram = word_counts.groupBy("count").agg(F.count("*").alias("n_words"))
    histogram = (
        histogram.orderBy(F.desc("count")).limit(max_broadcast_words + 1).toArrow()
    )
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["n_words"].to_numpy()) > max_broadcast_words
    ]
    min_broadcast_count = int(excluded_counts.max(initial=0)) + 1
    top_words = word_counts.where(F.col("count") >= min_broadcast_count).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    words = top_words["word"].to_numpy().view(np.uint64)
    counts = top_words["count"].to_numpy()
    return Vocabulary(
        word_counts, n_tokens or 0, n_words, min_broadcast_count, words, counts
    )


def _cluster_frequent_words(
    texts: DataFrame,
    vocabulary: Vocabulary,
    get_word_index: Callable[[], pd.Index],
    config: TrainingConfig,
) -> np.ndarray:
    """Assign frequent words to output units by co-occurrence with preceding landmark words."""

    def count_top_words(limit: int, min_count: int) -> int:
        cutoff = vocabulary.counts[limit:].max(initial=min_count - 1)
        return int((vocabulary.counts > cutoff).sum())

    n_words = count_top_words(config.classified_words, config.min_count)
    n_landmarks = count_top_words(_N_LANDMARKS, config.min_count)

    def accumulate_cooccurrences(cooccurrences: np.ndarray, batch: pa.Array) -> None:
        words, offsets = _hash_words(batch)
        ranks, (positions, padded_size) = get_word_index().get_indexer(
            words
        ), maxent.compute_padded_positions(offsets)
        padded_ranks = np.full(padded_size + maxent.CONTEXT_LENGTH, -1)
        padded_ranks[positions] = np.where(ranks < n_words, ranks, -1)
        is_landmark = (0 <= ranks) & (ranks < n_landmarks)
        landmarks = ranks[is_landmark]
        positions = positions[is_landmark]
        for distance in range(1, maxent.CONTEXT_LENGTH + 1):
            flat_indices = padded_ranks[positions + distance] * n_landmarks + landmarks
            np.add.at(
                cooccurrences.reshape(-1),
                flat_indices[flat_indices >= 0],
                np.float32(1),
            )

    cooccurrences = sum_over_texts(
        texts, accumulate_cooccurrences, (n_words, n_landmarks), _BATCH_BYTES
    )
    return maxent.assign_output_units(vocabulary.counts[:n_words], cooccurrences)
