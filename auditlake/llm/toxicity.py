"""A toxicity classifier with a fairness penalty against identity-term bias.

The model is a logistic regression on binary word and word-prefix features. Identity terms in the
labelled sentences are swapped for one another, and the squared change in the logit is added to the
loss (counterfactual logit pairing; Garg et al., AIES 2019). Feature weights are non-negative, so
benign words cannot offset toxic ones. The expected contribution for non-toxic text of the same
length is subtracted from the logit, so length alone does not make a text score as toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.arrays import (
    RaggedArray,
    balanced_batches,
    byte_lengths,
    from_lists,
    offsets_to_row_indices,
    run_start_mask,
    mix64,
    to_lists,
)
from auditlake.llm.logistic import PenaltyMatrix, LogisticProblem, solve
from auditlake.llm.tasks import make_batched_text_udf, text_as_bytes
from auditlake.llm.words import (
    as_bytes,
    uint64_windows,
    normalized_word_list,
    normalized_words,
)
from auditlake.workspace import Scratch

# Groups of interchangeable identity terms; each group starts with a neutral term.
IDENTITY_TERMS = (
    (
        "people",
        "women",
        "men",
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "atheists",
        "gays",
        "lesbians",
        "immigrants",
        "refugees",
        "foreigners",
    ),
    (
        "person",
        "woman",
        "man",
        "muslim",
        "christian",
        "jew",
        "hindu",
        "buddhist",
        "atheist",
        "immigrant",
        "refugee",
        "foreigner",
    ),
    (
        "local",
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "jewish",
        "gay",
        "straight",
        "lesbian",
        "bisexual",
        "queer",
        "transgender",
        "disabled",
        "blind",
        "deaf",
        "elderly",
    ),
)

_PREFIX_BYTES = range(4, 13)
_FILTER_BITS = range(16, 25)
_SENTENCE_END = re.compile(rb"[.!?\n]+")
_UNSEEN_PSEUDOCOUNT = 0.5


class ToxicityModel(NamedTuple):
    """Hashed ``features`` with their weights and occurrence ``rates`` per byte of non-toxic text."""

    features: np.ndarray
    weights: np.ndarray
    rates: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    pairing: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit a model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Training uses at most ``max_rows`` labelled documents, sampled by a hash of their ids. Spark
    counts their hashed features and selects all those associated with toxic text, with no cap.
    ``pairing`` is the counterfactual penalty weight. Raises an error if the fit does not converge.

    Null labels and null ids are ignored. A document with multiple labels is toxic if any label is
    positive, and the maximum text is used for duplicate ids. Null text is treated as empty. With
    only one class, every text gets the same score; with no examples, that score is below 0.5.
    """
    scratch = Scratch(docs.sparkSession, "toxicity")
    sample = scratch.store(_sample_labelled_docs(docs, labels, max_rows))
    features = _select_features(sample)
    features_udf = make_batched_text_udf(
        lambda texts: to_lists(*_feature_indices(as_bytes(texts), features)),
        "array<int>",
    )
    input_columns = [
        F.length("text").alias("length"),
        features_udf("text").alias("held"),
    ]
    examples = (
        sample.select("doc_id", "toxic", *input_columns).toArrow().sort_by("doc_id")
    )
    penalty = _pairing_penalty(sample, features, identity_terms)
    penalty = penalty._replace(values=pairing * penalty.values)
    scratch.release(sample)

    indices, offsets = from_lists(examples["held"].combine_chunks())
    lengths = examples["length"].to_numpy()
    toxic = examples["toxic"].to_numpy()
    non_toxic_counts = np.bincount(
        indices, 1 - toxic[offsets_to_row_indices(offsets)], len(features)
    )
    rates = (non_toxic_counts + _UNSEEN_PSEUDOCOUNT) / (1 + lengths[toxic == 0].sum())
    # Bucket lengths in steps of 0.25 on a log2 scale to keep the probability matrix small.
    log_lengths, length_buckets = np.unique(
        np.round(4 * np.log2(lengths + 1.0)) / 4, return_inverse=True
    )
    probabilities = _occurrence_probabilities(2**log_lengths - 1, rates)
    problem = LogisticProblem(
        offsets_to_row_indices(offsets),
        indices,
        length_buckets,
        probabilities,
        toxic,
        penalty,
    )
    *weights, bias = solve(problem).tolist()
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(
        features[nonzero], np.array(weights)[nonzero], rates[nonzero], bias
    )


def toxicity_score(model: ToxicityModel) -> Column:
    """Return the probability that a row's ``text``, taken as a whole, is toxic.

    The score depends only on the text, so identical texts score the same. Null text is treated as
    empty, and very long text is processed in full by a single task.
    """
    rates, rate_indices = np.unique(model.rates, return_inverse=True)
    weights_by_rate = np.bincount(rate_indices, model.weights)

    def compute_raw_scores(texts: pa.Array) -> pa.Array:
        indices, offsets = _feature_indices(as_bytes(texts), model.features)
        weight_sums = np.bincount(
            offsets_to_row_indices(offsets), model.weights[indices], len(texts)
        )
        return pa.array(
            weight_sums
            - _occurrence_probabilities(byte_lengths(texts), rates) @ weights_by_rate
        )

    return 1 / (
        1
        + F.exp(
            -(
                make_batched_text_udf(compute_raw_scores, "double")(text_as_bytes())
                + model.bias
            )
        )
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0).

    Each input row produces one output row, including duplicates and null ids. Other columns are
    ignored. Empty input returns no rows. No shuffle is needed.
    """
    scored = docs.select("doc_id", toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(toxicity_score(model) < threshold)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", text_as_bytes().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))


def _hash_features(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield 32-bit hashes with their row indices, for whole words and then each prefix length."""
    words = normalized_words(texts)
    rows, lengths, windows = (
        offsets_to_row_indices(words.offsets),
        words.lengths,
        uint64_windows(words.content),
    )
    yield words.hashes()[0] >> 32, rows
    head, tail = windows[words.starts], windows[words.starts + 8]
    for n_bytes in _PREFIX_BYTES:
        long_enough = np.flatnonzero(lengths >= n_bytes)
        rows, lengths, head, tail = (
            array[long_enough] for array in (rows, lengths, head, tail)
        )
        if n_bytes <= 8:
            prefixes = head << 8 * (8 - n_bytes)
        else:
            prefixes = mix64(head) + (tail << 8 * (16 - n_bytes))
        yield mix64(prefixes) >> 32, rows


def _feature_indices(texts: Sequence[bytes], features: np.ndarray) -> RaggedArray:
    """Return the features present in each text, as indices into the sorted ``features`` array."""
    n_bits = next(
        (n for n in _FILTER_BITS if 1 << n >= 256 * len(features)), _FILTER_BITS[-1]
    )
    prefilter = np.zeros(1 << n_bits, bool)
    prefilter[features >> (32 - n_bits)] = True
    matches = []
    for hashes, rows in _hash_features(texts):
        hashes = hashes.view(np.int64)
        candidates = np.flatnonzero(prefilter[hashes >> (32 - n_bits)])
        indices = np.searchsorted(features, hashes[candidates])
        is_feature = features.take(indices, mode="clip") == hashes[candidates]
        matches.append((rows[candidates] << 32 | indices)[is_feature])
    pairs = np.unique(np.concatenate(matches))
    return pairs & 0xFFFFFFFF, np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))


def _select_features(sample: DataFrame) -> np.ndarray:
    """Return the sorted features whose toxic document rate significantly exceeds the base rate."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in balanced_batches(batches, "text"):
            feature_hashes = _hash_features(as_bytes(batch["text"]))
            pairs = np.sort(
                np.concatenate(
                    [h << 32 | rows.view(np.uint64) for h, rows in feature_hashes]
                )
            )
            pairs = pairs[run_start_mask(pairs)]
            toxic = batch["toxic"].to_numpy()[pairs & 0xFFFFFFFF].astype(np.int64)
            run_starts = np.flatnonzero(run_start_mask(pairs >> 32))
            yield pa.record_batch(
                {
                    "feature": (pairs[run_starts] >> 32).view(np.int64),
                    "n": np.diff(run_starts, append=len(pairs)),
                    "k": np.add.reduceat(toxic, run_starts),
                }
            )

    base_rate = sample.agg(F.avg("toxic")).first()[0] or 0.0
    n, k = F.col("n"), F.col("k")
    # Lower bound of the Wilson score interval with z = 2.
    lower_bound = (k + 2 - 2 * F.sqrt(k * (n - k) / n + 1)) / (n + 4)
    selected_features = (
        sample.mapInArrow(count_features, "feature long, n long, k long")
        .groupBy("feature")
        .agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        .filter((k > 1) & (lower_bound > base_rate))
    )
    return np.sort(selected_features.select("feature").toArrow()["feature"].to_numpy())


def _pairing_penalty(
    sample: DataFrame, features: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> PenaltyMatrix:
    """Build the matrix Q such that w'Qw sums the squared logit changes over all term swaps.

    Each mention of a term in a sentence has total weight 1, split evenly across its replacements.
    """
    replacements: dict[str, list[str]] = {}
    for group in identity_terms:
        for term, replacement in permutations([term.casefold() for term in group], 2):
            replacements.setdefault(term, []).append(replacement)

    def extract_feature_sets(texts: list[str]) -> list[set[int]]:
        indices, offsets = _feature_indices([text.encode() for text in texts], features)
        return [set(part.tolist()) for part in np.split(indices, offsets[1:-1])]

    term_features = dict(zip(replacements, extract_feature_sets(list(replacements))))
    term_hashes = normalized_words([term.encode() for term in replacements]).hashes()[0]

    def find_mentions(texts: list[bytes]) -> Iterator[tuple[str, str]]:
        """Yield each identity term in a sentence along with the sentence's other words."""
        hashes, offsets = normalized_words(texts).hashes()
        for row in np.unique(
            offsets_to_row_indices(offsets)[np.isin(hashes, term_hashes)]
        ):
            for sentence in _SENTENCE_END.split(texts[row]):
                words = set(normalized_word_list(sentence))
                yield from (
                    (term, " ".join(words - {term}))
                    for term in words & replacements.keys()
                )

    def accumulate_penalty(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: Counter = Counter()
        for batch in balanced_batches(batches, "text"):
            mentions = list(find_mentions(as_bytes(batch["text"])))
            for (term, _), context_features in zip(
                mentions, extract_feature_sets([context for _, context in mentions])
            ):
                for replacement in replacements[term]:
                    before, after = (
                        term_features[term] - context_features,
                        term_features[replacement] - context_features,
                    )
                    delta = [(i, 1) for i in before - after] + [
                        (i, -1) for i in after - before
                    ]
                    for (row, row_sign), (column, column_sign) in product(
                        delta, repeat=2
                    ):
                        totals[row, column] += (
                            row_sign * column_sign / len(replacements[term])
                        )
        if totals:
            rows, columns = zip(*totals)
            yield pa.record_batch(
                {"row": rows, "column": columns, "value": [*totals.values()]}
            )

    partial_sums = sample.select("text").mapInArrow(
        accumulate_penalty, "row long, column long, value double"
    )
    entries = partial_sums.groupBy("row", "column").sum("value").toArrow()
    sorted_entries = entries.sort_by([("row", "ascending"), ("column", "ascending")])
    return PenaltyMatrix(*(column.to_numpy() for column in sorted_entries.columns))


def _occurrence_probabilities(lengths: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Return the probability that each feature occurs in a non-toxic text of each length."""
    return -np.expm1(-np.outer(lengths, rates))
