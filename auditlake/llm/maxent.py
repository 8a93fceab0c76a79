"""Numerical routines for a hashed maximum-entropy language model with a class-factored softmax.

    P(word | context) = P(class | context) * P(unit | class, context) * P(word | unit)

Words with similar preceding words form a class (Goodman, "Classes for fast maximum entropy
training", 2001). Within a class, frequent words get their own output unit and rarer words share
units in proportion to their counts. Both softmaxes start from the unigram probabilities and add a
weight row per hashed context feature, so a model with zero weights is exactly the unigram model.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from auditlake.llm.arrays import ranges

FANOUT = 16
N_UNITS = FANOUT * FANOUT
# Output unit for out-of-vocabulary words and words too rare to be assigned a class.
RARE_UNIT = 0

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TOKENS_PER_STEP = 1 << 16
_CLUSTERING_STEPS = 20


class FeatureTemplate(NamedTuple):
    """A feature type: the ``words`` or ``classes`` at the given distances before a token."""

    source: str
    distances: tuple[int, ...]


CLASS_TEMPLATES = (
    FeatureTemplate("words", (1,)),
    FeatureTemplate("words", (1, 2)),
    FeatureTemplate("words", (2,)),
    FeatureTemplate("classes", (1, 2, 3)),
    FeatureTemplate("classes", (4, 5)),
    FeatureTemplate("classes", (6, 7)),
)
UNIT_TEMPLATES = (
    FeatureTemplate("words", (1,)),
    FeatureTemplate("words", (1, 2)),
    FeatureTemplate("words", (2,)),
)
N_TEMPLATES = len(CLASS_TEMPLATES) + len(UNIT_TEMPLATES)
CONTEXT_LENGTH = max(
    max(template.distances) for template in CLASS_TEMPLATES + UNIT_TEMPLATES
)


class TokenBatch(NamedTuple):
    """Token hashes and output units for a batch of texts; ``offsets`` marks text boundaries."""

    words: np.ndarray
    units: np.ndarray
    offsets: np.ndarray


class Softmax(NamedTuple):
    """The class or unit softmax for a chunk of tokens.

    tables: indices of the weight tables used; ``rows`` gives each token's row in each table.
    """

    tokens: slice
    tables: range
    rows: list[np.ndarray]
    outcomes: np.ndarray
    probabilities: np.ndarray


def iter_softmaxes(
    tokens: TokenBatch, unigram_probs: np.ndarray, weights: np.ndarray
) -> Iterator[Softmax]:
    """Yield the class and unit softmaxes for all tokens, in chunks of bounded size.

    ``unigram_probs`` is indexed by class and unit. ``weights`` has one table per template, with a
    power-of-two row count and one column per outcome.
    """
    class_probs = unigram_probs.sum(axis=1, keepdims=True)
    unit_priors = (
        unigram_probs / np.maximum(class_probs, np.finfo(float).tiny)
    ).astype(np.float32)
    class_priors = class_probs.T.astype(np.float32)
    n_class_tables = len(CLASS_TEMPLATES)
    shift = np.uint64(65 - weights.shape[1].bit_length())

    classes, units = np.divmod(tokens.units, FANOUT)
    positions, size = compute_padded_positions(tokens.offsets)
    context = {"words": np.zeros(size, np.uint64), "classes": np.zeros(size, np.uint8)}
    context["words"][positions], context["classes"][positions] = (
        tokens.words,
        classes + 1,
    )

    def hash_features(
        template: FeatureTemplate, chunk: slice, given_class: np.ndarray | int
    ) -> np.ndarray:
        hashes = np.asarray(given_class, np.uint64) * _HASH_MULTIPLIER
        for distance in template.distances:
            hashes = (
                hashes ^ context[template.source][positions[chunk] - distance]
            ) * _HASH_MULTIPLIER
        return (hashes >> shift).view(np.int64)

    for start in range(0, len(positions), _TOKENS_PER_STEP):
        chunk = slice(start, start + _TOKENS_PER_STEP)
        for tables, templates, given_class, priors, outcomes in (
            (range(n_class_tables), CLASS_TEMPLATES, 0, class_priors, classes),
            (
                range(n_class_tables, N_TEMPLATES),
                UNIT_TEMPLATES,
                classes[chunk],
                unit_priors,
                units,
            ),
        ):
            rows = [
                hash_features(template, chunk, given_class) for template in templates
            ]
            scores = weights[tables[0]].take(rows[0], axis=0)
            for table, table_rows in zip(tables[1:], rows[1:]):
                scores += weights[table].take(table_rows, axis=0)
            np.exp(scores, out=scores)
            scores *= priors.take(given_class, axis=0)
            scores /= np.einsum("ij->i", scores)[:, None]
            yield Softmax(chunk, tables, rows, outcomes[chunk], scores)


def compute_padded_positions(offsets: np.ndarray) -> tuple[np.ndarray, int]:
    """Return token positions and total size after left-padding each text by ``CONTEXT_LENGTH``."""
    starts = offsets[:-1] + CONTEXT_LENGTH * np.arange(1, len(offsets))
    return ranges(starts, np.diff(offsets)), offsets[-1] + CONTEXT_LENGTH * len(starts)


def compute_log10_lifts(
    tokens: TokenBatch, unigram_probs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the log10 ratio of each token's probability in context to its unigram probability."""
    lifts = -np.log10(unigram_probs.take(tokens.units))
    for softmax in iter_softmaxes(tokens, unigram_probs, weights):
        target_probs = np.take_along_axis(
            softmax.probabilities, softmax.outcomes[:, None], axis=1
        )
        lifts[softmax.tokens] += np.log10(target_probs[:, 0], dtype=np.float64)
    return lifts


def add_feature_counts(
    totals: np.ndarray,
    tokens: TokenBatch,
    unigram_probs: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Accumulate observed and expected feature-outcome counts into ``totals`` in place.

    Both are indexed by table, outcome and row. Their difference is the gradient of the
    log-likelihood.
    """
    (observed, expected), n_rows = totals, weights.shape[1]
    for softmax in iter_softmaxes(tokens, unigram_probs, weights):
        # np.add.at is 10x slower if the dtype is only an unpickled copy of the target's dtype.
        probs_by_outcome = softmax.probabilities.T.astype(totals.dtype, order="C")
        outcome_offsets = softmax.outcomes.astype(np.int64) * n_rows
        for table, rows in zip(softmax.tables, softmax.rows):
            np.add.at(
                observed[table].reshape(-1),
                outcome_offsets + rows,
                totals.dtype.type(1),
            )
            for outcome, probabilities in enumerate(probs_by_outcome):
                np.add.at(expected[table, outcome], rows, probabilities)


class AdaptiveGradientAscent:
    """Gradient ascent with per-weight step sizes that shrink as feature counts accumulate.

    damping: reduces each step, because the features of one token have correlated gradients.
    prior: pseudo-count in favor of a zero weight, which limits overfitting to rare features.
    """

    # Clipping to this keeps the sum of a token's weights far from overflowing exp() in float32.
    LARGEST_WEIGHT = 5.0

    def __init__(self, n_rows: int, damping: float = 2.0, prior: float = 10.0) -> None:
        self.weights = np.zeros((N_TEMPLATES, n_rows, FANOUT), np.float32)
        self.counts_shape = (2, N_TEMPLATES, FANOUT, n_rows)
        self._evidence = np.full(self.counts_shape[1:], prior, np.float32)
        self._damping = damping

    def step(self, counts: np.ndarray) -> None:
        """Update the weights from one mini-batch of ``add_feature_counts`` totals."""
        for weights, evidence, observed, expected in zip(
            self.weights, self._evidence, *counts
        ):
            curvature = (observed + expected) / 2
            weights += (
                (observed - expected) / (evidence + self._damping * curvature)
            ).T
            evidence += curvature / self._damping
        self.weights.clip(-self.LARGEST_WEIGHT, self.LARGEST_WEIGHT, out=self.weights)


def assign_output_units(counts: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Assign each word an output unit from its count and the counts of preceding context words.

    Words must be sorted by descending count. Class 0 is reserved for ``RARE_UNIT``.
    """
    classes = 1 + _cluster(contexts, FANOUT - 1)
    units = np.zeros(len(counts), np.int64)
    for members in (
        np.flatnonzero(classes == class_id) for class_id in np.unique(classes)
    ):
        preceding_mass = (np.cumsum(counts[members]) - counts[members]) / counts[
            members
        ].sum()
        units[members] = np.minimum(np.arange(len(members)), FANOUT * preceding_mass)
    return (classes * FANOUT + units).astype(np.uint8)


def _cluster(contexts: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run k-means under the multinomial likelihood, with farthest-first initialization."""

    def smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
        return np.log((counts + 1) / (counts + 1).sum(axis=-1, keepdims=True))

    if not len(contexts):
        return np.zeros(0, np.int64)
    self_log_likelihoods = np.einsum("ij,ij->i", contexts, smoothed_log_probs(contexts))
    centroids = smoothed_log_probs(contexts.sum(axis=0, keepdims=True))
    while len(centroids) < n_clusters:
        farthest_row = (
            self_log_likelihoods - (contexts @ centroids.T).max(axis=1)
        ).argmax()
        centroids = np.vstack([centroids, smoothed_log_probs(contexts[farthest_row])])
    for _ in range(_CLUSTERING_STEPS):
        clusters = (contexts @ centroids.T).argmax(axis=1)
        centroids = smoothed_log_probs(
            np.eye(n_clusters, dtype=contexts.dtype)[clusters].T @ contexts
        )
    return clusters
