"""Tests for language model token counts, probability normalization, gradients and held-out gain."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from auditlake.llm import maxent, queries
from auditlake.llm.language_model import TrainingConfig, fit_language_model, score_texts
from tests.llm.support import documents, edge_case_rows
from tests.support.compare import assert_same_rows, collect_rows, table_rows

SMALL_TRAINING_CONFIG = TrainingConfig(
    table_rows=1 << 10, n_updates=3, classified_words=70, shipped_words=70
)


def split_tokens(text):
    return [*(text or "").encode().lower().split(), None]


def reference_base_scores(rows, training_texts):
    counts = Counter(token for text in training_texts for token in split_tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    counts_by_doc = [
        (doc_id, [counts[token] for token in split_tokens(text)])
        for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            len(c),
            len(c) - c.count(0),
            sum(math.log10((n + 0.1) / smoothed_total) for n in c),
        )
        for doc_id, c in counts_by_doc
    ]


def random_model(rng):
    priors = rng.random((maxent.FANOUT, maxent.FANOUT))
    weights = rng.normal(0, 0.5, (maxent.N_TEMPLATES, 8, maxent.FANOUT)).astype(
        np.float32
    )
    return priors / priors.sum(), weights


def as_tokens(sequences):
    units = np.concatenate(sequences).astype(np.uint8)
    offsets = np.cumsum([0, *map(len, sequences)])
    return maxent.TokenBatch(units.astype(np.uint64) + 1, units, offsets)


@pytest.mark.parametrize("history", [[], [3], [9, 200, 17, 0, 88, 31, 140, 255]])
def test_conditional_probabilities_sum_to_one(history):
    priors, weights = random_model(np.random.default_rng(1))
    tokens = as_tokens([[*history, unit] for unit in range(maxent.N_UNITS)])
    lifts = maxent.compute_log10_lifts(tokens, priors, weights)[tokens.offsets[1:] - 1]
    assert (10**lifts * priors.ravel()).sum() == pytest.approx(1, abs=1e-5)
    assert np.abs(maxent.compute_log10_lifts(tokens, priors, 0 * weights)).max() < 1e-6


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    (priors, weights), tokens = random_model(rng), as_tokens(
        rng.integers(0, 256, (5, 30))
    )
    counts = np.zeros(maxent.AdaptiveGradientAscent(8).counts_shape, np.float32)
    maxent.add_feature_counts(counts, tokens, priors, weights)
    for table, row, outcome in rng.integers(0, weights.shape, (60, 3)):
        delta = np.zeros_like(weights)
        delta[table, row, outcome] = 0.01
        f_plus, f_minus = (
            maxent.compute_log10_lifts(tokens, priors, weights + d).sum()
            for d in (delta, -delta)
        )
        observed, expected = counts[:, table, outcome, row]
        assert observed - expected == pytest.approx(
            (f_plus - f_minus) * math.log(10) / 0.02, abs=2e-3
        )


def test_learns_skip_gram_features_regardless_of_partitioning(spark):
    # Synthetic language in which a word determines the word two positions later.
    rng = random.Random(3)

    def generate_text(shift):
        pairs = [(rng.randrange(6), rng.randrange(300)) for _ in range(20)]
        return " ".join(f"a{n} filler{k} b{(n + shift) % 6}" for n, k in pairs)

    corpus = documents(spark, [(n, generate_text(0)) for n in range(300)])
    eval_docs = documents(spark, [(n, generate_text(n % 2)) for n in range(20)])
    scores = []
    for n_partitions, n_broadcast_words in ((1, 70), (5, 1000)):
        config = TrainingConfig(
            0.1, 1 << 10, 3, classified_words=70, shipped_words=n_broadcast_words
        )
        model = fit_language_model(corpus.repartition(n_partitions), config)
        scores.append(np.array(sorted(collect_rows(score_texts(eval_docs, model)))))
    assert scores[0] == pytest.approx(scores[1], rel=1e-4)
    base_score, score = scores[0][:, -2:].T
    assert (
        score[::2].min() > score[1::2].max() + 15
        and (score[::2] > base_score[::2] + 25).all()
    )


def test_scoring_handles_edge_cases(spark):
    rows = edge_case_rows()
    model = fit_language_model(
        documents(spark, rows[1::2] + rows[-4:]), SMALL_TRAINING_CONFIG
    )
    assert len(model.vocabulary.words) <= 70 < model.vocabulary.n_words
    result = collect_rows(score_texts(documents(spark, rows), model))
    expected = reference_base_scores(rows, [text for _, text in rows[1::2] + rows[-4:]])
    assert_same_rows([row[:-1] for row in result], expected)
    assert all(-math.inf < row[-1] < 0 for row in result)
    assert score_texts(documents(spark, []), model).isEmpty()


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = fit_language_model(documents(spark, []), SMALL_TRAINING_CONFIG)
    assert collect_rows(score_texts(documents(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0.0, 0.0)
    ]


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, given_tables):
    rows = [
        (row["doc_id"], row["text"]) for row in table_rows(given_tables, "documents")
    ]
    training_docs = {
        doc_id: text for doc_id, text in rows if zlib.crc32(b"%d" % doc_id) % 10
    }
    result = queries.language_model_scores(spark, given_tables).collect()
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in result],
        reference_base_scores(rows, training_docs.values()),
    )
    n_training_tokens = sum(len(split_tokens(text)) for text in training_docs.values())
    assert {row.train_tokens for row in result} == {n_training_tokens}
    held_out = [row for row in result if row.held_out]
    assert {row.doc_id for row in held_out} == dict(rows).keys() - training_docs.keys()
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.2
