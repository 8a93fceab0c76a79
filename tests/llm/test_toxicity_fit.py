"""Tests for toxicity model training against dense references. All texts are synthetic."""

import random
import re
import string

import numpy as np
import pytest

from auditlake.llm import logistic, toxicity
from auditlake.llm.words import normalized_word_list
from tests.llm.support import documents, random_text


def test_model_learns_hundreds_of_distinct_insults(spark):
    rng = random.Random(1)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(700)]
    sentences = [random_text(rng, 8) for _ in range(20)]
    suffixes = insults * 5 + ["neutral"] * 7000
    rows = [
        (n, f"{rng.choice(sentences)} {suffix}") for n, suffix in enumerate(suffixes)
    ]
    labels = spark.range(len(rows)).selectExpr(
        "id AS doc_id", "int(id < 3500) AS toxic"
    )
    model = toxicity.fit_toxicity(documents(spark, rows), labels)

    eval_texts = [f"{sentences[0]} {insult}" for insult in insults] + sentences
    scored = toxicity.score_toxicity(
        documents(spark, list(enumerate(eval_texts))), model
    )
    assert sorted(row.doc_id for row in scored.collect() if row.predicted) == list(
        range(700)
    )


def test_pairing_penalty_sums_squared_differences_over_counterfactual_pairs(spark):
    texts = [
        "Muslims are nitwits. That man, a muslim!",
        "women and men",
        "",
        "no group at all",
    ]
    groups = [("people", "women", "men", "muslims"), ("person", "man", "muslim")]
    all_text = " ".join([*texts, *groups[0], *groups[1]]).encode()
    features = np.unique(
        np.concatenate([h for h, _ in toxicity._hash_features([all_text])])
    )
    features = features.astype(np.int64)

    def to_dense(words):
        hashes = np.concatenate(
            [h for h, _ in toxicity._hash_features([" ".join(words).encode()])]
        )
        return np.isin(features, hashes.astype(np.int64)).astype(float)

    expected = np.zeros((len(features), len(features)))
    for sentence in re.split("[.!]", ".".join(texts)):
        words = normalized_word_list(sentence.encode())
        for group in groups:
            for term in set(words) & set(group):
                for other in set(group) - {term}:
                    delta = to_dense(words) - to_dense(
                        other if w == term else w for w in words
                    )
                    expected += np.outer(delta, delta) / (len(group) - 1)

    sample = spark.createDataFrame([(text.encode(),) for text in texts], "text binary")
    rows, columns, values = toxicity._pairing_penalty(sample, features, groups)
    actual = np.zeros_like(expected)
    actual[rows, columns] = values
    assert expected.any() and np.allclose(actual, expected)


def test_solver_matches_dense_gradient_descent(monkeypatch):
    rng = np.random.default_rng(2)
    features = rng.random((200, 30)) < 0.15
    group = rng.integers(3, size=200)
    feature_probs = rng.random((3, 30)) / 10
    swap_deltas = rng.integers(-1, 2, (2, 30))
    labels = (features[:, :6].any(axis=1) ^ (rng.random(200) < 0.1)).astype(float)
    design = features - feature_probs[group]
    pairing = swap_deltas.T @ swap_deltas / 10

    weights, bias = np.zeros(30), 0.0
    for _ in range(10_000):
        errors = 1 / (1 + np.exp(-(design @ weights + bias))) - labels
        grad = (
            design.T @ errors
            + 2 * pairing @ weights
            + logistic.L1
            + logistic.L2 * weights
        )
        weights = np.maximum(weights - grad / 100, 0)
        bias = bias - (errors.sum() + bias + 1) / 100

    penalty = logistic.PenaltyMatrix(*np.nonzero(pairing), pairing[pairing != 0])
    problem = logistic.LogisticProblem(
        *np.nonzero(features), group, feature_probs, labels, penalty
    )
    monkeypatch.setattr(logistic, "_FIRST_FEATURES", 2)
    assert np.allclose(logistic.solve(problem), [*weights, bias], atol=0.02)
    monkeypatch.setattr(logistic, "_MAX_STEPS", 3)
    with pytest.raises(ArithmeticError, match="not converged"):
        logistic.solve(problem)
