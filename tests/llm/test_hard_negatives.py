"""Tests for hard negative mining against all-pairs scoring. All vectors built here are synthetic."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from auditlake.llm.anchor_trees import find_window_matches, build_minimum_spanning_tree
from auditlake.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.llm.support import reference_hard_negatives, with_colliding_columns
from tests.support.compare import assert_same_rows, collect_rows, table_rows


def collect_hard_negatives(spark, rows, anchor_interval, **options):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    df = with_colliding_columns(df).withColumns(
        dict.fromkeys(["vector", "number", "block"], F.lit(1))
    )
    return collect_rows(
        mine_hard_negatives(df, F.col("vec_id") % anchor_interval == 0, **options)
    )


def clustered_vectors(rng, n_rows, cluster_std):
    centroids = np.random.default_rng(0).normal(0, 32, (8, 64))
    return (
        centroids[rng.integers(0, 8, n_rows)] + rng.normal(0, cluster_std, (n_rows, 64))
    ).astype(int)


def test_minimum_spanning_tree_weight_matches_kruskal():
    points = np.random.default_rng(1).integers(0, 9, (40, 3))
    sq_dists = ((points[:, None] - points) ** 2).sum(axis=2)
    component, weight = list(range(40)), 0
    for a, b in sorted(product(range(40), repeat=2), key=sq_dists.__getitem__):
        if component[a] != component[b]:
            component, weight = [
                component[a] if c == component[b] else c for c in component
            ], weight + sq_dists[a, b]
    parents = build_minimum_spanning_tree(points)
    assert parents[0] == -1 and sq_dists[np.arange(1, 40), parents[1:]].sum() == weight


@pytest.mark.parametrize(
    ("spread", "rescored_share"), [(0, 0.03), (1, 0.35), (30, 1.0)]
)
def test_pruning_is_exact_and_limits_rescoring_for_nearby_anchors(
    spread, rescored_share
):
    rng = np.random.default_rng(2)
    anchors = clustered_vectors(rng, 400, spread)
    candidates = clustered_vectors(rng, 1500, 30)
    exact = anchors @ candidates.T
    lows, highs = MiningConfig().windows(exact.max(axis=1))
    matches = list(
        find_window_matches(
            anchors, build_minimum_spanning_tree(anchors), lows, highs, candidates
        )
    )
    assert sorted(match.anchor for match in matches) == list(range(400))
    for anchor, rows, scores, _ in matches:
        in_window = np.flatnonzero(
            (lows[anchor] <= exact[anchor]) & (exact[anchor] <= highs[anchor])
        )
        assert (
            rows.tolist() == in_window.tolist()
            and (scores == exact[anchor, in_window]).all()
        )
    assert sum(match.n_rescored for match in matches) <= rescored_share * exact.size


def test_score_window_bounds_are_exact():
    scores = [*range(-210, 211), 2**61 + 77]
    for score, low, high in zip(
        scores, *(w.tolist() for w in MiningConfig().windows(np.array(scores)))
    ):
        assert 100 * (low - 1) < 50 * score <= 100 * low
        assert 100 * high <= 95 * score < 100 * (high + 1)


@pytest.mark.parametrize("tile_rows", [32_768, 20])
def test_handles_edge_cases_and_ties_across_tile_sizes(spark, tile_rows):
    rng = np.random.default_rng(3)
    rows = [
        (n, (rng.integers(-4, 6, 3) / 256).tolist(), n % 3) for n in range(-20, 100)
    ]
    rows += [(n, [0.01, 0.02, -0.001], n % 2) for n in range(100, 160)]
    edge_cases = [
        None,
        [],
        [0.0] * 3,
        [0.01],
        [0.01] * 5,
        [None, 1.0],
        [math.nan],
        [math.inf, 1.0],
    ]
    edge_cases += [[9e5 + n, 0.5, 1.0] for n in (0, 1)]
    rows += [(200 + 4 * n, vector, 0) for n, vector in enumerate(edge_cases)] + [
        (301, [7e5 + 0.1], 1)
    ]
    rows += [
        rows[0],
        (4, [1.0, 1.0], 9),
        (None, [1.0], 1),
        (400, [1.0], None),
        (404, [1.0], 77),
    ]
    assert_same_rows(
        collect_hard_negatives(spark, rows, 4, tile_rows=tile_rows),
        reference_hard_negatives(rows, 4),
    )


def test_returns_no_rows_without_anchors_or_valid_input(spark):
    assert collect_hard_negatives(spark, [], 2) == []
    assert (
        collect_hard_negatives(
            spark, [(1, [1.0], 0), (3, [0.8], 1), (5, [1.0], 0), (2, [1e300], 0)], 2
        )
        == []
    )


def test_matches_reference_on_embeddings_table(spark, given_tables):
    rows = [tuple(row.values()) for row in table_rows(given_tables, "embeddings")]
    assert_same_rows(
        collect_hard_negatives(spark, rows, 50), reference_hard_negatives(rows, 50)
    )
