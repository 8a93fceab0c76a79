"""Find the candidates within each anchor's score window, using a spanning tree for pruning.

If an anchor is at distance ``d`` from its parent, their inner products with a candidate ``x``
differ by at most ``d * |x|``. Scores are therefore propagated down the tree with an error bound
that grows with each edge, and are recomputed only where the bound overlaps the anchor's window.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Norms are scaled by this factor so that floating-point error never excludes a candidate.
_TOLERANCE_FACTOR = 1 + 1e-9


class WindowMatches(NamedTuple):
    """The candidates in one anchor's window, their exact scores and the number rescored."""

    anchor: int
    candidates: np.ndarray
    scores: np.ndarray
    n_rescored: int


def row_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))


def cast_for_exact_products(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast integer matrices to the fastest dtype that keeps all row inner products exact."""
    max_product = (
        max(row_norms(matrix).max(initial=0) for matrix in matrices) ** 2
        * _TOLERANCE_FACTOR
    )
    dtype = (
        np.float32
        if max_product < 2**24
        else np.float64 if max_product < 2**53 else np.int64
    )
    return [matrix.astype(dtype) for matrix in matrices]


def build_minimum_spanning_tree(vectors: np.ndarray) -> np.ndarray:
    """Build a minimum spanning tree with Prim's algorithm; return parent indices (root: -1)."""
    points = vectors.astype(np.float64)
    squared_norms = row_norms(points) ** 2
    parents = np.full(len(points), -1)
    min_distances = np.full(len(points), np.inf)
    unvisited, current = np.ones(len(points), bool), 0
    for _ in range(len(points) - 1):
        unvisited[current], min_distances[current] = False, np.inf
        distances = (
            squared_norms + squared_norms[current] - 2 * (points @ points[current])
        )
        is_closer = unvisited & (distances < min_distances)
        parents[is_closer], min_distances[is_closer] = current, distances[is_closer]
        current = int(min_distances.argmin())
    return parents


def find_window_matches(
    anchors: np.ndarray,
    parents: np.ndarray,
    min_scores: np.ndarray,
    max_scores: np.ndarray,
    candidates: np.ndarray,
) -> Iterator[WindowMatches]:
    """For each anchor in a forest, yield candidates with ``low <= score <= high``, in order."""
    edge_lengths = row_norms(anchors.astype(np.float64) - anchors[parents])
    candidate_norms = row_norms(candidates) * _TOLERANCE_FACTOR
    anchors, candidates = cast_for_exact_products(anchors, candidates)
    children = _order_children_by_subtree_size(parents)

    # Treat the origin, where every score is 0, as the parent of each root.
    edge_lengths[parents < 0] = row_norms(anchors[parents < 0])
    initial_state = np.zeros(len(candidates), np.int64), np.zeros(len(candidates))
    stack = [(root, *initial_state) for root in children[-1]]
    while stack:
        anchor, scores, error_bounds = stack.pop()
        scores, error_bounds = (
            scores.copy(),
            error_bounds + edge_lengths[anchor] * candidate_norms,
        )
        low, high = min_scores[anchor], max_scores[anchor]
        overlap_idx = np.flatnonzero(
            np.maximum(low - scores, scores - high) <= error_bounds
        )
        rescore_idx = overlap_idx[error_bounds[overlap_idx] > 0]
        to_rescore = (
            candidates
            if len(rescore_idx) == len(candidates)
            else candidates.take(rescore_idx, axis=0)
        )
        scores[rescore_idx], error_bounds[rescore_idx] = to_rescore @ anchors[anchor], 0
        exact_scores = scores[overlap_idx]
        in_window = (low <= exact_scores) & (exact_scores <= high)
        yield WindowMatches(
            anchor, overlap_idx[in_window], exact_scores[in_window], len(rescore_idx)
        )
        stack += [(child, scores, error_bounds) for child in children[anchor]]


def _order_children_by_subtree_size(parents: np.ndarray) -> list[list[int]]:
    """Return each node's children by descending subtree size, with the roots as the last entry.

    Depth-first traversal then pops the largest subtree last, holding bounds for only log n ancestors.
    """
    children: list[list[int]] = [[] for _ in range(len(parents) + 1)]
    for node, parent in enumerate(parents.tolist()):
        children[parent].append(node)
    bfs_order = list(children[-1])
    subtree_sizes = [1] * len(children)
    for node in bfs_order:
        bfs_order += children[node]
    for node in reversed(bfs_order):
        subtree_sizes[parents[node]] += subtree_sizes[node]
    return [sorted(nodes, key=lambda node: -subtree_sizes[node]) for nodes in children]
