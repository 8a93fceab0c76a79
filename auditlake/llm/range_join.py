"""A range join on one block of coordinates, using a k-d tree with fixed splitting planes.

The tree splits each dimension in turn at its quantiles for random unit vectors. A cell ID encodes
the path from the root, and a point's code is the ID of its deepest cell. Each point probes the
cells within its radius, skipping those before its own, so each neighbor pair is found exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist
from typing import NamedTuple

import numpy as np

from auditlake.llm.arrays import balanced_slices, lengths_to_offsets, ranges

_CUTS_PER_DIM = 4
_MAX_DEPTH = 60
_LEAF_POINTS = 16
_PAIRS_PER_BATCH = 1 << 17


class CellProbes(NamedTuple):
    """Point indices, the cells they probe, and the squared point-to-cell distances."""

    rows: np.ndarray
    cells: np.ndarray
    gaps: np.ndarray

    @classmethod
    def at_root(cls, n_points: int) -> CellProbes:
        return cls(
            np.arange(n_points), np.zeros(n_points, np.int64), np.zeros(n_points)
        )

    def only(self, selection: np.ndarray) -> CellProbes:
        return CellProbes(*(field[selection] for field in self))


class Points(NamedTuple):
    """Integer-valued coordinates in one block, with each point's code and unique node ID."""

    coordinates: np.ndarray
    codes: np.ndarray
    nodes: np.ndarray

    def only(self, selection: np.ndarray | slice) -> Points:
        return Points(*(field[selection] for field in self))

    def in_order(self) -> Points:
        return self.only(np.lexsort((self.nodes, self.codes)))

    def precede(
        self, rows: np.ndarray, other: Points, other_rows: np.ndarray
    ) -> np.ndarray:
        """Check pairwise whether the points at ``rows`` sort before ``other`` at ``other_rows``."""
        codes = self.codes[rows]
        other_codes = other.codes[other_rows]
        return (codes < other_codes) | (
            (codes == other_codes) & (self.nodes[rows] < other.nodes[other_rows])
        )


class Block:
    """The subspace ``dims``, with a search ``radius`` and approximate coordinate ``stddev``."""

    def __init__(self, dims: slice, radius: float, stddev: float) -> None:
        self.dims, self.radius = dims, radius
        self.width = dims.stop - dims.start
        self.depth = min(_CUTS_PER_DIM * self.width, _MAX_DEPTH)
        n_bins = 1 << _CUTS_PER_DIM
        quantiles = [
            round(NormalDist(0, stddev).inv_cdf(n / n_bins)) for n in range(1, n_bins)
        ]
        self._planes = np.array([-np.inf, *quantiles, np.inf])

    def points(self, coordinates: np.ndarray, nodes: np.ndarray) -> Points:
        bins = np.searchsorted(self._planes[1:-1], coordinates, side="right")
        codes = np.zeros(len(nodes), np.int64)
        for level in range(self.depth):
            split, dim = divmod(level, self.width)
            codes = codes << 1 | bins[:, dim] >> (_CUTS_PER_DIM - 1 - split) & 1
        return Points(coordinates.astype(np.float64), codes, nodes)

    def visits(self, points: Points, depth: int) -> tuple[CellProbes, np.ndarray]:
        """Return all cell probes at ``depth`` and a mask of those targeting a point's own cell."""
        probes = CellProbes.at_root(len(points.nodes))
        depth = min(depth, self.depth)
        for level in range(depth):
            probes = self._descend(points, probes, level)
        return probes, probes.cells == points.codes[probes.rows] >> (self.depth - depth)

    def near_pairs(
        self, queries: Points, targets: Points
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, target) index pairs within the radius where the query sorts first.

        ``targets`` must be sorted.
        """
        for query_rows, target_rows in self.compared_pairs(queries, targets):
            deltas = queries.coordinates.take(
                query_rows, axis=0
            ) - targets.coordinates.take(target_rows, axis=0)
            matches = np.flatnonzero(
                np.einsum("ij,ij->i", deltas, deltas) <= self.radius**2
            )
            matches = matches[
                queries.precede(query_rows[matches], targets, target_rows[matches])
            ]
            yield query_rows[matches], target_rows[matches]

    def compared_pairs(
        self, queries: Points, targets: Points
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each query with the targets in leaves within its radius, in bounded batches."""
        probes = CellProbes.at_root(len(queries.nodes))
        for level in range(self.depth + 1):
            levels_below = self.depth - level
            starts = np.searchsorted(targets.codes, probes.cells << levels_below)
            sizes = (
                np.searchsorted(targets.codes, (probes.cells + 1) << levels_below)
                - starts
            )
            is_leaf = (sizes <= _LEAF_POINTS) | (levels_below == 0)
            is_nonempty_leaf = is_leaf & (sizes > 0)
            rows = probes.rows[is_nonempty_leaf]
            starts = starts[is_nonempty_leaf]
            sizes = sizes[is_nonempty_leaf]
            sizes[
                _squared_box_distances(
                    queries.coordinates[rows], targets, starts, sizes
                )
                > self.radius**2
            ] = 0
            for batch in balanced_slices(sizes, _PAIRS_PER_BATCH):
                yield np.repeat(rows[batch], sizes[batch]), ranges(
                    starts[batch], sizes[batch]
                )
            if is_leaf.all():
                return
            probes = self._descend(queries, probes.only(~is_leaf), level)

    def _descend(self, points: Points, probes: CellProbes, level: int) -> CellProbes:
        """Expand the probes at depth ``level`` to the child cells that still need searching."""
        split, dim = divmod(level, self.width)
        interval = np.zeros_like(probes.cells)
        for prev_level in range(dim, level, self.width):
            interval = interval << 1 | probes.cells >> (level - 1 - prev_level) & 1
        bins_per_child = 1 << (_CUTS_PER_DIM - 1 - split)
        low, middle, high = (
            self._planes[(2 * interval + n) * bins_per_child] for n in range(3)
        )
        x = points.coordinates[probes.rows, dim]

        def squared_distance(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            return (x - np.clip(x, start, end)) ** 2

        other_dims_sum = probes.gaps - squared_distance(low, high)
        children = CellProbes(
            np.tile(probes.rows, 2),
            np.concatenate((2 * probes.cells, 2 * probes.cells + 1)),
            np.concatenate(
                (
                    other_dims_sum + squared_distance(low, middle),
                    other_dims_sum + squared_distance(middle, high),
                )
            ),
        )
        own_cells = points.codes[children.rows] >> (self.depth - 1 - level)
        return children.only(
            (children.gaps <= self.radius**2) & (children.cells >= own_cells)
        )


def _squared_box_distances(
    query_coords: np.ndarray, targets: Points, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each query to the bounding box of the leaf it probes."""
    leaf_starts, first_probes, leaf_ids = np.unique(
        starts, return_index=True, return_inverse=True
    )
    leaf_coords = targets.coordinates[ranges(leaf_starts, sizes[first_probes])]
    offsets = lengths_to_offsets(sizes[first_probes])[:-1]
    low, high = (
        ufunc.reduceat(leaf_coords, offsets)[leaf_ids]
        for ufunc in (np.minimum, np.maximum)
    )
    deltas = query_coords - np.clip(query_coords, low, high)
    return np.einsum("ij,ij->i", deltas, deltas)
