"""Find all embedding pairs above a cosine threshold with an exact pigeonhole join on subspaces.

Unit vectors with cosine similarity ``t`` have squared distance ``2 - 2t`` under any rotation. If
the dimensions are split into blocks and that distance is allocated by block size, at least one
block must be within its share. Each block is therefore range-joined independently, and the union of
the candidates is verified in double precision. A random rotation spreads the variance evenly, so
that no block is constant across all vectors.

The range join shuffles only a block's coordinates. Large labels are spatially partitioned into
cells, and oversized cells are hash-partitioned into groups. Full vectors are fetched only for rows
with a candidate, in tiles of bounded size. Each pair is counted once, in the first block that
matches it. A tile returns link counts and a spanning forest rather than individual pairs.

In column names, "host" is the build side of the range join and "guest" is the probe side.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.arrays import from_binary, run_start_mask, to_binary
from auditlake.llm.range_join import Block
from auditlake.operators.graphs import connected_components
from auditlake.workspace import Scratch, stored

# Rotated coordinates are rounded to integer multiples of 1 / _QUANTIZATION_SCALE. This makes sums
# of squares exact, so all tasks agree on which blocks match a pair.
_QUANTIZATION_SCALE = 1 << 14
_VECTORS_PER_BATCH = 4096
_CELL_KEY = ["space", "block", "cell"]
_GROUP_KEY = [*_CELL_KEY, "host_part", "guest_part"]
_TILE_KEY = [*_GROUP_KEY, "tile"]
_VECTOR_KEY = ["key", "check"]


class _JoinConfig(NamedTuple):
    threshold: float
    block_dims: int
    group_rows: int
    tile_rows: int


@cache
def _build_blocks(plan: _JoinConfig, n_dims: int) -> list[Block]:
    """Build blocks whose radius is their share of the distance plus a margin for rounding error."""
    bounds = [*range(0, n_dims, plan.block_dims), n_dims]
    radius_per_dim = (
        math.sqrt((2 - 2 * plan.threshold) / n_dims) * _QUANTIZATION_SCALE + 1.01
    )
    std_dev = _QUANTIZATION_SCALE / math.sqrt(n_dims)
    return [
        Block(slice(start, end), math.sqrt(end - start) * radius_per_dim, std_dev)
        for start, end in pairwise(bounds)
    ]


def find_duplicate_embeddings(
    embeddings_df: DataFrame,
    threshold: float = 0.98,
    block_dims: int = 8,
    group_rows: int = 1 << 17,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each input row.

    Two rows are linked if they share a ``label`` and the cosine similarity of their ``embedding``s
    is at least ``threshold``. ``component_id`` is the smallest id in the connected component, and
    that row is kept. The last three parameters affect only performance: a task range-joins about
    ``group_rows`` points of a block per side, and verifies at most ``tile_rows`` full vectors per
    side at a time.

    Rows with a null label, or a vector that is null, empty, zero or has a null or non-finite
    element, are never linked; neither are vectors of different dimensions. Each input row produces
    one output row, and duplicate rows link to each other. A null id is never chosen to identify a
    component. Other columns are ignored, and empty input produces no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold lies between -1 and 1.")
    plan = _JoinConfig(threshold, block_dims, group_rows, tile_rows)
    scratch = Scratch(embeddings_df.sparkSession, "embeddings")
    keyed_df = _add_vector_keys(embeddings_df)
    distinct_df = (
        keyed_df.filter("valid")
        .groupBy(*_VECTOR_KEY, "space")
        .agg(
            F.first("vector").alias("vector"),
            F.count("*").alias("n"),
            F.min("vec_id").alias("id"),
        )
    )
    nodes_df = scratch.store(
        _rotate_and_quantize(distinct_df).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    verified_df = scratch.store(
        _verify_candidates(_find_candidates(nodes_df, plan, scratch), nodes_df, plan)
    )

    edges_df = verified_df.select(F.col("node").alias("a"), F.col("leader").alias("b"))
    components_df = connected_components(nodes_df.select("node"), edges_df)
    link_counts_df = verified_df.groupBy("node").agg(F.sum("n_links").alias("n_others"))
    labelled_df = (
        nodes_df.drop("vector")
        .join(components_df, "node")
        .join(link_counts_df, "node", "left")
    )
    labelled_df = scratch.store(labelled_df)
    min_ids_df = scratch.store(
        labelled_df.groupBy("component").agg(F.min("id").alias("smallest"))
    )
    n_links = F.col("n") - 1 + F.coalesce("n_others", F.lit(0))
    results_df = labelled_df.join(min_ids_df, "component").select(
        *_VECTOR_KEY, n_links.alias("links"), "smallest"
    )
    results_df = stored(results_df)
    scratch.release_all()

    component_id = F.coalesce("smallest", "vec_id")
    return (
        keyed_df.select("vec_id", *_VECTOR_KEY)
        .join(results_df, _VECTOR_KEY, "left")
        .select(
            "vec_id",
            F.coalesce("links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            F.col("vec_id").eqNullSafe(component_id).alias("kept"),
        )
    )


def _add_vector_keys(embeddings_df: DataFrame) -> DataFrame:
    """Add a 96-bit deduplication key and the ``space`` within which each vector is compared."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    is_valid = F.coalesce(is_valid, F.lit(False))

    def build_key(hash_fn: Callable[..., Column]) -> Column:
        return F.when(is_valid, hash_fn("label", vector)).otherwise(hash_fn("vec_id"))

    return embeddings_df.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").alias("vector"),
        is_valid.alias("valid"),
        build_key(F.xxhash64).alias("key"),
        build_key(F.hash).alias("check"),
        F.xxhash64("label", F.size("embedding")).alias("space"),
    )


def _rotate_and_quantize(nodes_df: DataFrame) -> DataFrame:
    """Add quantized coordinates as ``rounded``, after a rotation seeded by the vector dimension."""

    def quantize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n_dims, batch in _split_batches_by_key(
            batches, lambda rows: pc.list_value_length(rows["vector"])
        ):
            quantized = np.rint(
                _l2_normalize(batch["vector"])
                @ _build_rotation_matrix(n_dims)
                * _QUANTIZATION_SCALE
            )
            yield batch.append_column("rounded", _serialize_points(quantized))

    input_schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in nodes_df.dtypes
    )
    return nodes_df.mapInArrow(quantize_batches, f"{input_schema}, rounded binary")


@cache
def _build_rotation_matrix(n_dims: int) -> np.ndarray:
    return np.linalg.qr(
        np.random.default_rng(n_dims).standard_normal((n_dims, n_dims))
    )[0]


def _find_candidates(
    nodes_df: DataFrame, plan: _JoinConfig, scratch: Scratch
) -> DataFrame:
    """Range-join each block and return one row per matched ``node``, tile and join side."""

    def range_join_group(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        coordinates = _deserialize_points(rows["point"].combine_chunks())
        block = _build_blocks(plan, rows["n_dims"][0].as_py())[rows["block"][0].as_py()]
        points = block.points(coordinates, rows["node"].to_numpy())
        build_points = points.only(rows["is_host"].to_numpy()).in_order()
        probe_points = points.only(rows["is_guest"].to_numpy()).in_order()
        n_build_chunks = -(-len(build_points.nodes) // plan.tile_rows)
        candidates = [np.empty((3, 0), np.int64)]
        for probe_chunk_id, start in enumerate(
            range(0, len(probe_points.nodes), plan.tile_rows)
        ):
            probe_chunk = probe_points.only(slice(start, start + plan.tile_rows))
            build_mask = np.zeros(len(build_points.nodes), bool)
            probe_masks = np.zeros((n_build_chunks, len(probe_chunk.nodes)), bool)
            for probe_idx, build_idx in block.near_pairs(probe_chunk, build_points):
                build_mask[build_idx] = probe_masks[
                    build_idx // plan.tile_rows, probe_idx
                ] = True
            build_matches, (build_chunk_ids, probe_matches) = np.flatnonzero(
                build_mask
            ), np.nonzero(probe_masks)
            candidates.append(
                (
                    probe_chunk_id * n_build_chunks
                    + np.concatenate(
                        (build_matches // plan.tile_rows, build_chunk_ids)
                    ),
                    np.concatenate(
                        (
                            build_points.nodes[build_matches],
                            probe_chunk.nodes[probe_matches],
                        )
                    ),
                    np.arange(len(build_matches) + len(probe_matches))
                    < len(build_matches),
                )
            )
        tile_ids, node_ids, is_build_side = np.hstack(candidates)
        key_columns = {
            name: pa.repeat(value, len(node_ids))
            for name, value in zip(_GROUP_KEY, key)
        }
        return pa.table(
            {
                **key_columns,
                "tile": tile_ids,
                "node": node_ids,
                "is_host": is_build_side > 0,
            }
        )

    grouped_df = _assign_groups(
        scratch.store(_assign_cells(nodes_df, plan, scratch)), plan, scratch
    )
    key_schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in grouped_df.select(_GROUP_KEY).dtypes
    )
    schema = f"{key_schema}, tile long, node long, is_host boolean"
    return scratch.store(
        grouped_df.groupBy(*_GROUP_KEY).applyInArrow(range_join_group, schema)
    )


def _assign_cells(
    nodes_df: DataFrame, plan: _JoinConfig, scratch: Scratch
) -> DataFrame:
    """Emit each vector block as a ``point`` in its own cell and in any later cells within range."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches_by_length = _split_batches_by_key(
            batches, lambda rows: pc.binary_length(rows["rounded"])
        )
        for depth, batch in _split_batches_by_key(
            (rows for _, rows in batches_by_length), lambda rows: rows["depth"]
        ):
            quantized = _deserialize_points(batch["rounded"])
            node_ids = batch["node"].to_numpy()
            for block_id, block in enumerate(_build_blocks(plan, quantized.shape[1])):
                assignments, is_own_cell = block.visits(
                    block.points(quantized[:, block.dims], node_ids), depth
                )
                yield pa.record_batch(
                    {
                        "space": batch["space"].take(assignments.rows),
                        "n_dims": np.full(
                            len(is_own_cell), quantized.shape[1], np.int32
                        ),
                        "block": np.full(len(is_own_cell), block_id, np.int32),
                        "cell": assignments.cells,
                        "node": node_ids[assignments.rows],
                        "point": _serialize_points(
                            quantized[assignments.rows, block.dims]
                        ),
                        "is_own": is_own_cell,
                    }
                )

    depth = F.greatest(F.ceil(F.log2(F.col("count") / plan.group_rows)), F.lit(0))
    depths_df = scratch.store(
        nodes_df.groupBy("space").count().select("space", depth.alias("depth"))
    )
    with_depth_df = nodes_df.select("space", "node", "rounded").join(
        scratch.for_join(depths_df), "space"
    )
    schema = "space long, n_dims int, block int, cell long, node long, point binary, is_own boolean"
    return with_depth_df.mapInArrow(assign_batches, schema)


def _assign_groups(
    points_df: DataFrame, plan: _JoinConfig, scratch: Scratch
) -> DataFrame:
    """Pair each hash partition of a cell's own points (build) with each of all its points (probe)."""
    oversized_cells_df = points_df.groupBy(*_CELL_KEY).agg(
        F.ceil(F.count_if("is_own") / plan.group_rows).alias("host_parts"),
        F.ceil(F.count("*") / plan.group_rows).alias("guest_parts"),
    )
    oversized_cells_df = scratch.store(
        oversized_cells_df.filter(F.col("guest_parts") > 1)
    )
    n_build_parts, n_probe_parts = (
        F.greatest(column, F.lit(1)) for column in ("host_parts", "guest_parts")
    )
    build_salt, probe_salt = (
        F.pmod(F.xxhash64("node"), n) for n in (n_build_parts, n_probe_parts)
    )
    probe_groups = F.sequence(
        probe_salt, n_build_parts * n_probe_parts - 1, n_probe_parts
    )
    build_groups = F.sequence(
        build_salt * n_probe_parts, (build_salt + 1) * n_probe_parts - 1
    )
    groups = F.when(
        F.col("is_own"), F.array_union(probe_groups, build_groups)
    ).otherwise(probe_groups)
    build_part = F.floor(F.col("group") / n_probe_parts)
    probe_part = F.col("group") % n_probe_parts
    return (
        points_df.join(scratch.for_join(oversized_cells_df), _CELL_KEY, "left")
        .withColumn("group", F.explode(groups))
        .select(
            *_CELL_KEY,
            build_part.alias("host_part"),
            probe_part.alias("guest_part"),
            "n_dims",
            "node",
            "point",
            (F.col("is_own") & (build_part == build_salt)).alias("is_host"),
            (probe_part == probe_salt).alias("is_guest"),
        )
    )


def _verify_candidates(
    candidates_df: DataFrame, nodes_df: DataFrame, plan: _JoinConfig
) -> DataFrame:
    """Return ``n_links`` and the local component root (``leader``) per tile and linked ``node``."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in _align_batches_to_tiles(batches):
            tile_results = [
                _verify_tile(rows[start:end], plan) for start, end in pairwise(bounds)
            ]
            if matches := [result for result in tile_results if result is not None]:
                yield pa.record_batch(
                    [*np.hstack(matches)], names=["node", "n_links", "leader"]
                )

    with_vectors_df = candidates_df.join(
        nodes_df.select("node", "n", "vector", "rounded"), "node"
    )
    tiles_df = with_vectors_df.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY)
    return tiles_df.mapInArrow(verify_batches, "node long, n_links long, leader long")


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Yield sorted batches with their tile boundaries, carrying a partial tile to the next batch."""
    remainder = None
    for batch in filter(len, batches):
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        starts = np.flatnonzero(
            run_start_mask(*(rows[name].to_numpy() for name in _TILE_KEY))
        ).tolist()
        yield rows, starts
        remainder = rows[starts[-1] :]
    if remainder is not None:
        yield remainder, [0, len(remainder)]


def _verify_tile(rows: pa.RecordBatch, plan: _JoinConfig) -> np.ndarray | None:
    quantized = _deserialize_points(rows["rounded"]).astype(np.float64)
    node_ids = rows["node"].to_numpy()
    *earlier_blocks, block = _build_blocks(plan, quantized.shape[1])[
        : rows["block"][0].as_py() + 1
    ]
    is_build_side = rows["is_host"].to_numpy(zero_copy_only=False)
    probe_idx, build_idx = np.flatnonzero(~is_build_side), np.flatnonzero(is_build_side)

    def is_within_radius(block: Block) -> np.ndarray:
        x = quantized[probe_idx, block.dims]
        y = quantized[build_idx, block.dims]
        return (x * x).sum(axis=1)[:, None] + (y * y).sum(
            axis=1
        ) - 2 * x @ y.T <= block.radius**2

    points = block.points(quantized[:, block.dims], node_ids)
    pair_mask = is_within_radius(block) & points.precede(
        probe_idx[:, None], points, build_idx
    )
    for earlier_block in earlier_blocks:
        pair_mask &= ~is_within_radius(earlier_block)
        probe_mask = pair_mask.any(axis=1)
        build_mask = pair_mask.any(axis=0)
        probe_idx, build_idx, pair_mask = (
            probe_idx[probe_mask],
            build_idx[build_mask],
            pair_mask[np.ix_(probe_mask, build_mask)],
        )
        if not pair_mask.size:
            return None

    normalized = _l2_normalize(rows["vector"])
    probe_hits, build_hits = np.nonzero(
        pair_mask & (normalized[probe_idx] @ normalized[build_idx].T >= plan.threshold)
    )
    src = np.concatenate((probe_idx[probe_hits], build_idx[build_hits]))
    dst = np.concatenate((build_idx[build_hits], probe_idx[probe_hits]))
    n_links = np.bincount(src, rows["n"].to_numpy()[dst], len(rows)).astype(np.int64)
    root_ids = node_ids[_find_component_roots(src, dst, len(rows))]
    return np.vstack((node_ids, n_links, root_ids))[:, n_links > 0]


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_rows: int) -> np.ndarray:
    """Return, for each row of a tile, the smallest row index in its connected component."""
    roots = np.arange(n_rows)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key_fn: Callable[[pa.RecordBatch], pa.Array]
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(key, batch)`` pairs, where each batch has a bounded size and a single key."""
    for input_batch in batches:
        for start in range(0, len(input_batch), _VECTORS_PER_BATCH):
            batch = input_batch.slice(start, _VECTORS_PER_BATCH)
            keys = key_fn(batch).to_numpy()
            yield from (
                (key, batch.filter(keys == key)) for key in np.unique(keys).tolist()
            )


def _serialize_points(coordinates: np.ndarray) -> pa.Array:
    offsets = np.arange(len(coordinates) + 1) * coordinates.shape[1]
    return to_binary(coordinates.astype("<i2").ravel(), offsets)


def _deserialize_points(points: pa.Array) -> np.ndarray:
    return from_binary(points, "<i2")[0].reshape(len(points), -1)


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    """Return same-dimension vectors as unit-norm rows, scaling first so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
