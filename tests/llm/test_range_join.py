"""Tests that the embedding range join limits its work without missing any pairs."""

import numpy as np
import pyarrow as pa
import pytest

from auditlake.llm import embedding_dedup
from auditlake.llm.arrays import to_lists
from auditlake.llm.embedding_dedup import find_duplicate_embeddings
from auditlake.llm.range_join import Block
from auditlake.workspace import Scratch
from tests.support.compare import collect_rows

PLAN = embedding_dedup._JoinConfig(0.98, 8, 1 << 17, 1024)


@pytest.mark.parametrize(("width", "radius"), [(1, 0), (3, 5), (8, 13), (20, 30)])
def test_finds_each_pair_within_radius_exactly_once(width, radius):
    block = Block(slice(0, width), radius, 6)
    rng = np.random.default_rng(width)
    points = block.points(
        np.rint(rng.normal(1, 6, (500, width))), rng.permutation(500)
    ).in_order()
    pairs = [pair for batch in block.near_pairs(points, points) for pair in zip(*batch)]
    sq_distances = ((points.coordinates[:, None] - points.coordinates) ** 2).sum(axis=2)
    assert (sq_distances[np.triu_indices(500, 1)] == radius**2).any()
    assert sorted(pairs) == list(
        zip(*np.nonzero(np.triu(sq_distances <= radius**2, 1)))
    )


@pytest.mark.parametrize(("n", "share"), [(5_000, 0.3), (50_000, 0.07)])
def test_fraction_of_pairs_compared_decreases_with_input_size(n, share):
    blocks = embedding_dedup._build_blocks(PLAN, 64)
    coordinates = np.rint(
        np.random.default_rng(n).normal(
            0, embedding_dedup._QUANTIZATION_SCALE / 8, (n, 8)
        )
    )
    points = blocks[0].points(coordinates, np.arange(n)).in_order()
    n_compared = sum(len(a) for a, _ in blocks[0].compared_pairs(points, points))
    assert len(blocks) * n_compared / (n * (n - 1) / 2) < share


@pytest.mark.parametrize("n", [5_000, 50_000])
def test_shuffles_each_block_once_and_yields_few_candidates(spark, n):
    vectors = to_lists(
        np.random.default_rng(n).standard_normal(64 * n), 64 * np.arange(n + 1)
    )
    table = pa.table(
        {"node": np.arange(n), "space": np.zeros(n, np.int64), "vector": vectors}
    )
    scratch = Scratch(spark, "test")
    nodes = scratch.store(
        embedding_dedup._rotate_and_quantize(spark.createDataFrame(table))
    )
    assert embedding_dedup._assign_cells(nodes, PLAN, scratch).count() == 8 * n
    assert embedding_dedup._find_candidates(nodes, PLAN, scratch).count() < n


def test_cosine_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0], 1),
        (2, [1.0] * 4, 1),
        (3, [-1e-9, 0.0, 0.0, 1.0], 1),
    ]
    vectors = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )
    actual = collect_rows(
        find_duplicate_embeddings(vectors, threshold=0.5, block_dims=2)
    )
    assert sorted(actual) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
