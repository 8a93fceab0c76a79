"""Mine hard negatives for contrastive training: rows of another label that score near a positive.

Anchors are compared with all rows in tiles of bounded size. They are processed in batches (waves),
each a Spark job over all row blocks, so that a shuffle never holds more than a few copies of the
table. The first pass finds each anchor's positives, which determine its score windows. The second
traverses spanning trees of nearby anchors and scores only the rows that may fall within a window;
see ``anchor_trees``.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from auditlake.llm.anchor_trees import (
    cast_for_exact_products,
    find_window_matches,
    build_minimum_spanning_tree,
)
from auditlake.llm.arrays import from_lists, ranges
from auditlake.llm.numbering import add_row_numbers
from auditlake.workspace import Scratch, materialize_with_metric, scratch_folder

_POSITIVE_COLUMNS = ("anchor_id", "positive_id", "positive_score")
_NEGATIVE_COLUMNS = (*_POSITIVE_COLUMNS, "negative_id", "negative_score")
_TRIPLET_SCHEMA = (
    "anchor_id long, positive_id long, rank int, negative_id long, "
    "positive_score long, negative_score long"
)
_ANCHORS_PER_TREE = 1024
_ANCHORS_PER_PRODUCT = 64
_MAX_SQUARED_NORM = 2.0**62


@dataclass(frozen=True)
class MiningConfig:
    """Selection criteria for positives and hard negatives.

    n_positives: number of top-scoring same-label rows per anchor, excluding the anchor itself.
    n_negatives: number of top-scoring rows of other labels to return from each positive's window.
    low_percent, high_percent: inclusive window bounds, as percentages of the positive's score.
    scale: each element ``x`` is quantized to ``floor(scale * x)``, which makes all scores exact.
    """

    n_positives: int = 5
    n_negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: int = 256

    def windows(self, positive_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum integer scores for a negative, avoiding overflow."""
        quotient, remainder = np.divmod(positive_scores, 100)
        return (
            self.low_percent * quotient - (-self.low_percent * remainder) // 100,
            self.high_percent * quotient + self.high_percent * remainder // 100,
        )


def mine_hard_negatives(
    embeddings_df: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    tile_rows: int = 32_768,
) -> DataFrame:
    """Return the exact hard negatives per anchor and positive, from ``vec_id, embedding, label``.

    Output columns: ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``,
    ``positive_score`` and ``negative_score``. A score is an inner product with the anchor. Rows are
    ranked by descending score, then ascending id. ``tile_rows``, the number of rows per side of a
    tile, does not affect the results.

    Rows are excluded if their id, label or vector is null, if an element is null or non-finite, or
    if the vector's norm is too large for 64-bit scores. Vectors with fewer dimensions are
    zero-padded. Rows are deduplicated by id, keeping the smallest label and vector. An anchor that
    lacks a positive or a negative produces no rows, as does empty input. Other columns are ignored.
    """
    spark = embeddings_df.sparkSession
    scratch = Scratch(spark, "negatives")
    output_path = scratch_folder(spark, "triples")
    quantized_df, n_rows = materialize_with_metric(
        scratch.store,
        _quantize_embeddings(embeddings_df, is_anchor, mining),
        F.count("*"),
    )
    # Sorting by sign pattern tends to place similar vectors together, which keeps tree edges short.
    signs = F.transform("vector", lambda x: x > 0)
    anchors_df = add_row_numbers(
        quantized_df.filter("is_anchor"), scratch, "label", signs, "vec_id"
    )
    n_blocks = max(math.ceil(n_rows / tile_rows), spark.sparkContext.defaultParallelism)

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.repartitionById(n_blocks, "block").groupBy("block")

    def run_tiled_search(
        wave_df: DataFrame, search_fn: Callable, columns: tuple[str, ...]
    ) -> DataFrame:
        def search_tile(block: pa.Table, wave: pa.Table) -> pa.Table:
            matches = (
                search_fn(block.sort_by("vec_id"), wave, mining)
                if block and wave
                else []
            )
            values = np.concatenate(
                [np.empty((len(columns), 0), np.int64), *matches], axis=1
            )
            return pa.table(list(values), names=columns)

        blocks_df = quantized_df.withColumn(
            "block", F.pmod(F.hash("vec_id"), F.lit(n_blocks))
        )
        replicated_df = wave_df.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        )
        schema = ", ".join(f"{name} long" for name in columns)
        return (
            group_by_block(blocks_df)
            .cogroup(group_by_block(replicated_df))
            .applyInArrow(search_tile, schema)
        )

    for start in range(0, max(anchors_df.count(), 1), tile_rows):
        wave_df = scratch.store(_build_anchor_forest(anchors_df, start, tile_rows))
        positives_df = run_tiled_search(
            wave_df, _find_tile_positives, _POSITIVE_COLUMNS
        )
        anchor_positives_df = (
            _top_k_per_group(
                positives_df, ["anchor_id"], "positive", mining.n_positives
            )
            .groupBy(F.col("anchor_id").alias("vec_id"))
            .agg(
                F.collect_list(F.array("positive_id", "positive_score")).alias(
                    "positives"
                )
            )
            .withColumn("positives", F.flatten("positives"))
        )
        with_positives_df = scratch.store(
            wave_df.join(anchor_positives_df, "vec_id", "left")
        )
        negatives_df = run_tiled_search(
            with_positives_df, _find_tile_negatives, _NEGATIVE_COLUMNS
        )
        triplets_df = _top_k_per_group(
            negatives_df, ["anchor_id", "positive_id"], "negative", mining.n_negatives
        )
        with scratch.step():
            triplets_df.write.parquet(output_path, mode="append")
        scratch.release(wave_df, with_positives_df)
    scratch.release_all()
    return spark.read.schema(_TRIPLET_SCHEMA).parquet(output_path)


def _quantize_embeddings(
    embeddings_df: DataFrame, is_anchor: Column, mining: MiningConfig
) -> DataFrame:
    scaled = F.transform("embedding", lambda x: x.cast("double") * mining.scale)
    # A null or non-finite element propagates to the sum, so the row fails the norm filter below.
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    row = F.struct(
        "label",
        F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    valid_df = embeddings_df.dropna(subset=["vec_id", "label"]).filter(
        squared_norm_bound < _MAX_SQUARED_NORM
    )
    keyed_df = valid_df.select(F.col("vec_id").cast("long"), row.alias("row"))
    return (
        keyed_df.groupBy("vec_id")
        .agg(F.min("row").alias("row"))
        .select("vec_id", "row.*")
    )


def _build_anchor_forest(
    anchors_df: DataFrame, start: int, wave_size: int
) -> DataFrame:
    """Return one wave of anchors, numbered from 0, with their ``parent`` numbers (-1 for roots)."""

    def build_tree(tree: pa.Table) -> pa.Table:
        tree = tree.sort_by("number")
        parents = build_minimum_spanning_tree(*_to_padded_matrices(tree))
        parent_numbers = np.where(parents < 0, -1, tree["number"].to_numpy()[parents])
        return tree.drop_columns("parent").append_column("parent", [parent_numbers])

    row_number = F.col("number") - start
    wave_df = anchors_df.filter(row_number.between(0, wave_size - 1)).select(
        "vec_id",
        "label",
        "vector",
        row_number.alias("number"),
        F.lit(-1).cast("long").alias("parent"),
    )
    tree_groups = wave_df.groupBy(F.floor(F.col("number") / _ANCHORS_PER_TREE))
    return tree_groups.applyInArrow(build_tree, wave_df.schema)


def _top_k_per_group(
    df: DataFrame, group_columns: list[str], prefix: str, k: int
) -> DataFrame:
    rank_window = Window.partitionBy(*group_columns).orderBy(
        F.desc(f"{prefix}_score"), f"{prefix}_id"
    )
    return df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _find_tile_positives(
    block: pa.Table, wave: pa.Table, mining: MiningConfig
) -> list[np.ndarray]:
    """Return each anchor's top same-label rows in the block, in ``_POSITIVE_COLUMNS`` layout."""
    vectors, anchors = cast_for_exact_products(*_to_padded_matrices(block, wave))
    (ids, labels), (anchor_ids, anchor_labels) = _get_ids_and_labels(
        block
    ), _get_ids_and_labels(wave)
    matches = []
    for label in np.intersect1d(labels, anchor_labels):
        candidate_idx = np.flatnonzero(labels == label)
        anchor_idx = np.flatnonzero(anchor_labels == label)
        # Take one extra candidate, since the anchor itself may be among them.
        k = min(mining.n_positives + 1, len(candidate_idx))
        candidate_ids = ids[candidate_idx]
        candidate_vectors = vectors[candidate_idx].T
        for chunk_idx in np.array_split(
            anchor_idx, math.ceil(len(anchor_idx) / _ANCHORS_PER_PRODUCT)
        ):
            products = (anchors[chunk_idx] @ candidate_vectors).astype(np.int64)
            cutoffs = np.partition(products, -k, axis=1)[:, -k]
            for anchor_id, scores, cutoff in zip(
                anchor_ids[chunk_idx], products, cutoffs
            ):
                top_idx = np.flatnonzero(scores >= cutoff)
                top_idx = top_idx[candidate_ids[top_idx] != anchor_id]
                top_idx = top_idx[
                    np.argsort(-scores[top_idx], kind="stable")[: mining.n_positives]
                ]
                columns = [
                    np.full_like(top_idx, anchor_id),
                    candidate_ids[top_idx],
                    scores[top_idx],
                ]
                matches.append(np.stack(columns))
    return matches


def _find_tile_negatives(
    block: pa.Table, wave: pa.Table, mining: MiningConfig
) -> list[np.ndarray]:
    """Return the block's top negatives per anchor and window, in ``_NEGATIVE_COLUMNS`` layout."""
    wave = wave.sort_by("number")
    vectors, anchors = _to_padded_matrices(block, wave)
    (ids, labels), (anchor_ids, anchor_labels) = _get_ids_and_labels(
        block
    ), _get_ids_and_labels(wave)
    flat_pairs, flat_offsets = from_lists(wave["positives"].combine_chunks())
    positives = flat_pairs.reshape(-1, 2).T
    offsets = flat_offsets // 2
    min_scores, max_scores = mining.windows(positives[1])

    # The traversal uses one interval covering all of an anchor's windows, empty if it has none.
    has_positives = np.diff(offsets) > 0
    score_bounds = np.repeat([[1], [-1]], len(wave), axis=1)
    score_bounds[0, has_positives] = np.minimum.reduceat(
        min_scores, offsets[:-1][has_positives]
    )
    score_bounds[1, has_positives] = np.maximum.reduceat(
        max_scores, offsets[:-1][has_positives]
    )

    matches, parents = [], wave["parent"].to_numpy()
    for anchor_idx, row_idx, scores, _ in find_window_matches(
        anchors, parents, *score_bounds, vectors
    ):
        negative_idx = np.flatnonzero(labels[row_idx] != anchor_labels[anchor_idx])
        negative_idx = negative_idx[np.argsort(-scores[negative_idx], kind="stable")]
        window_idx = np.arange(offsets[anchor_idx], offsets[anchor_idx + 1])
        negated_scores = -scores[negative_idx]
        starts = negated_scores.searchsorted(-max_scores[window_idx])
        counts = (
            negated_scores.searchsorted(-min_scores[window_idx], "right") - starts
        ).clip(0, mining.n_negatives)
        positive_idx = np.repeat(window_idx, counts)
        top_idx = negative_idx[ranges(starts, counts)]
        anchor_id = np.full_like(top_idx, anchor_ids[anchor_idx])
        matches.append(
            np.stack(
                [
                    anchor_id,
                    *positives[:, positive_idx],
                    ids[row_idx[top_idx]],
                    scores[top_idx],
                ]
            )
        )
    return matches


def _get_ids_and_labels(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), table["label"].to_numpy()


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix, zero-padding all matrices to the same width."""
    columns = [from_lists(table["vector"].combine_chunks()) for table in tables]
    width = max(np.diff(offsets).max(initial=0) for _, offsets in columns)
    matrices = [np.zeros((len(table), width), np.int32) for table in tables]
    for matrix, (values, offsets) in zip(matrices, columns):
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrices
