"""Iterative join-based graph algorithms. Each pass is materialized, so executor loss costs one pass."""

from __future__ import annotations

import math
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.workspace import Scratch, materialize_with_metric, stored

_EDGES_PER_TASK = 200_000


def find_roots(parent_links: DataFrame) -> DataFrame:
    """Find the root of each ``node`` by following ``parent`` links, using pointer jumping.

    Every parent must itself be a node. The result has ``node``, its root as ``anchor`` and the
    ``depth`` in links; nodes whose ancestors include a cycle are omitted. Each pass doubles the
    length of all pointers, so a chain of n links takes about log2(n) passes.
    """
    is_resolved = F.col("settled")
    pointers = parent_links.select(
        "node",
        F.coalesce("parent", "node").alias("anchor"),
        F.col("parent").isNotNull().cast("long").alias("depth"),
        F.col("parent").isNull().alias("settled"),
    )
    resolved_dfs: list[DataFrame] = []
    n_unresolved = None
    while True:
        prev_n_unresolved = n_unresolved
        pointers, n_unresolved = materialize_with_metric(
            stored, pointers, F.count_if(~is_resolved)
        )
        resolved_dfs.append(pointers.filter(is_resolved))
        if n_unresolved in (0, prev_n_unresolved):
            return _union(resolved_dfs).drop("settled")
        unresolved = pointers.filter(~is_resolved)
        next_pointers = _union([*resolved_dfs, unresolved]).toDF(
            "anchor", "next", "more", "arrived"
        )
        pointers = unresolved.join(next_pointers, "anchor").select(
            "node",
            F.col("next").alias("anchor"),
            (F.col("depth") + F.col("more")).alias("depth"),
            F.col("arrived").alias("settled"),
        )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component`` in the graph of ``edges`` (a, b).

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node merges into its
    neighbour with the lowest hash, and the edges between the resulting groups form the next
    graph. The graph shrinks by a constant factor per pass, regardless of diameter. Each graph is
    deleted once the next is stored; only the component mappings are kept, as the result reads them.
    """
    scratch = Scratch(edges.sparkSession, "edges")
    mappings = []
    prev_edges = []
    n_partitions = None
    for salt in count():
        edges = edges.filter(F.col("a") != F.col("b")).select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = (
            edges.distinct().repartition(n_partitions)
            if n_partitions
            else edges.distinct()
        )
        edges, n_edges = materialize_with_metric(scratch.store, edges, F.count("*"))
        scratch.release(*prev_edges)
        prev_edges = [edges]
        if not n_edges:
            break
        # Use fewer partitions as the graph shrinks, so the last passes do not write empty files.
        n_partitions = math.ceil(n_edges / _EDGES_PER_TASK)
        min_endpoint = F.least(_with_hash_rank("a", salt), _with_hash_rank("b", salt))
        mapping = stored(
            edges.select(
                F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("lowest")
            )
            .groupBy("node")
            .agg(F.min("lowest")["node"].alias("component"))
            .repartition(n_partitions)
        )
        mappings.append(mapping)
        edges = (
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        )

    scratch.release_all()
    # Composing from the last and smallest mapping keeps all but the final joins small.
    labels = nodes.select("node", F.col("node").alias("component"))
    return reduce(lambda acc, df: _relabel(df, acc), [*reversed(mappings), labels])


def shortest_paths(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the nodes reachable from each ``source`` over ``edges`` (a to b) by breadth-first search.

    Columns: ``source``, ``node``, the minimum ``hops`` and ``first_step``, the smallest node that
    follows the source on a shortest path. Paths from a source to itself are excluded.
    """
    edges = stored(edges.filter(F.col("a") != F.col("b")).distinct())
    frontier = edges.join(
        sources.select(F.col("source").alias("a")), "a", "semi"
    ).select(
        F.col("a").alias("source"),
        F.col("b").alias("node"),
        F.col("b").alias("first_step"),
    )
    levels: list[DataFrame] = []
    for hops in count(1):
        frontier, n_reached = materialize_with_metric(stored, frontier, F.count("*"))
        levels.append(frontier.withColumn("hops", F.lit(hops)))
        if not n_reached:
            break
        frontier = (
            frontier.join(edges.withColumnRenamed("a", "node"), "node")
            .filter(F.col("b") != F.col("source"))
            .groupBy("source", F.col("b").alias("node"))
            .agg(F.min("first_step").alias("first_step"))
            .join(_union(levels), ["source", "node"], "anti")
        )
    return _union(levels).select("source", "node", "hops", "first_step")


def _with_hash_rank(node_col: str, salt: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(salt), node_col).alias("rank"), F.col(node_col).alias("node")
    )


def _relabel(labels: DataFrame, mapping: DataFrame) -> DataFrame:
    joined = labels.join(mapping.toDF("component", "merged"), "component", "left")
    return joined.select("node", F.coalesce("merged", "component").alias("component"))


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
