"""An exact set-similarity join that avoids an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.workspace import stored

_BANDS = 64
_EPSILON = 1e-9


def similar_sets(
    memberships: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return all owner pairs whose sets have a Jaccard similarity of at least ``threshold``.

    ``memberships`` has ``owner`` and ``item`` columns. The result has ``owner_a`` (the name that
    sorts first), ``owner_b``, ``n_shared`` and ``jaccard``. Sets are never collected into arrays,
    so they can be of any size. Identical sets are deduplicated before comparison.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    memberships = stored(memberships.select("owner", "item").distinct())
    owners = stored(
        memberships.groupBy("owner")
        .agg(F.count("*").alias("size"), _fingerprint(F.col("item")).alias("set"))
        .filter(F.col("size") >= min_size)
    )
    distinct_sets = owners.groupBy("set", "size").agg(F.min("owner").alias("owner"))
    items = stored(memberships.join(distinct_sets, "owner").drop("owner"))

    similar_pairs = (
        _candidate_pairs(items, threshold)
        .join(items.selectExpr("set AS set_a", "item"), "set_a")
        .join(items.selectExpr("set AS set_b", "item"), ["set_b", "item"], "semi")
        .groupBy("set_a", "set_b", "size_a", "size_b")
        .agg(F.count("*").alias("n_shared"))
        .withColumn("jaccard", F.expr("n_shared / (size_a + size_b - n_shared)"))
        .filter(F.col("jaccard") >= threshold)
        .select("set_a", "set_b", "n_shared", "jaccard")
    )
    identical_pairs = distinct_sets.selectExpr(
        "set AS set_a", "set AS set_b", "size AS n_shared", "1d AS jaccard"
    )
    return (
        similar_pairs.unionByName(identical_pairs)
        .join(owners.selectExpr("set AS set_a", "owner AS a"), "set_a")
        .join(owners.selectExpr("set AS set_b", "owner AS b"), "set_b")
        .filter("set_a != set_b OR a < b")
        .selectExpr(
            "least(a, b) AS owner_a", "greatest(a, b) AS owner_b", "n_shared", "jaccard"
        )
    )


def _fingerprint(item: Column) -> Column:
    """Aggregate a set's items into an order-independent 128-bit hash."""
    return F.struct(
        F.bit_xor(F.xxhash64(F.lit(1), item)), F.bit_xor(F.xxhash64(F.lit(2), item))
    )


def _candidate_pairs(items: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate set pairs by prefix filtering, with the smaller set first.

    With items ordered by ascending frequency, two similar sets must share an item in their
    prefixes (Xiao et al., WWW 2008). Very frequent items sort last, so they generate no
    candidates unless a set consists mostly of such items.

    Items are ranked in hash bands rather than individually. This lengthens the prefixes slightly,
    but the ranking window only processes a few counts per set instead of all its items.
    """
    item_counts = stored(items.groupBy("item").agg(F.count("*").alias("n_sets")))
    banded = items.join(item_counts, "item").withColumn(
        "band", F.pmod(F.xxhash64("item"), _BANDS)
    )
    band_keys = ["set", "size", "n_sets", "band"]
    frequency_window = Window.partitionBy("set").orderBy("n_sets", "band")
    offset = F.sum("count").over(frequency_window) - F.col("count")
    prefix_bands = (
        banded.groupBy(*band_keys)
        .count()
        .withColumn("remaining", F.col("size") - offset)
        .filter(
            (F.col("n_sets") > 1)
            & (F.col("remaining") >= threshold * F.col("size") - _EPSILON)
        )
    )
    prefixes = stored(
        banded.join(prefix_bands, band_keys).select("item", "set", "size", "remaining")
    )

    # The required overlap is ratio * (size_a + size_b), so at least 2 * ratio * the smaller size.
    ratio = threshold / (1 + threshold)
    short_prefixes = prefixes.filter(
        F.col("remaining") >= 2 * ratio * F.col("size") - _EPSILON
    )
    min_overlap = ratio * (F.col("size_a") + F.col("size_b")) - _EPSILON
    return (
        short_prefixes.toDF("item", "set_a", "size_a", "remaining_a")
        .join(prefixes.toDF("item", "set_b", "size_b", "remaining_b"), "item")
        .filter("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
        .filter(F.least("remaining_a", "remaining_b") >= min_overlap)
        .select("set_a", "set_b", "size_a", "size_b")
        .distinct()
    )
