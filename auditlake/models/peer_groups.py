"""Cluster principals into peer groups by service usage.

Profiles stay sparse throughout: the cost per principal scales with the number of services it
uses, not the total number of services.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auditlake.sources.tables import read_table
from auditlake.workspace import cached, materialize_with_metric, stored

_PROFILES_PER_TASK = 100_000
_MIN_TASKS = 4
_SERVICE_BUCKETS = 16
# Further restarts are not worth the cost once the clusters explain this fraction of the variance.
_TARGET_EXPLAINED_VARIANCE = 0.75


def service_profiles(events: DataFrame, min_rows: int = 10) -> DataFrame:
    """Return ``n_rows`` and a usage ``profile`` for each principal with at least ``min_rows``.

    A profile is a sorted array of each ``event_source`` the principal used, with its ``share``.
    """

    def count_to_share(entry: Column) -> Column:
        return F.struct(
            entry["event_source"], (entry["count"] / F.col("n_rows")).alias("share")
        )

    usage = events.filter(F.col("principal").isNotNull()).groupBy(
        "principal", "event_source"
    )
    return (
        usage.count()
        .groupBy("principal")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sort_array(F.collect_list(F.struct("event_source", "count"))).alias(
                "counts"
            ),
        )
        .filter(F.col("n_rows") >= min_rows)
        .select(
            "principal",
            "n_rows",
            F.transform("counts", count_to_share)
            .cast("array<struct<event_source:string,share:double>>")
            .alias("profile"),
        )
    )


def assign_peer_groups(
    profiles: DataFrame, n_groups: int = 8, max_starts: int = 12
) -> DataFrame:
    """Replace ``profile`` with a k-means ``cluster`` and the ``distance`` to its centroid.

    K-means is restarted until the clusters explain 75% of the variance. If no run reaches that
    target, the best of ``max_starts`` runs is used.
    """
    profiles, n_profiles = materialize_with_metric(stored, profiles, F.count("*"))
    principals = profiles.drop("profile")
    if profiles.select("profile").distinct().limit(2).count() < 2:
        return principals.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})

    shares, max_service_index = materialize_with_metric(
        stored, _index_service_shares(profiles), F.max("service")
    )
    entries = F.sort_array(F.collect_list(F.struct("service", "share")))
    # Random initialization depends on row order, so partition and sort deterministically.
    points = (
        shares.repartition(_MIN_TASKS + n_profiles // _PROFILES_PER_TASK, "principal")
        .groupBy("principal")
        .agg(_sparse_vector(entries, max_service_index + 1).alias("features"))
        .sortWithinPartitions("principal")
    )
    with cached(points):
        model = _fit_best_model(points, n_groups, n_profiles, max_starts)
        assignments = model.transform(points).select(
            "principal", F.col("prediction").alias("cluster")
        )
        assignments = stored(assignments)
    clustered = principals.join(_centroid_distances(assignments, shares), "principal")
    return clustered.select(*principals.columns, "cluster", "distance")


def _index_service_shares(profiles: DataFrame) -> DataFrame:
    """Return ``principal``, ``share`` and a ``service`` index derived only from service names."""
    shares = profiles.select("principal", F.explode("profile").alias("used")).select(
        "principal", F.struct("used.event_source").alias("name"), "used.share"
    )
    bucket = F.pmod(F.hash("name"), F.lit(_SERVICE_BUCKETS))
    rank_in_bucket = F.row_number().over(Window.partitionBy(bucket).orderBy("name")) - 1
    service_index = (rank_in_bucket * _SERVICE_BUCKETS + bucket).alias("service")
    services = stored(shares.select("name").distinct().select("name", service_index))
    return shares.join(services, "name").drop("name")


def _sparse_vector(entries: Column, size: int) -> Column:
    """Build a sparse vector column via JSON, since Spark has no built-in function to create one."""
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        entries["service"].alias("indices"),
        entries["share"].alias("values"),
    )
    vector_json = F.to_json(F.struct(vector_struct.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _fit_best_model(
    points: DataFrame, n_groups: int, n_points: int, max_starts: int
) -> KMeansModel:
    """Fit k-means with up to ``max_starts`` seeds and return the lowest-cost model."""
    variance = points.agg(Summarizer.variance(F.col("features"))).first()[0]
    total_sum_of_squares = float(variance.toArray().sum()) * (n_points - 1)
    models = []
    for seed in range(max_starts):
        models.append(KMeans(k=n_groups, seed=seed, maxIter=30).fit(points))
        if (
            models[-1].summary.trainingCost
            <= (1 - _TARGET_EXPLAINED_VARIANCE) * total_sum_of_squares
        ):
            break
    return min(models, key=lambda model: float(f"{model.summary.trainingCost:.9g}"))


def _centroid_distances(assignments: DataFrame, shares: DataFrame) -> DataFrame:
    """Compute each principal's ``distance`` to its centroid from only the services it uses.

    Unused services contribute the remainder of the centroid's squared norm.
    """
    # Both broadcast tables have at most one row per cluster.
    cluster_sizes = F.broadcast(assignments.groupBy("cluster").count())
    clustered_shares = shares.join(assignments, "principal")
    mean = F.col("mean")
    centroids = stored(
        clustered_shares.groupBy("cluster", "service")
        .agg(F.sum("share").alias("total"))
        .join(cluster_sizes, "cluster")
        .select("cluster", "service", (F.col("total") / F.col("count")).alias("mean"))
    )
    squared_norms = centroids.groupBy("cluster").agg(
        F.sum(mean * mean).alias("whole"), F.count("*").alias("n_services")
    )
    remainder = F.greatest(F.col("whole") - F.col("covered"), F.lit(0.0))
    unused_contribution = F.when(
        F.col("n_used") < F.col("n_services"), remainder
    ).otherwise(0.0)
    return (
        clustered_shares.join(centroids, ["cluster", "service"])
        .groupBy("principal", "cluster")
        .agg(
            F.sum(F.pow(F.col("share") - mean, 2)).alias("apart"),
            F.sum(mean * mean).alias("covered"),
            F.count("*").alias("n_used"),
        )
        .join(F.broadcast(squared_norms), "cluster")
        .select(
            "principal",
            "cluster",
            F.sqrt(F.col("apart") + unused_contribution).alias("distance"),
        )
    )


def cluster_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster principals with at least ten events into up to eight peer groups."""
    return assign_peer_groups(
        service_profiles(read_table(spark, data_dir, "audit_events"))
    )
