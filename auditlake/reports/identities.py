"""Reports linking principals through assumed roles, shared source IPs and shared resources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.expressions import once
from auditlake.functions.json_values import parse_object, get_string
from auditlake.operators.events import (
    ASSUME_ROLE,
    issued_key,
    selective_first_deliveries,
    is_successful_call,
)
from auditlake.operators.graphs import connected_components, find_roots, shortest_paths
from auditlake.operators.similarity import similar_sets
from auditlake.sources.tables import read_table
from auditlake.workspace import stored


def trace_key_origins(events: DataFrame) -> DataFrame:
    """Trace each temporary key to the first role assumption in its chain, with its ``depth``.

    A key's parent is the key used to request it. If the parent chain contains a cycle, the
    origin and depth are null.
    """
    issuance_cols = ("event_id", "principal", "identity_type", "access_key_id")
    columns = (issued_key().alias("node"), "event_time", *issuance_cols[1:])
    issued_keys = stored(
        selective_first_deliveries(
            events, *columns, where=is_successful_call(ASSUME_ROLE)
        )
        .filter(F.col("node").isNotNull())
        .groupBy("node")
        .agg(
            F.min_by(
                F.struct(*issuance_cols), F.struct("event_time", "event_id")
            ).alias("issue")
        )
        .select("node", "issue.*")
    )
    parents = issued_keys.select(F.col("node").alias("parent"))
    parent_links = issued_keys.join(
        parents, F.col("access_key_id") == F.col("parent"), "left"
    )
    origins = issued_keys.select("node", *issuance_cols[:3]).toDF(
        "anchor", "origin_event_id", "origin_principal", "origin_type"
    )
    resolved_keys = find_roots(parent_links.select("node", "parent")).join(
        origins, "anchor"
    )
    return (
        issued_keys.select("node")
        .join(resolved_keys, "node", "left")
        .select(
            F.col("node").alias("issued_key"),
            *origins.columns[1:],
            (F.col("depth") + 1).cast("int").alias("depth"),
        )
    )


def find_reachable_roles(events: DataFrame) -> DataFrame:
    """Find every role each user can reach by chaining observed successful role assumptions."""
    edges = (
        events.filter(is_successful_call(ASSUME_ROLE))
        .select(
            "principal",
            once(parse_object(F.col("request_parameters"))).alias("request"),
        )
        .select(
            F.col("principal").alias("a"),
            get_string(F.col("request"), "$.roleArn").alias("b"),
        )
    )
    users = events.filter(F.col("identity_type") == "User").selectExpr(
        "principal AS source"
    )
    paths = shortest_paths(users.distinct(), edges)
    return paths.toDF("user_arn", "role_arn", "hops", "first_role")


def group_principals_by_address(events: DataFrame) -> DataFrame:
    """Group principals into connected components based on shared source IPs.

    Each principal using an IP is linked only to that IP's lexicographically smallest principal,
    which yields the same components as linking all pairs.
    """
    is_eligible = F.col("principal").isNotNull() & F.col("identity_type").isin(
        "User", "Role", "Root"
    )
    principal_ips = stored(
        events.filter(is_eligible)
        .select(F.col("principal").alias("node"), "source_ip")
        .distinct()
    )
    ip_representatives = stored(
        principal_ips.dropna()
        .groupBy("source_ip")
        .agg(F.min("node").alias("first_caller"))
    )
    edges = (
        principal_ips.join(ip_representatives, "source_ip")
        .select("node", "first_caller")
        .toDF("a", "b")
    )
    components = stored(
        connected_components(principal_ips.select("node").distinct(), edges)
    )

    ip_counts = ip_representatives.groupBy(F.col("first_caller").alias("node")).count()
    component_stats = stored(
        components.join(ip_counts, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("group_id"),
            F.count("*").alias("group_size"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("n_addresses"),
        )
    )
    return (
        components.join(component_stats, "component")
        .drop("component")
        .withColumnRenamed("node", "principal")
    )


def find_similar_principal_pairs(
    events: DataFrame, threshold: float = 0.5, min_resources: int = 3
) -> DataFrame:
    """Find all principal pairs whose accessed resources have Jaccard similarity >= ``threshold``.

    Storage objects are excluded: they have very high cardinality, and their bucket carries the
    same signal.
    """
    accessed_resources = (
        events.filter(F.col("principal").isNotNull() & F.col("error_code").isNull())
        .select(F.col("principal").alias("owner"), F.inline("resources"))
        .filter(F.col("arn").isNotNull() & ~F.col("type").eqNullSafe("Object"))
        .select("owner", F.col("arn").alias("item"))
    )
    return similar_sets(accessed_resources, threshold, min_resources).selectExpr(
        "owner_a AS principal_a",
        "owner_b AS principal_b",
        "CAST(n_shared AS int)",
        "jaccard",
    )


def role_chain_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the originating principal of each temporary key."""
    return trace_key_origins(read_table(spark, data_dir, "audit_events"))


def role_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every role that each user can reach through role chaining."""
    return find_reachable_roles(read_table(spark, data_dir, "audit_events"))


def linked_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of principals that share source IPs, to help scope an incident."""
    return group_principals_by_address(read_table(spark, data_dir, "audit_events"))


def similar_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report principals that access similar sets of resources and could share a role."""
    return find_similar_principal_pairs(read_table(spark, data_dir, "audit_events"))
