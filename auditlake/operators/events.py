"""Deduplication and query helpers for the loaded events table, which may contain duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.expressions import let
from auditlake.functions.json_values import parse_object, get_string
from auditlake.workspace import materialize_with_metric, stored

ASSUME_ROLE = "AssumeRole"

_DELIVERY_COLUMNS = ("event_id", "delivered_at")
# Eight bytes each; about 100 MB as a hash table.
_MAX_BROADCAST_IDS = 2_000_000


def first_deliveries(
    events: DataFrame,
    *columns: Column | str,
    where: Column | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Deduplicate events, returning ``event_id`` and ``columns`` from the earliest delivery.

    With ``where``, only events whose earliest row matches are returned. Duplicates may differ, so
    non-matching rows cannot be filtered out first; only their id and timestamp are shuffled.
    Map-side aggregation also merges duplicates, so a heavily redelivered event causes no skew.

    Set ``distinct`` if ``event_id`` is known to be unique, to filter without deduplicating.
    """
    where = F.lit(True) if where is None else where
    if distinct:
        return events.filter(where).select("event_id", *columns)
    return _keep_earliest(
        events.select(
            *_DELIVERY_COLUMNS, F.when(where, F.struct(*columns)).alias("row")
        )
    )


def selective_first_deliveries(
    events: DataFrame, *columns: Column | str, where: Column
) -> DataFrame:
    """Deduplicate like ``first_deliveries``, optimized for a highly selective ``where``.

    Matching rows are read first, with predicate pushdown. If they are few enough to broadcast,
    only the other deliveries of those events are shuffled, instead of every id in the table.
    """
    matched = events.filter(where).select(
        *_DELIVERY_COLUMNS, F.struct(*columns).alias("row")
    )
    matched, n_matched = materialize_with_metric(stored, matched, F.count("*"))
    unmatched = events.filter(~where.eqNullSafe(True)).select(*_DELIVERY_COLUMNS)
    if n_matched <= _MAX_BROADCAST_IDS:
        id_hashes = F.broadcast(matched.select(F.xxhash64("event_id").alias("hash")))
        unmatched = unmatched.join(
            id_hashes, F.xxhash64("event_id") == F.col("hash"), "semi"
        )
    return _keep_earliest(matched.unionByName(unmatched, allowMissingColumns=True))


def _keep_earliest(deliveries: DataFrame) -> DataFrame:
    return (
        deliveries.groupBy("event_id")
        .agg(F.min_by("row", "delivered_at").alias("row"))
        .filter(F.col("row").isNotNull())
        .select("event_id", "row.*")
    )


def is_successful_call(*event_names: str) -> Column:
    """Return whether a row is a successful call to one of the given actions."""
    return F.col("event_name").isin(*event_names) & F.col("error_code").isNull()


def is_change() -> Column:
    """Return whether a row is a successful mutating call. A null ``read_only`` does not match."""
    return F.col("error_code").isNull() & ~F.col("read_only")


def resource_arns(resource_type: str | None = None) -> Column:
    """Return the distinct ARNs of a call's resources, optionally filtered by resource type."""

    def matches_filter(resource: Column) -> Column:
        has_arn = resource["arn"].isNotNull()
        return (
            has_arn
            if resource_type is None
            else has_arn & (resource["type"] == resource_type)
        )

    return F.array_distinct(F.filter("resources", matches_filter)["arn"])


def issued_key() -> Column:
    """Return the temporary access key ID issued by a successful ``AssumeRole`` call, else null."""
    access_key_id = let(
        parse_object(F.col("response_elements")),
        lambda response: get_string(response, "$.credentials.accessKeyId"),
    )
    return F.when(is_successful_call(ASSUME_ROLE), access_key_id)
