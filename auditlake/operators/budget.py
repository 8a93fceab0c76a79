"""Select the fields to include in the schema when dynamic keys would make it grow without bound.

Logs from many services have thousands of regular fields, each of which should be a column. Objects
such as tags keep introducing new keys. Key frequency tells the two apart: a regular field appears
in a stable fraction of its parent objects, so as data arrives its count soon exceeds the square
root of their number. A key whose count does not is *rare*.

Every path is stored in exactly one place: either as a schema field, or under a key in the map of
an *open* object. Keys that go to a map are never collected to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.operators.census import find_fields
from auditlake.operators.schema import NESTED_LEVELS, Field, Keys
from auditlake.workspace import checkpointed

_OBJECTS_PER_PASS = 100


@dataclass(frozen=True)
class ColumnBudget:
    """Thresholds for storing an object's rare keys in a map. No values are lost or changed.

    fields: up to this limit, every field is in the schema. Above it, objects are marked open,
        rarest keys first, until the remaining fields fit. None disables the limit.
    min_rare_keys: an object can be opened only if it has at least this many rare keys and most of
        its keys are rare. Its common and known keys remain fields, and the root record is never
        opened. A schema of regular fields can therefore exceed the budget.
    """

    fields: int | None = 5000
    min_rare_keys: int = 100


UNLIMITED_BUDGET = ColumnBudget(fields=None)


def discover_schema(
    lines: DataFrame,
    budget: ColumnBudget = ColumnBudget(),
    reserved: Sequence[str] = (),
    nested: bool = True,
) -> Field:
    """Infer the schema of ``lines``, avoiding ``reserved`` field names.

    A ``nested`` schema describes typed records. Otherwise it describes flattened columns: it
    includes object members at any depth, but not array contents.
    """
    schema = Field.record(reserved)
    extend_schema(schema, find_fields(lines, into_arrays=nested), budget, nested)
    return schema


def extend_schema(
    schema: Field,
    fields: DataFrame,
    budget: ColumnBudget = ColumnBudget(),
    nested: bool = True,
    mapped: DataFrame | None = None,
) -> None:
    """Add the output of ``find_fields`` to ``schema``, except fields stored in open objects' maps.

    A new key of an open object still becomes a field if it is common, unless it is among the
    ``mapped_keys`` of earlier records. A ``nested`` schema is capped at the depth Spark's types
    allow: its containers at ``NESTED_LEVELS`` are open.
    """
    if nested:
        fields = fields.filter(F.size("keys") <= NESTED_LEVELS)
    known_paths = {keys for keys, _ in schema.descendants()}
    open_paths = [keys for keys, _ in schema.open_fields()]
    kinds_by_path = (
        None
        if open_paths
        else _collect_if_within_limit(fields, known_paths, budget.fields)
    )
    if kinds_by_path is None:
        kinds_by_path, open_paths = _prune_to_budget(
            checkpointed(fields), known_paths, open_paths, budget, mapped
        )

    for keys in sorted(
        kinds_by_path, key=lambda keys: [(key is None, key or "") for key in keys]
    ):
        field = schema.add(keys, kinds_by_path[keys])
        field.is_open |= nested and field.is_too_deep
    for keys in open_paths:
        if keys in known_paths or keys in kinds_by_path:
            schema.add(keys, ()).is_open = True


def mapped_keys(fields: DataFrame, schema: Field) -> DataFrame:
    """Return the ``keys`` of the ``find_fields`` rows that are map entries of an open object."""
    open_fields = schema.open_fields()
    schema_paths = [
        (*keys, key) for keys, field in open_fields for key in (*field.members, None)
    ]
    entries = fields.filter(
        _is_in_paths(_parent_keys(), [keys for keys, _ in open_fields])
    ).select("keys")
    return entries.join(_paths_to_df(fields, schema_paths), "keys", "anti")


def _collect_if_within_limit(
    fields: DataFrame, known_paths: set[Keys], limit: int | None
) -> dict[Keys, list[str]] | None:
    if limit is None:
        return _kinds_by_keys(fields)
    limit = max(limit, len(known_paths))
    kinds_by_path = _kinds_by_keys(fields.limit(limit + 1))
    return kinds_by_path if len(kinds_by_path.keys() | known_paths) <= limit else None


def _prune_to_budget(
    fields: DataFrame,
    known_paths: set[Keys],
    open_paths: list[Keys],
    budget: ColumnBudget,
    mapped: DataFrame | None,
) -> tuple[dict[Keys, list[str]], list[Keys]]:
    """Open eligible objects to meet the budget; return the remaining fields and the open paths."""
    members = checkpointed(_members(fields, known_paths, mapped))
    # Pair each new field with every ancestor that would store it in a map if opened.
    depth = F.least(F.size("keys"), F.lit(NESTED_LEVELS))
    prefixes = F.transform(F.sequence(F.lit(1), depth), lambda n: F.slice("keys", 1, n))
    rare_members = members.filter("is_rare AND NOT is_known").selectExpr(
        "keys AS way", "holder"
    )
    prunable = checkpointed(
        fields.select("keys", F.explode(prefixes).alias("way")).join(
            rare_members, "way"
        )
    )

    n_rare = F.col("n_rare")
    is_present = F.col("n_values") > 0
    dynamic_key_objects = (
        members.groupBy("holder")
        .agg(
            F.count("*").alias("n_keys"),
            F.count_if("is_rare").alias("n_rare"),
            F.avg(F.when(F.col("is_rare") & is_present, F.col("n_values"))).alias(
                "uses"
            ),
        )
        .filter((n_rare >= budget.min_rare_keys) & (2 * n_rare > F.col("n_keys")))
    )
    open_paths = list(open_paths)
    while True:
        pruned = prunable.filter(_is_in_paths(F.col("holder"), open_paths)).select(
            "keys"
        )
        remaining = fields.join(pruned, "keys", "anti")
        if budget.fields is None:
            break
        n_new = remaining.join(
            _paths_to_df(fields, known_paths), "keys", "anti"
        ).count()
        if (excess := len(known_paths) + n_new - budget.fields) <= 0:
            break
        prunable_counts = (
            prunable.join(pruned, "keys", "anti").groupBy("holder").count()
        )
        ranked_objects = dynamic_key_objects.join(prunable_counts, "holder").sort(
            "uses", n_rare.desc(), "holder"
        )
        if not (candidates := ranked_objects.take(_OBJECTS_PER_PASS)):
            break
        for candidate in candidates:
            if excess > 0:
                open_paths.append(tuple(candidate["holder"]))
                excess -= candidate["count"]
    return _kinds_by_keys(remaining), open_paths


def _members(
    fields: DataFrame, known_paths: set[Keys], mapped: DataFrame | None
) -> DataFrame:
    """Return discovered and known members of nested objects, with the parent path as ``holder``."""

    def with_flag(keys_df: DataFrame, flag_name: str) -> DataFrame:
        return keys_df.distinct().withColumn(flag_name, F.lit(True))

    mapped = (
        _paths_to_df(fields, [])
        if mapped is None
        else mapped.join(fields, "keys", "semi")
    )
    parents = fields.filter("n_objects > 0").selectExpr(
        "keys AS holder", "n_objects AS n_holders"
    )
    return (
        fields.join(
            with_flag(_paths_to_df(fields, known_paths), "is_known"), "keys", "full"
        )
        .join(with_flag(mapped, "was_mapped"), "keys", "left")
        .filter((F.size("keys") > 1) & F.element_at("keys", -1).isNotNull())
        .withColumn("holder", _parent_keys())
        .join(parents, "holder", "left")
        .fillna({"is_known": False, "was_mapped": False, "n_values": 0, "n_holders": 0})
        .withColumn(
            "is_rare", F.col("was_mapped") | (F.col("n_values") <= F.sqrt("n_holders"))
        )
        .select("keys", "holder", "n_values", "is_known", "is_rare")
    )


def _parent_keys() -> Column:
    return F.slice("keys", 1, F.size("keys") - 1)


def _kinds_by_keys(fields: DataFrame) -> dict[Keys, list[str]]:
    return {tuple(row["keys"]): row["kinds"] for row in fields.collect()}


def _paths_literal(paths: Collection[Keys]) -> Column:
    """Build an array literal from JSON, so a long list is sent to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(list(paths))), "array<array<string>>")


def _is_in_paths(keys: Column, paths: Collection[Keys]) -> Column:
    return F.array_contains(_paths_literal(paths), keys)


def _paths_to_df(reference_df: DataFrame, paths: Collection[Keys]) -> DataFrame:
    one_row = reference_df.sparkSession.range(1, numPartitions=1)
    return one_row.select(F.explode(_paths_literal(paths)).alias("keys"))
