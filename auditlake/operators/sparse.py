"""Flat, typed storage for the map entries of open objects.

A flat row stores them in one map from a dotted path to a *cell*: a struct with the value's ``kind``
and one field per scalar kind, queried as ``_sparse['tags.team'].string``. As in regular columns, an
array is replaced by its row key. A ``%``, ``.`` or ``[`` inside a key is percent-encoded.

The intermediate representation is a *node*: a struct of a ``path`` and a variant ``value``.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions.expressions import let, quote_text
from auditlake.functions.json_text import nesting_depth
from auditlake.functions.json_values import (
    SCALAR_TYPES,
    get_elements,
    is_object,
    get_members,
    get_scalar_type,
)
from auditlake.operators.choice import as_variant, rest_map_sql
from auditlake.operators.schema import Field, Keys, path_of

SPARSE = "_sparse"
CELL_FIELDS = "kind:string,boolean:boolean,double:double,long:bigint,string:string"
SPARSE_TYPE = f"map<string,struct<{CELL_FIELDS}>>"

_ESCAPES = {"%": "%25", ".": "%2E", "[": "%5B"}
_NODES = "array<struct<path:string,value:variant>>"
_ELEMENTS = (
    f"array<struct<id:string,index:int,path:string,kind:string,leaves:{_NODES}>>"
)


def sparse_path(keys: Keys) -> str:
    """Build the escaped, dotted path that identifies ``keys`` in the sparse map."""
    escapes = str.maketrans(_ESCAPES)
    return path_of(tuple(key and key.translate(escapes) for key in keys))


def unescape_path(path: Column) -> Column:
    """Decode the percent-encoded characters in a sparse map key."""
    for char, escaped in reversed(_ESCAPES.items()):
        path = F.replace(path, F.lit(escaped), F.lit(char))
    return path


def mapped_nodes(
    value_sql: str, field: Field, keys: Keys = (), into_arrays: bool = False
) -> Column:
    """Extract all non-null map entries from ``value_sql``, the SQL for ``field`` at ``keys``.

    With ``into_arrays``, also include entries inside arrays and all open elements, with indexes.
    """
    path_sql = quote_text(sparse_path(keys)) if keys else "CAST(NULL AS string)"
    nodes = F.expr(
        _concat_nodes_sql(_mapped_sql(value_sql, field, path_sql, into_arrays))
    )
    return F.filter(nodes, lambda node: node["value"].isNotNull())


def mapped_nodes_of_text(line: Column, schema: Field) -> Column:
    """Extract a record's ``mapped_nodes`` directly from its JSON text."""

    def get_entries(record: Column, keys: Keys, field: Field) -> Column:
        for key in keys:
            record = F.try_element_at(get_members(record), F.lit(key))
        known_keys = F.from_json(
            F.lit(json.dumps(list(field.members))), "array<string>"
        )
        members = F.map_filter(
            get_members(record), lambda key, _: ~F.array_contains(known_keys, key)
        )
        return _child_nodes(F.lit(sparse_path(keys)), members)

    open_fields = [
        (keys, field) for keys, field in schema.open_fields() if None not in keys
    ]
    return let(
        F.try_parse_json(line),
        lambda record: F.concat(
            F.array().cast(_NODES), *(get_entries(record, *f) for f in open_fields)
        ),
    )


def expand_nodes(nodes: Column) -> Column:
    """Return the nodes and all their descendants, adding array indexes to element paths."""

    def get_children(node: Column) -> Column:
        def build_element_node(value: Column, index: Column) -> Column:
            return _node(F.concat(node["path"], F.lit("["), index, F.lit("]")), value)

        elements = F.transform(get_elements(node["value"]), build_element_node)
        return F.coalesce(elements, _members(node))

    return _with_descendants(nodes, get_children, _NODES)


def leaves_of(nodes: Column) -> Column:
    """Flatten nodes to scalars, arrays and empty objects, without descending into arrays."""

    def is_leaf(node: Column) -> Column:
        return ~F.is_variant_null(node["value"]) & (F.size(_members(node)) == 0)

    return F.filter(_with_descendants(nodes, _members, _NODES), is_leaf)


def cells_of(leaves: Column, row_key: Column) -> Column:
    """Build a row's ``_sparse`` map from the output of ``leaves_of``."""

    def to_entry(node: Column) -> Column:
        return F.struct(
            node["path"], let(kind_of(node["value"]), lambda kind: to_cell(node, kind))
        )

    def to_cell(node: Column, kind: Column) -> Column:
        values = {
            k: F.when(kind == k, node["value"].cast(dtype))
            for k, dtype in SCALAR_TYPES.items()
        }
        values["string"] = F.when(kind == "array", row_key).otherwise(values["string"])
        return F.struct(
            kind.alias("kind"), *(value.alias(name) for name, value in values.items())
        )

    return F.map_from_entries(F.transform(leaves, to_entry)).cast(SPARSE_TYPE)


def element_rows(parents: DataFrame) -> DataFrame:
    """Recursively explode the arrays in the ``leaves`` of each ``key`` into one row per element.

    Columns: ``id`` (the key in the parent's cell), ``index``, ``path`` (the cell's, with ``[]``),
    ``kind`` and the element's own ``_sparse``, whose arrays have the key ``id/index``.
    """

    def extract_elements(leaves: Column, key: Column) -> Column:
        def expand_leaf(leaf: Column) -> Column:
            path = F.concat(leaf["path"], F.lit("[]"))

            def build_row(value: Column, index: Column) -> Column:
                element_leaves = leaves_of(F.array(_node(path, value)))
                return F.struct(key, index, path, kind_of(value), element_leaves)

            return F.transform(get_elements(leaf["value"]), build_row).cast(_ELEMENTS)

        return F.flatten(F.array_compact(F.transform(leaves, expand_leaf)))

    def get_children(row: Column) -> Column:
        return extract_elements(
            row["leaves"], F.concat_ws("/", row["id"], row["index"])
        )

    rows = _with_descendants(
        extract_elements(F.col("leaves"), F.col("key")), get_children, _ELEMENTS
    )
    cells = cells_of(F.col("leaves"), F.concat_ws("/", "id", "index"))
    return parents.select(F.inline(rows)).withColumn(SPARSE, cells).drop("leaves")


def kind_of(value: Column) -> Column:
    """Return a variant's kind: ``struct``, ``array`` or its scalar type."""
    return (
        F.when(is_object(value), "struct")
        .when(get_elements(value).isNotNull(), "array")
        .otherwise(get_scalar_type(value))
    )


def count_cells() -> Column:
    """Count the strings, numbers and booleans in a row's sparse map."""
    scalars = F.filter(
        F.map_values(SPARSE), lambda cell: cell["kind"].isin(*SCALAR_TYPES)
    )
    return F.coalesce(F.array_size(scalars), F.lit(0))


def explode_cells(df: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode the sparse map into rows of ``keep_cols``, ``path``, ``kind`` and typed values."""
    cells = df.select(*keep_cols, F.explode(SPARSE).alias("path", "cell"))
    return cells.select("*", "cell.*").drop("cell")


def known_kinds(schema: Field) -> list[tuple[str, str]]:
    """List the (path, kind) pairs of the fields outside arrays, for use in ``with_labels``."""
    fields = ((keys, field) for keys, field in schema.descendants() if None not in keys)
    return [(sparse_path(keys), kind) for keys, field in fields for kind in field.kinds]


def with_labels(
    cells: DataFrame, known_fields: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add the ``label`` that each ``path`` and ``kind`` would have as a column.

    A path segment is suffixed with its kind if it has multiple kinds across ``cells`` and
    ``known_fields`` for the same values of the ``scope`` columns.
    """
    keys = F.split("path", r"\.")
    position = F.col("step")
    segments = cells.select(
        *scope, "path", "kind", F.posexplode(keys).alias("step", "key")
    ).distinct()
    segments = segments.withColumns(
        {
            "prefix": F.array_join(F.slice(keys, 1, position + 1), "."),
            "branch": F.when(position == F.size(keys) - 1, F.col("kind")).otherwise(
                "struct"
            ),
        }
    )
    kinds = segments.select(*scope, "prefix", "branch").union(
        known_fields.select(*scope, "path", "kind")
    )
    n_kinds = F.count("*").over(Window.partitionBy(*scope, "prefix"))
    choices = kinds.distinct().withColumn("is_choice", n_kinds > 1)
    part = F.concat_ws(
        ".", unescape_path(F.col("key")), F.when(F.col("is_choice"), F.col("branch"))
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("step", part.alias("part"))))
    labels = (
        segments.join(choices, [*scope, "prefix", "branch"])
        .groupBy(*scope, "path", "kind")
        .agg(F.array_join(sorted_parts["part"], ".").alias("label"))
    )
    return cells.join(labels, [*scope, "path", "kind"])


def _mapped_sql(
    value_sql: str, field: Field, path_sql: str, into_arrays: bool
) -> Iterator[str]:
    for branch in field.branches():
        branch_field = branch.field
        branch_sql = branch.inside(value_sql)
        segments = (
            [path_sql, quote_text(sparse_path(branch.keys))]
            if branch.keys
            else [path_sql]
        )
        branch_path = f"concat_ws('.', {', '.join(segments)})"
        if branch.kind == "struct" and branch_field.is_open:
            key = "entry.key"
            for char, escaped in _ESCAPES.items():
                key = f"replace({key}, '{char}', '{escaped}')"
            node = _node_sql(f"{branch_path} || '.' || {key}", "entry.value")
            yield f"transform(map_entries({rest_map_sql(branch_sql, branch_field)}), entry -> {node})"
        elif branch.kind == "array" and into_arrays:
            element = f"element{branch_field.depth}"
            index = f"index{branch_field.depth}"
            params = f"({element}, {index})"
            element_path = f"{branch_path} || '[' || {index} || ']'"
            if branch_field.has_open_elements:
                yield f"transform({branch_sql}, {params} -> {_node_sql(element_path, element)})"
            elif branch_field.element and branch_field.element.open_fields():
                nodes = _concat_nodes_sql(
                    _mapped_sql(
                        element, branch_field.element, element_path, into_arrays
                    )
                )
                yield f"flatten(transform({branch_sql}, {params} -> {nodes}))"


def _node_sql(path_sql: str, value_sql: str) -> str:
    return f"named_struct('path', {path_sql}, 'value', {as_variant(value_sql)})"


def _concat_nodes_sql(arrays: Iterator[str]) -> str:
    return (
        f"flatten(array_compact(CAST(array({', '.join(arrays)}) AS array<{_NODES}>)))"
    )


def _with_descendants(
    roots: Column, get_children: Callable[[Column], Column], array_type: str
) -> Column:
    """Return an array of ``roots`` and all their descendants in breadth-first order."""

    def expand_level(acc: Column, _: Column) -> Column:
        children = F.flatten(F.transform(acc["open"], get_children)).cast(array_type)
        return F.struct(
            children.alias("open"), F.concat(acc["done"], acc["open"]).alias("done")
        )

    def traverse(items: Column) -> Column:
        initial = F.struct(
            items.alias("open"), F.array().cast(array_type).alias("done")
        )
        levels = F.sequence(F.lit(1), nesting_depth(F.to_json(items)))
        return F.aggregate(levels, initial, expand_level, lambda acc: acc["done"])

    return let(roots.cast(array_type), traverse)


def _members(node: Column) -> Column:
    return _child_nodes(node["path"], get_members(node["value"]))


def _child_nodes(parent_path: Column, members: Column) -> Column:
    def to_node(member: Column) -> Column:
        key = member["key"]
        for char, escaped in _ESCAPES.items():
            key = F.replace(key, F.lit(char), F.lit(escaped))
        return _node(F.concat_ws(".", parent_path, key), member["value"])

    return F.coalesce(F.transform(F.map_entries(members), to_node), F.array())


def _node(path: Column, value: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"))
