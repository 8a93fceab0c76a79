"""Parse JSON records into typed values without type coercion or data loss.

Spark's JSON schema inference would merge ``1`` with ``"1"`` and ``maxItems`` with ``maxitems``.
Here a field with multiple types, a *choice*, gets one branch per type, at most one of which is
non-null, and fields that differ only by case get distinct names.

The schema must list every type that its fields have in the records. A record is then typed by a
single cast, and only choice values are inspected individually. The expressions grow with the
schema, so they are built as SQL strings, which are sent to the JVM in one call.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions.expressions import once, quote_name, quote_text
from auditlake.functions.json_values import (
    SCALAR_TYPES,
    VARIANT_TYPE_PATTERNS,
    starts_like_object,
    parse_strict,
    strict_object_sql,
)
from auditlake.operators.schema import REST, Field

# Parquet does not support empty structs, so an always-empty object gets one always-null field.
_PLACEHOLDER_FIELD = "`~none`:string"
# The type of array elements that are missing from the schema; casting to it reads no values.
_PLACEHOLDER_STRUCT = f"struct<{_PLACEHOLDER_FIELD}>"
_CONTAINER_TYPES = {"array": "array<variant>", "struct": "map<string,variant>"}


def resolve_choices(lines: DataFrame, schema: Field) -> DataFrame:
    """Keep the rows whose ``line`` is a JSON object, and add it as the typed struct ``record``.

    Each choice becomes a struct with one field per type. An open object becomes a struct of its
    named members plus a ``~rest`` map of all others, or just the map if it has no named members.
    Map entries and open array elements have a branch for every type; their containers hold variants.
    """
    return _cast_records(lines, schema).withColumn(
        "record", F.expr(_resolve("record", schema))
    )


def resolve_leaves(lines: DataFrame, schema: Field) -> tuple[DataFrame, list[str]]:
    """Return the rows whose ``line`` is a JSON object, and SQL for each of ``schema.leaves()``.

    The values match those from ``resolve_choices``. Use this when flattening immediately, to
    avoid rebuilding every nested record.
    """
    object_branches: list[str] = []

    def iter_leaf_exprs(value: str, field: Field) -> Iterator[str]:
        if field.is_too_deep:
            yield from (
                _variant_as_kind(_variant_at(value, leaf.keys), leaf.kind)
                for leaf in field.leaves()
            )
            return
        for kind in sorted(field.kinds) or ["null"]:
            typed = _branch(value, field, kind) if _stays_variant(field) else value
            if kind != "struct":
                yield typed
                continue
            if _stays_variant(field):
                alias = f"_branch{len(object_branches)}"
                object_branches.append(f"{typed} AS {alias}")
                typed = alias
            for member in field.members.values():
                yield from iter_leaf_exprs(f"{typed}.{quote_name(member.name)}", member)

    leaf_exprs = list(iter_leaf_exprs("record", schema))
    return _cast_records(lines, schema).selectExpr("*", *object_branches), leaf_exprs


def typed_select(
    schema: Field, table: str, json_col: str, extra_cols: Mapping[str, str]
) -> str:
    """Build a query that parses ``json_col`` of ``table``, typed as in ``resolve_choices``.

    Each top-level field becomes a column. ``extra_cols`` maps pass-through columns to their aliases.
    """
    parsed = strict_object_sql(json_col, _cast_type(schema, "struct", renamed=False))
    cast = f"CAST({parsed} AS {_cast_type(schema, 'struct', renamed=True)})"
    subquery = f"SELECT {', '.join([*extra_cols, f'explode(array({cast})) AS record'])} FROM {table}"
    columns = [
        f"{_resolve(f'record.{quote_name(member.name)}', member)} AS {quote_name(member.name)}"
        for member in schema.members.values()
    ]
    columns += [
        f"{column} AS {quote_name(alias)}" for column, alias in extra_cols.items()
    ]
    return f"SELECT {', '.join(columns)} FROM ({subquery}) WHERE record IS NOT NULL"


def typed_path(
    schema: Field, keys: Sequence[str | None], kind: str, element: str = ""
) -> str:
    """Build SQL for the ``kind`` value at ``keys`` in a ``typed_select`` row; null if none can exist.

    After an array step, the path continues from ``element``, which the query must provide.
    """
    step_kinds = [*("array" if key is None else "struct" for key in keys[1:]), kind]
    field: Field | None = schema
    value = ""
    for key, step_kind in zip(keys, step_kinds):
        child = field and (field.element if key is None else field.members.get(key))
        if field is None:
            value = _variant_as_kind(
                element if key is None else f"{value}[{quote_text(key)}]", step_kind
            )
        elif child is None and field.is_open:
            value = (
                element
                if key is None
                else f"{rest_map_sql(value, field)}[{quote_text(key)}]"
            )
            value = f"{value}.{quote_name(step_kind)}"
        elif child is None or step_kind not in child.kinds:
            return f"CAST(NULL AS {SCALAR_TYPES.get(kind, 'array<string>')})"
        else:
            value = (
                element
                if key is None
                else f"{value}.{quote_name(child.name)}".lstrip(".")
            )
            value = f"{value}.{quote_name(step_kind)}" if child.is_choice else value
        field = child
    return value


def rest_map_sql(value: str, field: Field) -> str:
    """Build SQL for the overflow map of an open object, given SQL for the typed object."""
    return f"{value}.{quote_name(REST)}" if field.members else value


def as_variant(item: str) -> str:
    """Build SQL for the non-null branch of an overflow map entry or open element, as a variant."""
    containers = (
        f"to_variant_object({item}.{quote_name(kind)})" for kind in _CONTAINER_TYPES
    )
    scalars = (f"CAST({item}.{quote_name(kind)} AS variant)" for kind in SCALAR_TYPES)
    return f"coalesce({', '.join((*containers, *scalars))})"


def _variant_as_kind(variant: str, kind: str) -> str:
    """Build SQL that reads a schemaless variant as ``kind``; null on a type mismatch."""
    if kind in _CONTAINER_TYPES:
        return f"try_variant_get({variant}, '$', '{_CONTAINER_TYPES[kind]}')"
    return "CAST(NULL AS string)" if kind == "null" else _branch(variant, Field(), kind)


def _variant_at(variant: str, keys: Sequence[str]) -> str:
    """Build SQL for the variant at ``keys``, with constant expression depth for any path length."""
    lookup_lambda = f"(holder, step) -> {_variant_as_kind('holder', 'struct')}[step]"
    return f"aggregate({_string_array_sql(keys)}, {variant}, {lookup_lambda})"


def _string_array_sql(values: Iterable[str]) -> str:
    return f"CAST(array({', '.join(map(quote_text, values))}) AS array<string>)"


def _cast_records(lines: DataFrame, schema: Field) -> DataFrame:
    line = F.col("line")
    parsed = parse_strict(line, _cast_type(schema, "struct", renamed=False))
    typed = F.when(
        starts_like_object(line),
        parsed.cast(_cast_type(schema, "struct", renamed=True)),
    )
    return lines.withColumn("record", once(typed)).filter(F.col("record").isNotNull())


def _cast_type(field: Field, kind: str, renamed: bool) -> str:
    """Return the DDL type for the field's ``kind`` values, leaving nested choices as variants.

    A variant is cast by case-sensitive JSON key. A second, positional cast renames the fields.
    """
    if kind == "struct":
        members = (
            f"{quote_name(member.name if renamed else key)}:{_field_type(member, renamed)}"
            for key, member in field.members.items()
        )
        return f"struct<{','.join(members) or _PLACEHOLDER_FIELD}>"
    if kind == "array":
        return f"array<{_field_type(field.element, renamed) if field.element else _PLACEHOLDER_STRUCT}>"
    return SCALAR_TYPES[kind]


def _stays_variant(field: Field) -> bool:
    """Return whether one cast cannot type the field, so its values must be resolved afterwards."""
    return field.is_choice or field.is_open or field.is_too_deep


def _field_type(field: Field, renamed: bool) -> str:
    if _stays_variant(field):
        return "variant"
    return _cast_type(field, min(field.kinds, default="string"), renamed)


def _branch(variant: str, field: Field, kind: str) -> str:
    """Build SQL for the typed value of a variant if its type is ``kind``, else null."""
    if kind in SCALAR_TYPES:
        has_kind = f"schema_of_variant({variant}) RLIKE {quote_text(VARIANT_TYPE_PATTERNS[kind])}"
        return f"IF({has_kind}, CAST({variant} AS {SCALAR_TYPES[kind]}), NULL)"
    source_type = quote_text(_cast_type(field, kind, renamed=False))
    renamed = _cast_type(field, kind, renamed=True)
    return f"CAST(try_variant_get({variant}, '$', {source_type}) AS {renamed})"


def _resolve(value: str, field: Field) -> str:
    if not _stays_variant(field):
        return _resolve_nested(value, field, min(field.kinds, default="string"))
    branches = {
        kind: _resolve_branch(value, field, kind) for kind in sorted(field.kinds)
    }
    if not field.is_choice:
        return branches[min(branches)]
    return f"IF({value} IS NULL OR is_variant_null({value}), NULL, {_struct_sql(branches)})"


def _resolve_branch(variant: str, field: Field, kind: str) -> str:
    all_branches = _struct_sql(
        {
            name: _variant_as_kind("item", name)
            for name in sorted(SCALAR_TYPES | _CONTAINER_TYPES)
        }
    )
    if kind == "array" and field.has_open_elements:
        return f"transform({_variant_as_kind(variant, kind)}, item -> {all_branches})"
    rest_map = None
    if kind == "struct" and field.is_open:
        is_extra_key = f"NOT array_contains({_string_array_sql(field.members)}, name)"
        extra_entries = f"map_filter({_variant_as_kind(variant, kind)}, (name, _) -> {is_extra_key})"
        rest_map = f"transform_values({extra_entries}, (_, item) -> {all_branches})"
        if not field.members:
            return rest_map
    typed = _branch(variant, field, kind)
    lambda_var = f"typed{field.depth}"
    resolved = _resolve_nested(lambda_var, field, kind, rest_map)
    return (
        typed
        if resolved == lambda_var
        else f"transform(array({typed}), {lambda_var} -> {resolved})[0]"
    )


def _resolve_nested(
    value: str, field: Field, kind: str, rest_map: str | None = None
) -> str:
    if kind == "array" and field.element and field.element.holds_choice:
        return f"transform({value}, element -> {_resolve('element', field.element)})"
    if kind == "struct" and (
        rest_map or any(m.holds_choice for m in field.members.values())
    ):
        members = {
            member.name: _resolve(f"{value}.{quote_name(member.name)}", member)
            for member in field.members.values()
        }
        return f"IF({value} IS NULL, NULL, {_struct_sql(members | ({REST: rest_map} if rest_map else {}))})"
    return value


def _struct_sql(fields: dict[str, str]) -> str:
    pairs = (f"{quote_text(name)}, {value}" for name, value in fields.items())
    return f"named_struct({', '.join(pairs)})"
