"""Strict JSON parsing and variant accessors that never coerce types.

Every JSON value has one *type*: ``string``, ``boolean``, ``long`` (an integer literal that fits
64 bits), ``double`` (any other number, including ``1.0``), ``struct``, ``array`` or ``null``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditlake.functions.expressions import let, quote_text

SCALAR_TYPES = {
    "boolean": "boolean",
    "double": "double",
    "long": "bigint",
    "string": "string",
}

# The schema_of_variant output for each scalar type. Integers beyond 64 bits are also DECIMAL.
VARIANT_TYPE_PATTERNS = {
    "boolean": "^BOOLEAN",
    "double": "^(?:DECIMAL|DOUBLE)",
    "long": "^BIGINT",
    "string": "^STRING",
}

# Spark's parsers stop after the first value and ignore trailing content. Parsing
# [<text>, <sentinel>] detects that content. The sentinel is random, so input cannot spoof it.
_END_SENTINEL = uuid.uuid4().hex
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _wrap_with_sentinel(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one standard JSON value, ignoring whitespace."""
    parts = F.from_json(
        _wrap_with_sentinel(text), "array<string>", _STRICT_JSON_OPTIONS
    )
    return F.get(parts, 1).eqNullSafe(_END_SENTINEL)


def parse_strict(text: Column, data_type: str = "variant") -> Column:
    """Parse ``text`` without a schema; null unless it is one JSON value with no duplicate keys.

    If ``data_type`` is given, the value is cast to it, and parts that fail the cast become null.
    """
    return let(
        F.try_parse_json(_wrap_with_sentinel(text)),
        lambda parsed: F.when(
            F.try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL,
            F.try_variant_get(parsed, "$[0]", data_type),
        ),
    )


def strict_object_sql(text: str, data_type: str) -> str:
    """Build the SQL equivalent of ``parse_strict``, restricted to objects, for use in a view."""
    parsed = f"try_parse_json(concat('[', {text}, ',\"{_END_SENTINEL}\"]'))"
    is_single_value = f"try_variant_get(parsed, '$[1]', 'string') = '{_END_SENTINEL}'"
    is_json_object = "try_variant_get(parsed, '$[0]', 'struct<>') IS NOT NULL"
    value = f"try_variant_get(parsed, '$[0]', {quote_text(data_type)})"
    validated = f"IF({is_single_value} AND {is_json_object}, {value}, NULL)"
    return f"transform(array({parsed}), parsed -> {validated})[0]"


def starts_like_object(text: Column) -> Column:
    """Check whether ``text`` starts with ``{``, ignoring leading whitespace."""
    return text.rlike(r"\A[ \t\r\n]*+\{")


def parse_object(text: Column) -> Column:
    """Parse ``text`` into a variant; null unless it is exactly one JSON object."""
    return F.when(starts_like_object(text), parse_strict(text))


def is_object(value: Column, path: str = "$") -> Column:
    """Check whether a variant contains an object at ``path``."""
    return F.try_variant_get(value, path, "struct<>").isNotNull()


def get_members(value: Column, path: str = "$") -> Column:
    """Return the object at ``path`` as a map of variants, or null for any other type."""
    return F.try_variant_get(value, path, "map<string,variant>")


def get_elements(value: Column, path: str = "$") -> Column:
    """Return the elements of the array at ``path`` as variants, or null for any other type."""
    return F.try_variant_get(value, path, "array<variant>")


def get_value(value: Column, path: str) -> Column:
    """Return the variant at ``path``. JSON null is a variant; only a missing key gives SQL null."""
    return F.try_variant_get(value, path, "variant")


def has_path(value: Column, path: str) -> Column:
    """Check whether the key at ``path`` exists, even if its value is null."""
    return get_value(value, path).isNotNull()


def get_scalar_type(value: Column) -> Column:
    """Return the JSON type of a variant that is known not to be an object or an array."""
    type_map = F.expr(
        "map('STRING','string', 'BIGINT','long', 'BOOLEAN','boolean', 'VOID','null')"
    )
    return F.coalesce(
        F.try_element_at(type_map, F.schema_of_variant(value)), F.lit("double")
    )


def get_scalar(value: Column, path: str, json_type: str) -> Column:
    """Return the scalar at ``path``, or null if it is missing or not of type ``json_type``."""
    matches = F.schema_of_variant(get_value(value, path)).rlike(
        VARIANT_TYPE_PATTERNS[json_type]
    )
    return F.when(matches, F.try_variant_get(value, path, SCALAR_TYPES[json_type]))


def get_string(value: Column, path: str = "$") -> Column:
    """Return the string at ``path``, or null if the value is missing or not a string."""
    return get_scalar(value, path, "string")
