"""Explode JSON records with an unknown schema into one row per value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.expressions import let, once, quote_name
from auditlake.functions.json_text import nesting_depth
from auditlake.functions.json_values import is_json, parse_object, get_scalar_type
from auditlake.workspace import checkpointed

_INITIAL_LEVELS = 8
_LEVELS_PER_STAGE = 16

# SQL for each address format: (root record, object member, array element).
_KEY = "map_keys(_members)[_turn]"
_ADDRESSES = {
    "path": ("CAST(NULL AS string)", f"concat_ws('.', path, {_KEY})", "path || '[]'"),
    "location": (
        "CAST(NULL AS string)",
        f"concat_ws('.', location, {_KEY})",
        "location || '[' || _turn || ']'",
    ),
    "keys": (
        "CAST(array() AS array<string>)",
        f"concat(keys, array({_KEY}))",
        "concat(keys, array(CAST(NULL AS string)))",
    ),
}


def parse_records(lines: DataFrame) -> DataFrame:
    """Keep the rows whose ``line`` is one JSON object, and add it as the variant ``record``."""
    parsed = lines.withColumn("record", once(parse_object(F.col("line"))))
    return parsed.filter(F.col("record").isNotNull())


def max_nesting_depth() -> Column:
    """Return an aggregate expression for the maximum nesting depth of ``line``."""
    line = F.col("line")
    # A malformed line can open any number of brackets, and must not inflate the query plan.
    return F.max(
        let(
            nesting_depth(line),
            lambda n: F.when((n <= _LEVELS_PER_STAGE) | is_json(line), n),
        )
    )


def walk(
    lines: DataFrame,
    address: str = "path",
    explode_arrays: bool = True,
    depth: int | None = None,
) -> DataFrame:
    """Explode ``line`` into one row per nested value at any depth, including containers.

    Lines that are not JSON objects produce no rows. The new columns are the value's ``kind``, the
    ``value`` as a variant, and one of the following, selected by ``address``:

    path: such as ``resources[].labels[]``.
    location: the path with array indexes, such as ``resources[0].labels[2]``.
    keys: the keys as an array, with null for each array step.

    The traversal uses one generator per level and no shuffle. After the first few levels only
    unexpanded containers are processed, so a deeply nested record adds no cost to the others. If
    ``depth`` is omitted, an extra pass computes it with ``max_nesting_depth``.
    """
    if depth is None:
        depth = lines.agg(max_nesting_depth()).first()[0]
    keep_cols = [quote_name(name) for name in lines.columns if name != "line"]
    root_address, member_address, element_address = _ADDRESSES[address]
    nodes = parse_records(lines).selectExpr(
        *keep_cols,
        f"{root_address} AS {address}",
        "CAST(NULL AS string) AS kind",
        "record AS value",
        "CAST(record AS map<string,variant>) AS _members",
        "CAST(NULL AS array<variant>) AS _elements",
    )

    # Expanding a container emits one row for itself, at index -1, and one row per child.
    child = "coalesce(map_values(_members)[_turn], _elements[_turn])"
    container_kind = (
        "IF(_members IS NOT NULL, 'struct', IF(_elements IS NOT NULL, 'array', kind))"
    )
    expand_exprs = [
        *keep_cols,
        f"IF(_turn < 0, {address}, IF(_members IS NULL, {element_address}, {member_address})) AS {address}",
        f"IF(_turn < 0, {container_kind}, NULL) AS kind",
        f"IF(_turn < 0, value, {child}) AS value",
        f"IF(_turn < 0, NULL, try_cast({child} AS map<string,variant>)) AS _members",
        f"IF(_turn < 0, NULL, try_cast({child} AS array<variant>)) AS _elements",
    ]
    n_elements = "array_size(_elements)" if explode_arrays else "NULL"
    n_children = f"coalesce(array_size(map_keys(_members)), {n_elements}, 0)"
    child_indexes = F.expr(f"explode(sequence(-1, {n_children} - 1))")
    is_unexpanded = F.expr("_members IS NOT NULL OR _elements IS NOT NULL")
    completed_dfs = []
    for level in range(depth or 1):
        if level % _LEVELS_PER_STAGE == _INITIAL_LEVELS:
            nodes = checkpointed(nodes) if completed_dfs else nodes
            completed_dfs.append(nodes.filter(~is_unexpanded))
            nodes = nodes.filter(is_unexpanded)
        nodes = nodes.withColumn("_turn", child_indexes)
        nodes = (nodes if level else nodes.filter("_turn >= 0")).selectExpr(
            *expand_exprs
        )
    nodes = reduce(DataFrame.union, [*completed_dfs, nodes])
    kind = F.coalesce("kind", get_scalar_type(F.col("value")))
    return nodes.select(*keep_cols, address, kind.alias("kind"), "value")


def path_text(keys: Column) -> Column:
    """Format a ``keys`` address as a ``path``; null for the root record."""

    def append_key(path: Column, key: Column) -> Column:
        return F.when(key.isNull(), F.concat(path, F.lit("[]"))).otherwise(
            F.concat_ws(".", path, key)
        )

    return F.aggregate(keys, F.lit(None).cast("string"), append_key)
