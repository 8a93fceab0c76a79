"""Relationalize typed, nested records into flat tables that can be joined.

Objects become dotted columns. An array becomes a join key in its row and a child table with one
row per element, recursively. Keys are derived from record positions, so they are deterministic
and the tables can be computed independently of each other.

The overflow maps of open objects go to the row's ``_sparse`` column. They hold too many arrays for
a table each, so the elements share one table, with a path in place of the table name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.expressions import column, quote_name, quote_text
from auditlake.functions.json_values import SCALAR_TYPES
from auditlake.operators import sparse
from auditlake.operators.choice import as_variant, resolve_leaves
from auditlake.operators.schema import Field, Identity, Keys, Leaf
from auditlake.operators.sparse import SPARSE

ROOT_TABLE = "trail"
ROW_KEY = "_row_key"
SPARSE_SUFFIX = "~sparse"

_COLUMNS_PER_BLOCK = 48


def with_row_key(lines: DataFrame, *key_cols: str) -> DataFrame:
    """Add ``_row_key``, built from the columns that identify a record, such as file and line."""
    return lines.withColumn(ROW_KEY, F.concat_ws(":", *key_cols))


def flatten(
    records: DataFrame, schema: Field, keep_cols: Sequence[str] = (ROW_KEY,)
) -> DataFrame:
    """Flatten typed records into ``keep_cols``, one column per leaf and, if needed, ``_sparse``."""
    columns = {leaf.name: leaf for leaf in schema.leaves()}
    return _flatten_values(
        _FieldValues(records, "record", ROW_KEY, schema),
        map(quote_name, keep_cols),
        columns,
    )


def root_table(
    lines: DataFrame,
    schema: Field,
    keep_cols: Sequence[str],
    column_names: Mapping[Identity, str],
) -> DataFrame:
    """Build the ``flatten`` output directly from ``line``, for the leaves in ``column_names``.

    The ``_sparse`` map is included if it is listed in ``keep_cols``.
    """
    df, leaf_exprs = resolve_leaves(lines, schema)
    if SPARSE in keep_cols:
        leaves = sparse.leaves_of(sparse.mapped_nodes_of_text(F.col("line"), schema))
        df = df.withColumn(SPARSE, sparse.cells_of(leaves, F.col(ROW_KEY)))
    columns = [
        f"{_column_sql(leaf, expr, ROW_KEY)} AS {quote_name(column_names[leaf.identity])}"
        for leaf, expr in zip(schema.leaves(), leaf_exprs)
        if leaf.identity in column_names
    ]
    return df.selectExpr(*map(quote_name, keep_cols), *columns)


@dataclass(frozen=True)
class ChildTable:
    """A table of the elements of all arrays at one path.

    name: the parent's column for the array, such as ``resources.val.labels``.
    keys: the path of the elements, with None for each array step.
    rows: ``id`` (the join key in the parent's column), zero-based ``index``, ``kind`` (element type)
        and the flattened element, as ``<name>.val`` or ``<name>.val.<field>``. Nested arrays reference
        a row by its own key, ``id/index``. Elements with open objects also have ``_sparse``.
    columns: the schema leaf for each column of the flattened element.
    """

    name: str
    keys: Keys
    rows: DataFrame
    columns: dict[str, Leaf]

    def value(self, keys: Keys, kind: str) -> Column:
        """Return the column of type ``kind`` at ``keys`` in the element; null if there is none."""
        return find_column(self.columns, keys, kind)

    def n_values(self) -> Column:
        """Count the strings, numbers and booleans in a row."""
        scalar_cols = [
            name for name, leaf in self.columns.items() if leaf.kind in SCALAR_TYPES
        ]
        return count_values(scalar_cols) + (
            sparse.count_cells() if SPARSE in self.rows.columns else 0
        )


def child_tables(records: DataFrame, schema: Field) -> list[ChildTable]:
    """Build a child table for every array in the typed ``record``, at any depth, parents first."""
    tables = []
    for elements in _explode_arrays(_FieldValues(records, "record", ROW_KEY, schema)):
        field, names = elements.field, elements.names
        columns = {".".join((*names, *leaf.names)): leaf for leaf in field.leaves()}
        keep_exprs = ["id", "index", f"{_kind_sql(elements.value, field)} AS kind"]
        df = _flatten_values(elements, keep_exprs, columns)
        tables.append(ChildTable(".".join(names[:-1]), elements.keys, df, columns))
    return tables


def sparse_child_table(records: DataFrame, schema: Field) -> DataFrame | None:
    """Return the elements of all arrays without a dedicated table, as ``sparse.element_rows``.

    A row joins to the parent cell or column whose key matches its ``id`` and whose path matches
    its ``path`` without the trailing ``[]``. Returns None if the schema has no open fields.
    """

    def build_open_array_leaves(values: _FieldValues, leaf: Leaf) -> Column:
        items = f"transform({leaf.inside(values.value)}, item -> {as_variant('item')})"
        path = F.lit(sparse.sparse_path((*values.keys, *leaf.keys))).alias("path")
        return F.array(
            F.struct(path, F.to_variant_object(F.expr(items)).alias("value"))
        )

    def select_sparse_leaves(values: _FieldValues) -> Iterator[DataFrame]:
        arrays = [leaf for leaf in values.field.leaves() if leaf.kind == "array"]
        parts = [
            build_open_array_leaves(values, leaf)
            for leaf in arrays
            if leaf.field.has_open_elements
        ]
        if values.has_maps:
            parts.append(values.mapped_leaves())
        if parts:
            yield values.rows.select(values.key, F.concat(*parts)).toDF("key", "leaves")

    root = _FieldValues(records, "record", ROW_KEY, schema)
    sources = [root, *_explode_arrays(root)] if schema.open_fields() else []
    parent_dfs = [df for values in sources for df in select_sparse_leaves(values)]
    return (
        sparse.element_rows(reduce(DataFrame.union, parent_dfs)) if parent_dfs else None
    )


def relationalize(
    records: DataFrame, schema: Field, root: str = ROOT_TABLE
) -> dict[str, DataFrame]:
    """Return all tables by name: ``root``, ``<root>_<array column>`` and, if needed, ``<root>~sparse``.

    Tables are evaluated lazily, so unused ones are never computed.
    """
    tables = {root: flatten(records, schema)}
    tables |= {
        f"{root}_{child.name}": child.rows for child in child_tables(records, schema)
    }
    if (sparse_df := sparse_child_table(records, schema)) is not None:
        tables[root + SPARSE_SUFFIX] = sparse_df
    return tables


def find_column(columns: Mapping[str, Leaf], keys: Keys, kind: str) -> Column:
    """Look up a flattened column by path and type instead of by name; null if there is none."""
    names = [name for name, leaf in columns.items() if leaf.identity == (keys, kind)]
    return (
        column(names[0])
        if names
        else F.lit(None).cast(SCALAR_TYPES.get(kind, "string"))
    )


def count_values(columns: Sequence[str]) -> Column:
    """Count the non-null values across the given columns of a row."""
    null_flags = ", ".join(f"{quote_name(name)} IS NULL" for name in columns)
    return F.expr(
        f"size(array_remove(CAST(array({null_flags}) AS array<boolean>), true))"
    )


def filled_cells(leaves: Sequence[Leaf], get_label: Callable[[Leaf], str]) -> Column:
    """Build a generator that unpivots non-null columns into the ``sparse.explode_cells`` format.

    ``path`` is ``get_label(leaf)``. Adjacent columns of the same type are first batched into arrays,
    which keeps the generated code small for thousands of columns. A row of a wide table populates
    few of these blocks, and all-null blocks are skipped.
    """
    cell_type = f"struct<path:string,{sparse.CELL_FIELDS}>"
    empty_array = f"CAST(array() AS array<{cell_type}>)"
    blocks = (
        (kind, block)
        for kind in sorted({leaf.kind for leaf in leaves})
        for block in batched(
            (leaf for leaf in leaves if leaf.kind == kind), _COLUMNS_PER_BLOCK
        )
    )
    parts = [empty_array]
    for kind, block_leaves in blocks:
        values = ", ".join(quote_name(leaf.name) for leaf in block_leaves)
        labels = ", ".join(quote_text(get_label(leaf)) for leaf in block_leaves)
        typed_fields = ", ".join(
            "value" if name == kind else "NULL" for name in SCALAR_TYPES
        )
        cell = (
            f"CAST((array({labels})[place], '{kind}', {typed_fields}) AS {cell_type})"
        )
        cell_lambda = f"(value, place) -> IF(value IS NULL, NULL, {cell})"
        cells = f"filter(transform(array({values}), {cell_lambda}), cell -> cell IS NOT NULL)"
        parts.append(f"IF(coalesce({values}) IS NULL, {empty_array}, {cells})")
    return F.inline(F.expr(f"concat({', '.join(parts)})"))


class _FieldValues(NamedTuple):
    """The typed values of one field; ``value`` and ``key`` name the value and key columns of ``rows``."""

    rows: DataFrame
    value: str
    key: str
    field: Field
    keys: Keys = ()
    names: tuple[str, ...] = ()

    @property
    def has_maps(self) -> bool:
        return any(
            b.kind == "struct" and b.field.is_open for b in self.field.branches()
        )

    def mapped_leaves(self) -> Column:
        return sparse.leaves_of(sparse.mapped_nodes(self.value, self.field, self.keys))


def _explode_arrays(parents: _FieldValues) -> Iterator[_FieldValues]:
    for array in parents.field.leaves():
        if array.kind != "array" or array.field.has_open_elements:
            continue
        field = array.field.element or Field("val")
        values = F.expr(array.inside(parents.value))
        if array.field.element is None:
            values = F.transform(values, lambda _: F.lit(None).cast("string"))
        exploded_df = parents.rows.select(
            F.col(parents.key).alias("id"), F.posexplode(values).alias("index", "value")
        ).withColumn("key", F.concat_ws("/", "id", "index"))
        keys = (*parents.keys, *array.keys, None)
        names = (*parents.names, *array.names, field.name)
        yield (
            elements := _FieldValues(exploded_df, "value", "key", field, keys, names)
        )
        yield from _explode_arrays(elements)


def _flatten_values(
    values: _FieldValues, keep_exprs: Iterable[str], columns: Mapping[str, Leaf]
) -> DataFrame:
    leaf_exprs = [
        f"{_column_sql(leaf, leaf.inside(values.value), values.key)} AS {quote_name(name)}"
        for name, leaf in columns.items()
    ]
    if not values.has_maps:
        return values.rows.selectExpr(*keep_exprs, *leaf_exprs)
    cells = sparse.cells_of(values.mapped_leaves(), F.col(values.key))
    return values.rows.withColumn(SPARSE, cells).selectExpr(
        *keep_exprs, *leaf_exprs, SPARSE
    )


def _column_sql(leaf: Leaf, value: str, row_key: str) -> str:
    """Build SQL for a leaf column, replacing a non-null array with its row's join key."""
    return f"IF({value} IS NULL, NULL, {row_key})" if leaf.kind == "array" else value


def _kind_sql(value: str, field: Field) -> str:
    kind_expr = "'null'"
    for kind in sorted(field.kinds):
        typed = f"{value}.{quote_name(kind)}" if field.is_choice else value
        kind_expr = f"IF({typed} IS NULL, {kind_expr}, '{kind}')"
    return kind_expr
