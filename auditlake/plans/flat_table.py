"""A flat Parquet table with schema evolution: new fields and types never rewrite existing data."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from auditlake.functions.expressions import quote_name
from auditlake.functions.json_values import SCALAR_TYPES
from auditlake.operators.budget import ColumnBudget, extend_schema, mapped_keys
from auditlake.operators.census import find_fields
from auditlake.operators.relational import (
    ROW_KEY,
    count_values,
    find_column,
    root_table,
)
from auditlake.operators.schema import Field, Identity, Leaf, NameRegistry
from auditlake.operators.sparse import SPARSE, SPARSE_TYPE, count_cells, sparse_path
from auditlake.sources import catalog
from auditlake.sources.batches import (
    BATCH_ID,
    batch_path,
    list_batches,
    read_batches,
    write_batch,
)
from auditlake.sources.filesystem import VersionLog, exists

_LAYOUT_NOTE = "auditlake.layout"
_COLUMN_TYPES = {"boolean": BooleanType(), "double": DoubleType(), "long": LongType()}


@dataclass
class Layout:
    """The column layout of a flat table.

    Each stored column holds one value type at one path, and its name and type never change. If
    ``a`` holds numbers and later also strings, the strings go to a new stored column, and the
    published view exposes the original one as ``a.long``.

    bookkeeping: metadata columns that are not record fields, including ``_sparse``.
    stored_names: maps each ``Leaf.identity`` to its stored column name.
    """

    bookkeeping: StructType
    schema: Field
    stored_names: dict[Identity, str]

    @classmethod
    def empty(cls, bookkeeping: StructType) -> Layout:
        return cls(bookkeeping, Field.record(_reserved_names(bookkeeping)), {})

    @classmethod
    def uniting(cls, layouts: Sequence[Layout]) -> Layout:
        """Merge the columns of ``layouts``; earlier layouts take precedence on name collisions."""
        metadata_fields = {
            field.name: field for layout in layouts for field in layout.bookkeeping
        }
        merged = cls.empty(StructType(list(metadata_fields.values())))
        for layout in layouts:
            for keys, field in layout.schema.descendants():
                merged.schema.add(keys, field.kinds)
        merged.name_new_columns()
        return merged

    def leaves(self) -> list[Leaf]:
        """Return the stored leaves. A field is not stored until it has a non-null value."""
        return [leaf for leaf in self.schema.leaves() if leaf.kind != "null"]

    def admit(
        self,
        fields: DataFrame,
        budget: ColumnBudget,
        known_sparse_keys: DataFrame | None = None,
    ) -> None:
        """Extend the layout with the output of ``find_fields``; see ``budget.extend_schema``."""
        extend_schema(
            self.schema, fields, budget, nested=False, mapped=known_sparse_keys
        )
        if self.schema.open_fields() and not self.has_sparse:
            self.bookkeeping.add(SPARSE, DataType.fromDDL(SPARSE_TYPE))
        self.name_new_columns()

    def name_new_columns(self) -> None:
        registry = NameRegistry(
            [*_reserved_names(self.bookkeeping), *self.stored_names.values()]
        )
        for leaf in self.leaves():
            if leaf.identity not in self.stored_names:
                self.stored_names[leaf.identity] = registry.claim(leaf.name)

    def stored_schema(self) -> StructType:
        """Return the physical schema of the Parquet files."""
        fields = [
            StructField(name, _COLUMN_TYPES.get(kind, StringType()))
            for (_, kind), name in self.stored_names.items()
        ]
        return StructType(self.bookkeeping.fields + fields)

    def published_columns(self) -> list[str]:
        """Return SQL expressions that alias the stored columns to their current published names."""
        columns = [quote_name(name) for name in (*self.bookkeeping.names, BATCH_ID)]
        for leaf in self.schema.leaves():
            stored_name = self.stored_names.get(leaf.identity)
            expr = (
                "CAST(NULL AS string)"
                if stored_name is None
                else quote_name(stored_name)
            )
            columns.append(f"{expr} AS {quote_name(leaf.name)}")
        return columns

    def value(self, path: str, kind: str = "string") -> Column:
        """Return the published value of type ``kind`` at a dotted path, or null if absent."""
        keys = tuple(path.split("."))
        column_value = find_column(
            {leaf.name: leaf for leaf in self.leaves()}, keys, kind
        )
        if not self.has_sparse:
            return column_value
        entry = F.try_element_at(SPARSE, F.lit(sparse_path(keys)))
        sparse_value = entry[kind if kind in SCALAR_TYPES else "string"]
        return F.coalesce(column_value, F.when(entry["kind"] == kind, sparse_value))

    def n_values(self) -> Column:
        """Count the strings, numbers and booleans in a published row."""
        n_column_values = count_values(
            [leaf.name for leaf in self.leaves() if leaf.kind != "array"]
        )
        return n_column_values + count_cells() if self.has_sparse else n_column_values

    @property
    def has_sparse(self) -> bool:
        """Whether the layout includes the ``_sparse`` map, which stores values by path."""
        return SPARSE in self.bookkeeping.names

    def to_json(self) -> dict:
        columns = [
            [list(keys), kind, name] for (keys, kind), name in self.stored_names.items()
        ]
        return {
            "bookkeeping": self.bookkeeping.jsonValue(),
            "fields": self.schema.to_json(),
            "columns": columns,
        }

    @classmethod
    def of_files(cls, schema: StructType) -> Layout | None:
        """Read the layout from a flat table's Parquet metadata; return None for other files."""
        layout_json = (
            schema[ROW_KEY].metadata.get(_LAYOUT_NOTE)
            if ROW_KEY in schema.names
            else None
        )
        return cls.from_json(json.loads(layout_json)) if layout_json else None

    @classmethod
    def from_json(cls, document: dict) -> Layout:
        bookkeeping = StructType.fromJson(document["bookkeeping"])
        schema = Field.from_json(document["fields"], _reserved_names(bookkeeping))
        stored_names = {
            (tuple(keys), kind): name for keys, kind, name in document["columns"]
        }
        return cls(bookkeeping, schema, stored_names)


def _reserved_names(bookkeeping: StructType) -> list[str]:
    return [*bookkeeping.names, BATCH_ID, SPARSE]


class FlatTable:
    """Flattened records in ``<folder>/batch_id=<id>/``, with their layout in ``_layout/``.

    The table stores the root of each record, with each array replaced by a key. Every field gets a
    column, except for rare keys that ``budget`` routes to the typed map ``_sparse``.

    The folder is plain Parquet: a column has the same name and type in every file that contains
    it, and the files contain exactly the rows of the table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, budget: ColumnBudget = ColumnBudget()
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._budget = budget
        self._layouts = VersionLog(spark, f"{folder}/_layout")
        self._mapped_keys = f"{folder}/_layout/mapped_keys"

    def layout(self) -> Layout:
        """Load the latest version of the layout."""
        _, document = self._layouts.last()
        if document is None:
            raise FileNotFoundError(f"Nothing has been written to {self.folder}.")
        return Layout.from_json(document)

    def batches(self) -> list[str]:
        """Return the IDs of all written batches, including empty ones."""
        return list_batches(self.spark, self.folder)

    def exists(self) -> bool:
        return self._layouts.has(0)

    def create(self, lines: DataFrame) -> None:
        """Create an empty table with the metadata columns of ``lines``, if it does not exist."""
        if not self.exists():
            self._layouts.add(0, Layout.empty(metadata_schema(lines)).to_json())

    def append(self, lines: DataFrame, batch_id: str) -> None:
        """Append the lines that are JSON objects as one batch. Reusing an ID overwrites that batch.

        ``lines`` must have ``line`` and ``_row_key``; its other columns are stored unchanged.
        """
        write_batch(self.prepare(lines), self.folder, batch_id)

    def prepare(self, lines: DataFrame) -> DataFrame:
        """Extend the layout with the fields of ``lines`` and return the flattened rows.

        Layout changes are additive, so saving them before the rows is safe even if the job fails.
        """
        self.create(lines)
        version, document = self._layouts.last()
        layout = Layout.from_json(document)
        expected = {f.name: f.dataType for f in layout.bookkeeping if f.name != SPARSE}
        if {f.name: f.dataType for f in metadata_schema(lines)} != expected:
            raise ValueError(
                f"Lines for {self.folder} must come with the columns {expected}."
            )
        fields = find_fields(lines, into_arrays=False)
        known_sparse_keys = None
        if exists(self.spark, self._mapped_keys):
            known_sparse_keys = self.spark.read.schema("keys array<string>").parquet(
                self._mapped_keys
            )
        layout.admit(fields, self._budget, known_sparse_keys)
        if layout.has_sparse:
            keys = mapped_keys(fields, layout.schema)
            new_keys = (
                keys
                if known_sparse_keys is None
                else keys.join(known_sparse_keys, "keys", "anti")
            )
            new_keys.write.parquet(self._mapped_keys, mode="append")
        if layout.to_json() != document:
            self._layouts.add(version + 1, layout.to_json())
        return flatten_lines(lines, layout)

    def read(self) -> DataFrame:
        """Read all rows, using the published column names."""
        layout = self.layout()
        df = read_batches(self.spark, self.folder, layout.stored_schema())
        return df.selectExpr(*layout.published_columns())

    def register(self, name: str, new_batch_id: str | None = None) -> None:
        """Create or update a plain Parquet table over the folder, with the stored columns.

        Pass ``new_batch_id`` to skip partition discovery if that batch is the only change since
        the last call.
        """
        fields = self.layout().stored_schema().add(BATCH_ID, StringType()).fields
        is_new = catalog.ensure_table(self.spark, name, self.folder, fields, [BATCH_ID])
        if is_new or new_batch_id is None:
            self.spark.catalog.recoverPartitions(name)
        elif exists(self.spark, batch_path(self.folder, new_batch_id)):
            catalog.add_partitions(self.spark, name, BATCH_ID, [new_batch_id])

    def publish(self, name: str, new_batch_id: str | None = None) -> None:
        """Create or update the view ``name`` and its underlying table ``<name>_stored``."""
        self.register(f"{name}_stored", new_batch_id)
        columns = ", ".join(self.layout().published_columns())
        catalog.replace_view(self.spark, name, f"SELECT {columns} FROM {name}_stored")


def metadata_schema(lines: DataFrame) -> StructType:
    """Return the schema of the metadata columns, which are all columns except ``line``."""
    if ROW_KEY not in lines.columns:
        raise ValueError(
            f"The lines need a {ROW_KEY} column; see relational.with_row_key."
        )
    return StructType(
        [StructField(f.name, f.dataType) for f in lines.schema if f.name != "line"]
    )


def flatten_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Flatten ``lines`` into the stored columns of a layout that already covers their fields.

    The lines are rebalanced first, to split large source files across tasks and compact small ones
    into reasonably sized Parquet files. The layout is embedded in the Parquet footers, so each
    file is self-describing.
    """
    lines = lines.hint("rebalance")
    df = root_table(lines, layout.schema, layout.bookkeeping.names, layout.stored_names)
    return df.withMetadata(ROW_KEY, {_LAYOUT_NOTE: json.dumps(layout.to_json())})
