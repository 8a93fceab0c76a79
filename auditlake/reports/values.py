"""Extract and search values at any nesting depth in flat records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.expressions import any_of, quote_name, quote_text
from auditlake.functions.json_values import (
    SCALAR_TYPES,
    has_path,
    get_string,
    get_value,
)
from auditlake.operators import sparse
from auditlake.operators.budget import ColumnBudget, discover_schema
from auditlake.operators.choice import resolve_choices
from auditlake.operators.nodes import parse_records, walk
from auditlake.operators.relational import ROW_KEY, filled_cells, root_table
from auditlake.operators.schema import Field
from auditlake.operators.sparse import SPARSE
from auditlake.sources.tables import read_text_table
from auditlake.workspace import stored

INDICATORS = ("203.0.113.77", "shared-artifacts", "données")

_LINE_KEY_COLUMNS = ("flat_key", "line_no")
_TEXT_KINDS = ("boolean", "long", "string")


def flat_cells(
    lines: DataFrame, keep: Sequence[str], budget: ColumnBudget = ColumnBudget()
) -> DataFrame:
    """Flatten the records into dot-separated columns and unpivot to one row per non-null scalar.

    Columns: ``keep``, ``column_name`` (the keys, joined by dots), ``kind``, ``text_value`` and,
    for doubles, ``double_value``. Values stored by path in the sparse column are also included.
    """
    schema = discover_schema(lines, budget, [*keep, SPARSE], nested=False)
    leaves = [leaf for leaf in schema.leaves() if leaf.kind in SCALAR_TYPES]
    extra_columns = [*keep, SPARSE] if schema.open_fields() else keep
    column_names = {leaf.identity: leaf.name for leaf in leaves}
    table = root_table(
        lines.withColumn(ROW_KEY, F.lit("")), schema, extra_columns, column_names
    )
    cells = table.select(*keep, filled_cells(leaves, lambda leaf: ".".join(leaf.keys)))
    if schema.open_fields():
        sparse_cells = sparse.explode_cells(table, *keep).filter(
            F.col("kind").isin(*SCALAR_TYPES)
        )
        cells = cells.union(
            sparse_cells.withColumn("path", sparse.unescape_path(F.col("path")))
        )
    return cells.select(
        *keep,
        F.col("path").alias("column_name"),
        "kind",
        F.coalesce(*(F.col(kind).cast("string") for kind in _TEXT_KINDS)).alias(
            "text_value"
        ),
        F.col("double").alias("double_value"),
    )


def choice_values(
    lines: DataFrame, keep: Sequence[str], budget: ColumnBudget = ColumnBudget()
) -> DataFrame:
    """Resolve choice (mixed-type) fields and return each of their values with its type branch.

    Columns: ``keep``, ``location`` (like ``a.b[2].c``), ``branch``, ``text_value`` and, for
    doubles, ``double_value``. All values are read from the typed records. Map values allow every
    branch, so a distributed aggregation finds the map paths that actually have mixed types.
    """
    column_names = ("location", "branch", "text_value", "double_value")
    schema = discover_schema(lines, budget)
    branches = F.expr(
        _non_null_branches_sql("record", schema, "CAST(NULL AS string)", 0)
    )
    records = resolve_choices(lines, schema)
    if not schema.open_fields():
        return records.select(*keep, F.inline(branches).alias(*column_names))

    map_nodes = sparse.expand_nodes(
        sparse.mapped_nodes("record", schema, into_arrays=True)
    )
    typed = stored(
        records.select(*keep, branches.alias("_branches"), map_nodes.alias("_mapped"))
    )
    nodes = typed.select(*keep, F.inline("_mapped")).select(
        *keep,
        "value",
        sparse.unescape_path(F.col("path")).alias("location"),
        F.regexp_replace("path", r"\[\d+]", "[]").alias("path"),
        sparse.kind_of(F.col("value")).alias("kind"),
    )
    nodes = nodes.filter(F.col("kind") != "null")
    choice_flags = nodes.groupBy("path").agg(
        (F.min("kind") != F.max("kind")).alias("is_choice")
    )
    map_values = nodes.join(stored(choice_flags.filter("is_choice")), "path", "semi")
    field_values = typed.select(*keep, F.inline("_branches").alias(*column_names))
    return field_values.union(
        map_values.select(*keep, "location", "kind", *_variant_value_columns())
    )


def _variant_value_columns() -> list[Column]:
    """Cast the ``value`` variant to string and double columns according to its ``kind``."""
    kind, value = F.col("kind"), F.col("value")
    return [
        F.when(kind.isin(*_TEXT_KINDS), value.cast("string")),
        F.when(kind == "double", value.cast("double")),
    ]


def _cell_struct_sql(value: str, kind: str, label: str) -> str:
    """Build SQL for a (label, kind, text, number) struct that is null if ``value`` is null."""
    text = f"CAST({value if kind in _TEXT_KINDS else 'NULL'} AS string)"
    number = value if kind == "double" else "CAST(NULL AS double)"
    fields = f"'label', {label}, 'kind', '{kind}', 'text', {text}, 'number', {number}"
    return f"IF({value} IS NULL, NULL, named_struct({fields}))"


def _non_null_cells_sql(cells: Sequence[str]) -> str:
    """Build SQL for an array of the non-null cells."""
    null_cell = _cell_struct_sql("CAST(NULL AS string)", "string", "''")
    return f"array_compact(array({', '.join(cells) or null_cell}))"


def _non_null_branches_sql(value: str, field: Field, location: str, depth: int) -> str:
    """Recursively build SQL for an array of the non-null choice branches in a typed value."""
    cells, nested = [], []
    for kind in sorted(field.kinds):
        branch_sql = f"{value}.{quote_name(kind)}" if field.is_choice else value
        if field.is_choice:
            cells.append(_cell_struct_sql(branch_sql, kind, location))
        if kind == "struct":
            for key, member in field.members.items():
                if member.holds_choice:
                    child_location = f"concat_ws('.', {location}, {quote_text(key)})"
                    member_sql = f"{branch_sql}.{quote_name(member.name)}"
                    nested.append(
                        _non_null_branches_sql(
                            member_sql, member, child_location, depth
                        )
                    )
        elif kind == "array" and field.element and field.element.holds_choice:
            element = f"element{depth}"
            index = f"index{depth}"
            child_location = f"{location} || '[' || {index} || ']'"
            body_sql = _non_null_branches_sql(
                element, field.element, child_location, depth + 1
            )
            flattened_sql = (
                f"flatten(transform({branch_sql}, ({element}, {index}) -> {body_sql}))"
            )
            nested.append(f"coalesce({flattened_sql}, array())")
    arrays = [_non_null_cells_sql(cells), *nested] if cells or not nested else nested
    return f"concat({', '.join(arrays)})"


def search_strings(
    lines: DataFrame, indicators: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Find string values at any depth that contain one of the ``indicators`` as a substring.

    Columns: ``keep``, ``location``, ``indicator`` and the record's ``event_id``. A line is parsed
    only if its raw text contains an indicator or an escape sequence that could encode one.
    """
    line = F.col("line")
    candidates = lines.filter(
        any_of(line.contains(text) for text in (*indicators, "\\"))
    )
    event_id = get_string(F.try_parse_json(line), "$.eventID").alias("event_id")
    unique_indicators = F.lit(list(dict.fromkeys(indicators))).cast("array<string>")
    matches = F.filter(
        unique_indicators, lambda indicator: F.col("text").contains(indicator)
    )
    return (
        walk(candidates.select(*keep, event_id, line), "location")
        .filter(F.col("kind") == "string")
        .withColumn("text", F.col("value").cast("string"))
        .select(*keep, "location", F.explode(matches).alias("indicator"), "event_id")
    )


def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten ``flat_lines`` into dot-separated columns and return one row per non-null cell."""
    return flat_cells(read_text_table(spark, data_dir, "flat_lines"), _LINE_KEY_COLUMNS)


def resolve_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values of mixed-type fields in ``flat_lines``, each with its type branch."""
    return choice_values(
        read_text_table(spark, data_dir, "flat_lines"), _LINE_KEY_COLUMNS
    )


def search_any_field(
    spark: SparkSession, data_dir: str, indicators: Sequence[str] = INDICATORS
) -> DataFrame:
    """Search ``flat_lines`` for indicators of compromise, including inside arrays."""
    return search_strings(
        read_text_table(spark, data_dir, "flat_lines"), indicators, _LINE_KEY_COLUMNS
    )


def has_nested_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag flat records that still contain the unwanted fields in camelCase, even as nulls."""
    record = F.col("record")
    version_path = "$.responseElements.version"
    return parse_records(read_text_table(spark, data_dir, "flat_lines")).select(
        *_LINE_KEY_COLUMNS,
        has_path(record, version_path).alias("has_version"),
        has_path(record, "$.requestParameters.maxItems").alias("has_max_items"),
        F.is_variant_null(get_value(record, version_path)).alias("version_is_null"),
    )
