"""Profile the fields and value types in a set of JSON records.

Records are first reduced to their shapes and counted, which benefits from map-side aggregation.
Only the distinct shapes are parsed and flattened, so profiling costs little more than one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.json_text import shape_of
from auditlake.operators.nodes import max_nesting_depth, walk
from auditlake.workspace import (
    checkpointed,
    materialize_with_metric,
    default_num_partitions,
)


class Shapes:
    """The distinct shapes of ``line`` within each ``by`` group, computed eagerly.

    ``rows`` contains the ``by`` columns, the shape as ``line``, a ``shape_id``, and the count
    (``weight``) and ``aggregates`` of the lines with that shape.
    """

    def __init__(
        self,
        lines: DataFrame,
        by: Sequence[Column | str] = (),
        aggregates: Sequence[Column] = (),
    ) -> None:
        shapes = (
            lines.groupBy(*by, shape_of(F.col("line")).alias("line"))
            .agg(F.count("*").alias("weight"), *aggregates)
            # Shapes are small but expensive to flatten; without this they would run in one task.
            .repartition(default_num_partitions(lines.sparkSession))
            .withColumn("shape_id", F.monotonically_increasing_id())
        )
        self.rows, self._depth = materialize_with_metric(
            checkpointed, shapes, max_nesting_depth()
        )

    def walk(self, path_column: str = "path", into_arrays: bool = True) -> DataFrame:
        """Apply ``nodes.walk`` to the shapes. Each output row represents ``weight`` values."""
        return walk(self.rows, path_column, into_arrays, self._depth)


def profile_paths(lines: DataFrame) -> DataFrame:
    """Count values (``n_values``) and records (``n_records``) per ``path`` and ``kind``."""
    counts_per_shape = (
        Shapes(lines).walk().groupBy("path", "kind", "shape_id", "weight").count()
    )
    return counts_per_shape.groupBy("path", "kind").agg(
        F.sum(F.col("count") * F.col("weight")).alias("n_values"),
        F.sum("weight").alias("n_records"),
    )


def find_fields(lines: DataFrame, into_arrays: bool = True) -> DataFrame:
    """Return one row per field with ``keys``, sorted ``kinds``, ``n_values`` and ``n_objects``."""
    nodes = Shapes(lines).walk("keys", into_arrays)
    return nodes.groupBy("keys").agg(
        F.sort_array(F.collect_set("kind")).alias("kinds"),
        F.sum("weight").alias("n_values"),
        F.sum(F.when(F.col("kind") == "struct", F.col("weight")).otherwise(0)).alias(
            "n_objects"
        ),
    )


def describe_types(fields: DataFrame) -> DataFrame:
    """Return the full ``data_type`` of each top-level ``column_name`` in ``find_fields`` output.

    For example, ``choice<array<null>,long,struct<a:string>>``. Each field emits three fragments:
    before its array elements, between the elements and its struct members, and after the members.
    Sorting the fragments by path nests them correctly, so one aggregation handles any depth.
    """
    kinds = F.array_remove("kinds", "null")
    key = F.element_at("keys", -1)
    is_member = (F.size("keys") > 1) & key.isNotNull()
    is_choice = F.size(kinds) > 1
    is_array = F.array_contains(kinds, "array")
    is_struct = F.array_contains(kinds, "struct")
    sort_key = F.transform(
        "keys", lambda segment: F.coalesce(F.concat(F.lit("3"), segment), F.lit("1"))
    )

    def build_fragment(
        sort_suffix: str, role: Column, *parts: tuple[Column, Column | str]
    ) -> Column:
        text = F.concat_ws("", *(F.when(*part) for part in parts)).alias("text")
        return F.struct(
            F.array_append(sort_key, sort_suffix).alias("way"), role.alias("role"), text
        )

    alternatives = F.regexp_replace(F.array_join(kinds, ","), "^array", ">")
    fragments = F.array(
        build_fragment(
            "0",
            F.lit("start"),
            (is_member, F.concat(key, F.lit(":"))),
            (is_choice, "choice<"),
            (is_array, "array<"),
        ),
        build_fragment(
            "2",
            F.when(is_array, "end of array").otherwise("middle"),
            (F.size(kinds) == 0, "null"),
            (F.size(kinds) > 0, alternatives),
            (is_struct, "<"),
        ),
        build_fragment("4", F.lit("end"), (is_struct, ">"), (is_choice, ">")),
    )

    def render_fragment(fragment: Column, position: Column) -> Column:
        role = fragment["role"]
        prev_role = F.get("pieces", position - 1)["role"]
        is_sibling = (prev_role == "end") & (role == "start")
        has_no_elements = (prev_role == "start") & (role == "end of array")
        return F.concat_ws(
            "", F.when(is_sibling, ",").when(has_no_elements, "null"), fragment.text
        )

    return (
        fields.select(
            F.col("keys")[0].alias("column_name"), F.explode(fragments).alias("piece")
        )
        .groupBy("column_name")
        .agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
        .select(
            "column_name",
            F.array_join(F.transform("pieces", render_fragment), "").alias("data_type"),
        )
    )
