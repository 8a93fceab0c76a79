"""Schema discovery, field profiling and schema drift detection for flat records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake.functions.json_text import ascii_lower
from auditlake.functions.json_values import is_json, get_members, starts_like_object
from auditlake.operators.census import Shapes, profile_paths
from auditlake.operators.nodes import parse_records, path_text
from auditlake.sources.tables import read_table, read_text_table
from auditlake.workspace import checkpointed, materialize_with_metric

_HASH_RANGE = 1 << 53


def profile_fields(lines: DataFrame) -> DataFrame:
    """Run ``profile_paths`` and flag paths with multiple non-null types as ``is_choice``."""
    n_types = F.count_if(F.col("kind") != "null").over(Window.partitionBy("path"))
    return profile_paths(lines).withColumn("is_choice", n_types > 1)


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Summarize the ``written_at`` dates on which each path and type was observed.

    ``change`` is ``initial`` if the pair was present on the first day, ``new_type`` for a new type
    at an existing path, and ``new_field`` otherwise. ``gone`` flags pairs absent on the last day.
    """
    shapes = Shapes(lines, by=[F.col("written_at").cast("date").alias("day")])
    start_date, end_date = (
        parse_records(shapes.rows).agg(F.min("day"), F.max("day")).first()
    )
    first_day = F.col("first_day")
    change_type = (
        F.when(first_day == F.lit(start_date), "initial")
        .when(first_day > F.min(first_day).over(Window.partitionBy("path")), "new_type")
        .otherwise("new_field")
    )
    return (
        shapes.walk()
        .filter(F.col("kind") != "null")
        .groupBy("path", "kind")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count_distinct("day").cast("int").alias("n_days"),
        )
        .withColumns(
            {"change": change_type, "gone": F.col("last_day") < F.lit(end_date)}
        )
    )


def find_case_collisions(lines: DataFrame) -> DataFrame:
    """Find sibling keys that differ only by ASCII case and assign each a distinct column key.

    The first-seen spelling keeps its name; the others are suffixed with ``~2``, ``~3`` and so on.
    """
    keys = F.col("keys")
    fields = (
        Shapes(lines, aggregates=[F.min("written_at").alias("first_seen")])
        .walk("keys")
        .groupBy(keys)
        .agg(F.sum("weight").alias("n_values"), F.min("first_seen").alias("first_seen"))
        .select(
            path_text(F.slice(keys, 1, F.size(keys) - 1)).alias("parent_path"),
            F.element_at(keys, -1).alias("field"),
            "n_values",
            "first_seen",
        )
        .filter(F.col("field").isNotNull())
    )
    collision_window = Window.partitionBy("parent_path", ascii_lower(F.col("field")))
    rank = F.row_number().over(collision_window.orderBy("first_seen", "field"))
    column_key = F.concat_ws("~", "field", F.nullif(F.col("rank"), F.lit(1)))
    return (
        fields.withColumns(
            {"rank": rank, "n_spellings": F.count("*").over(collision_window)}
        )
        .filter(F.col("n_spellings") > 1)
        .select(*fields.columns, column_key.alias("column_key"))
    )


def profile_objects(
    lines: DataFrame, min_keys: int = 20, max_share: float = 0.5
) -> DataFrame:
    """Profile key cardinality and frequency for the JSON objects at each path.

    A path is ``map_like`` (has dynamic keys) if it has at least ``min_keys`` distinct keys, no key
    appears in more than ``max_share`` of its objects, and all non-null values are strings.
    """
    weight = F.col("weight")
    is_non_string = ~F.schema_of_variant("member").isin("STRING", "VOID")
    key_stats = (
        Shapes(lines)
        .walk()
        .filter(F.col("kind") == "struct")
        .select(
            "path",
            weight,
            F.posexplode_outer(get_members(F.col("value"))).alias(
                "nth", "key", "member"
            ),
        )
        .groupBy("path", "key")
        .agg(
            F.sum(F.when(F.coalesce("nth", F.lit(0)) == 0, weight)).alias("n_opened"),
            F.sum(F.when(F.col("key").isNotNull(), weight).otherwise(0)).alias(
                "n_uses"
            ),
            F.coalesce(F.max("nth") + 1, F.lit(0)).alias("max_keys"),
            F.count_if(is_non_string).alias("n_other_kinds"),
        )
    )
    n_keys = F.count("key")
    top_key_share = F.max("n_uses") / F.sum("n_opened")
    return key_stats.groupBy("path").agg(
        F.sum("n_opened").alias("n_objects"),
        n_keys.alias("n_keys"),
        F.max("max_keys").alias("max_keys"),
        top_key_share.alias("top_key_share"),
        (
            (n_keys >= min_keys)
            & (top_key_share <= max_share)
            & (F.sum("n_other_kinds") == 0)
        ).alias("map_like"),
    )


def sample_records(
    lines: DataFrame, size: int, key_cols: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return a deterministic uniform sample of the JSON object lines, and its row count.

    Selects the records with the lowest hashes of ``key_cols``. Lines above a hash threshold are
    filtered out during the scan, before parsing, so only about ``size`` rows are sorted.
    """
    line = F.col("line")
    key_hash = F.pmod(F.xxhash64(*key_cols), F.lit(_HASH_RANGE))
    fraction = (1.25 * size + 100) / max(lines.count(), 1)
    while True:
        candidates = lines.filter(
            (key_hash < F.lit(min(fraction, 1.0) * _HASH_RANGE))
            & starts_like_object(line)
            & is_json(line)
        )
        sample = candidates.orderBy(key_hash, *key_cols).limit(size)
        sample, n_sampled = materialize_with_metric(checkpointed, sample, F.count("*"))
        if n_sampled == size or fraction >= 1:
            return sample, n_sampled
        fraction *= 4


def profile_sampled_fields(lines: DataFrame, size: int = 10_000) -> DataFrame:
    """Estimate from a sample the fraction of records containing each path and non-null type."""
    sample, n_sampled = sample_records(lines, size, ["flat_key", "line_no"])
    return (
        profile_paths(sample)
        .filter(F.col("kind") != "null")
        .select(
            "path",
            "kind",
            (F.col("n_records") / max(n_sampled, 1)).alias("est_share"),
            F.lit(n_sampled).cast("long").alias("n_sampled"),
        )
    )


def discover_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every JSON path in the flat records with its observed types."""
    return profile_fields(read_text_table(spark, data_dir, "flat_lines"))


def sampled_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report common JSON paths and types from a sample of 10,000 flat records."""
    return profile_sampled_fields(read_table(spark, data_dir, "flat_lines"))


def schema_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each field and type was first and last seen in the flat records."""
    return detect_schema_drift(read_text_table(spark, data_dir, "flat_lines"))


def case_colliding_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields in the flat records that would collide in a case-insensitive catalog."""
    return find_case_collisions(read_text_table(spark, data_dir, "flat_lines"))


def map_like_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag objects in the flat records whose dynamic keys would cause unbounded column growth."""
    return profile_objects(read_text_table(spark, data_dir, "flat_lines"))
