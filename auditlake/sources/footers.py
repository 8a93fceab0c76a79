"""Discover the schema of every batch in a Parquet folder, in parallel on the executors.

Executors list the files and read the footers of new or rewritten batches only. Batches with the
same footer schemas share a *layout*, and only distinct layouts are collected to the driver.
"""

from __future__ import annotations

import hashlib
import sys
from dataclasses import dataclass

import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auditlake.functions.keys import get_parent_folder
from auditlake.sources.filesystem import VersionLog, escape_glob, qualify_path
from auditlake.sources.objects import ObjectStore, list_objects, map_objects
from auditlake.sources.snapshots import SnapshotTable
from auditlake.workspace import (
    checkpointed,
    run_concurrently,
    materialize_with_metric,
    default_num_partitions,
)

# Footer metadata key under which Spark stores its schema, including column metadata.
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"


@dataclass(frozen=True)
class BatchSchemas:
    """The batches of a folder and their schemas. A batch is any subfolder directly holding files.

    batches: the relative path of each ``batch`` and its ``layout`` id.
    schemas: the schema of each layout, ordered by the layout's first batch.
    sizes: the number of batches per layout.
    """

    batches: DataFrame
    schemas: dict[str, StructType]
    sizes: dict[str, int]


def discover_batch_schemas(
    spark: SparkSession, folder: str, cache_dir: str
) -> BatchSchemas:
    """Discover the layouts of the batches in ``folder``, caching the results in ``cache_dir``.

    A batch is considered unchanged if its file names, sizes and modification times are the same.
    If no batch was changed, added or removed, no data file is opened and nothing is written.
    """
    batch_cache = SnapshotTable(spark, f"{cache_dir}/batches")
    schema_log = VersionLog(spark, cache_dir)
    version, schemas = schema_log.latest()
    schemas = schemas or {}

    files = list_objects(spark, folder, skip_hidden=True).filter(F.col("size") > 0)
    files = files.withColumn("batch", get_parent_folder(F.col("object_key")))
    batch_fingerprint = F.bit_xor(
        F.xxhash64("object_key", "size", "delivered_at")
    ).alias("stamp")
    batches = files.groupBy("batch").agg(
        batch_fingerprint, F.lit(True).alias("is_there")
    )
    if batch_cache.version < 0:
        batches = batches.withColumn("layout", F.lit(None).cast("string"))
    else:
        cached_batches = batch_cache.read().filter(F.col("layout").isin(*schemas))
        batches = batches.join(cached_batches, ["batch", "stamp"], "full")
    is_uncached = F.col("layout").isNull()
    change_metric = F.count_if(is_uncached | F.col("is_there").isNull())
    batches, n_changes = materialize_with_metric(checkpointed, batches, change_metric)
    batches = batches.filter("is_there").drop("is_there")

    if n_changes:
        uncached_batches = batches.filter(is_uncached).drop("layout")
        scanned_batches = checkpointed(
            _read_footers(files.join(uncached_batches, "batch"), folder)
        )
        samples = (
            scanned_batches.groupBy("layout")
            .agg(F.min("samples").alias("samples"))
            .collect()
        )
        new_layouts = [layout for layout in samples if layout["layout"] not in schemas]
        schemas |= dict(
            run_concurrently(
                spark,
                lambda layout: _read_merged_schema(spark, folder, layout),
                new_layouts,
            )
        )
        batches = batches.filter(~is_uncached).unionByName(
            scanned_batches.drop("samples")
        )

    layout_stats = batches.groupBy("layout").agg(F.min("batch"), F.count("*")).collect()
    batch_counts = {
        layout: count
        for layout, _, count in sorted(layout_stats, key=lambda row: row[1])
    }
    if n_changes:
        schema_log.add(
            version + 1, {layout: schemas[layout] for layout in batch_counts}
        )
        batch_cache.write(batches.hint("rebalance"))
    return BatchSchemas(
        batches,
        {key: StructType.fromJson(schemas[key]) for key in batch_counts},
        batch_counts,
    )


def _read_footers(files: DataFrame, folder: str) -> DataFrame:
    """Return each batch's ``layout`` id and ``samples``, one file per distinct footer schema."""
    spark = files.sparkSession
    store = ObjectStore(qualify_path(spark, folder))

    def hash_footer_schema(key: str) -> tuple[str]:
        with store.open(key) as file:
            try:
                footer = pq.read_metadata(file)
            except ValueError as error:
                raise ValueError(f"{key} in {folder} is no Parquet file.") from error
        # Skip the first line of the schema string, which is the Python object's repr.
        parquet_schema = str(footer.schema).partition("\n")[2].encode()
        spark_schema = (footer.metadata or {}).get(_SPARK_SCHEMA_KEY, b"")
        return (hashlib.sha256(parquet_schema + spark_schema).hexdigest(),)

    repartitioned_files = files.repartition(default_num_partitions(spark), "object_key")
    footer_hashes = F.array_join(F.sort_array(F.collect_list("footer")), "")
    return (
        map_objects(
            repartitioned_files, hash_footer_schema, ["object_key"], "footer string"
        )
        .groupBy("batch", "stamp", "footer")
        .agg(F.min("object_key").alias("sample"))
        .groupBy("batch", "stamp")
        .agg(
            F.sha2(footer_hashes, 256).alias("layout"),
            F.collect_list("sample").alias("samples"),
        )
    )


def _read_merged_schema(
    spark: SparkSession, folder: str, layout: Row
) -> tuple[str, dict]:
    paths = [escape_glob(f"{folder}/{key}") for key in layout["samples"]]
    return (
        layout["layout"],
        spark.read.parquet(*paths, mergeSchema=True).schema.jsonValue(),
    )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
