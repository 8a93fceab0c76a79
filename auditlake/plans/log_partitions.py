"""Query the raw log bucket in place, as a table partitioned by account, region and day.

A crawl lists the bucket on the executors, discovers partitions from the paths alone, and publishes
them as the catalog table ``<name>_partitions``. The records are exposed as a view that scans this
table, lists each partition's folder and reads its files. Spark pushes filters on account, region
or day down below the listing, so a query accesses only the matching folders.

Spark's file readers are unsuitable here: they skip some file names, fail on others and cannot
detect gzip data without its extension. The view uses Python UDFs instead, and is therefore
session-scoped; ``open_log_table`` registers it in another session without a new crawl.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.json_values import (
    get_elements,
    is_object,
    parse_object,
    get_string,
)
from auditlake.functions.keys import LogKeys, get_parent_folder
from auditlake.operators.envelopes import RECORDS_KEY, explode_lines
from auditlake.sources import catalog
from auditlake.sources.filesystem import qualify_path
from auditlake.sources.objects import list_folder_keys, list_objects, read_object_text
from auditlake.workspace import default_num_partitions

PARTITION = ["account_id", "region", "day"]

# Matches the part of a partitioned file's object key that follows the prefix.
_PARTITION_PATTERN = (
    r"([0-9]{12})/Trail/([^/]+)/((?!0000)[0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]+\z"
)


def crawl_log_bucket(
    spark: SparkSession, bucket: str, name: str, prefix: str = LogKeys().prefix
) -> str:
    """Publish the bucket's partitions, and return the view name from ``open_log_table``.

    ``<name>_partitions`` has ``account_id``, ``region``, ``day``, ``bucket``, ``folder``,
    ``n_files``, ``n_bytes`` and ``first_crawl``, the number of the crawl that first discovered the
    partition. No log files are opened. Files outside any partition are ignored.
    """
    key = F.col("object_key")
    pattern = rf"\A{re.escape(prefix)}{_PARTITION_PATTERN}"
    account_id, region, date = (
        F.regexp_extract(key, pattern, group) for group in (1, 2, 3)
    )
    day = F.replace(date, F.lit("/"), F.lit("-")).try_cast("date")
    partitions = (
        list_objects(spark, bucket, prefix)
        .select(
            account_id,
            region,
            day,
            F.lit(qualify_path(spark, bucket)),
            get_parent_folder(key),
            "size",
        )
        .toDF(*PARTITION, "bucket", "folder", "size")
        .filter(F.col("day").isNotNull())
        .groupBy(*PARTITION, "bucket", "folder")
        .agg(F.count("*").alias("n_files"), F.sum("size").alias("n_bytes"))
    )
    table = f"{name}_partitions"
    first_crawl = F.lit(catalog.table_version(spark, table) + 1)
    if spark.catalog.tableExists(table):
        existing_partitions = spark.table(table).select(*PARTITION, "first_crawl")
        partitions = partitions.join(existing_partitions, PARTITION, "left")
        first_crawl = F.coalesce("first_crawl", first_crawl)
    catalog.overwrite_table(table, partitions.withColumn("first_crawl", first_crawl))
    return open_log_table(spark, name)


def open_log_table(spark: SparkSession, name: str) -> str:
    """Register a crawled bucket's records as a temporary view under the unqualified ``name``.

    The view has the partition columns, ``object_key``, ``line_no``, ``record_pos`` and the raw
    ``record`` as a variant, queryable as ``record:eventName::string``. New files in known
    partitions are visible immediately. Corrupt files, lines that are not envelopes and elements
    that are not objects are skipped.
    """
    object_key = F.explode(list_folder_keys(F.col("bucket"), F.col("folder"))).alias(
        "object_key"
    )
    body = read_object_text(F.col("bucket"), F.col("object_key")).alias("body")
    files = (
        spark.table(f"{name}_partitions")
        .repartition(default_num_partitions(spark), "folder")
        .select(*PARTITION, "bucket", object_key)
        # Spread the files of large partitions across tasks to avoid skew.
        .repartition(default_num_partitions(spark), "object_key")
        .select(*PARTITION, "object_key", body)
    )
    elements = get_elements(parse_object(F.col("line")), f"$.{RECORDS_KEY}")
    records = explode_lines(files).select(
        "*", F.posexplode(elements).alias("record_pos", "record")
    )
    view = name.rpartition(".")[2]
    records.filter(is_object(F.col("record"))).drop("line").createOrReplaceTempView(
        view
    )
    return view


def partition_totals(spark: SparkSession, name: str) -> DataFrame:
    """Return each partition's ``first_crawl`` and its file, record and error record counts."""
    error_code = get_string(F.col("record"), "$.errorCode")
    counts = (
        spark.table(open_log_table(spark, name))
        .groupBy(*PARTITION)
        .agg(F.count("*").alias("n_records"), F.count(error_code).alias("n_errors"))
    )
    partitions = spark.table(f"{name}_partitions").select(
        *PARTITION, "first_crawl", "n_files"
    )
    return partitions.join(counts, PARTITION, "left").fillna(0)
