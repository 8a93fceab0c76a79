"""Check log files and their digests for tampering.

A digest lists the SHA-256 hashes of one period's log files and of the previous digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.expressions import once
from auditlake.functions.json_values import get_elements, parse_object, get_string
from auditlake.functions.keys import LogKeys
from auditlake.operators.graphs import find_roots
from auditlake.sources.tables import read_table
from auditlake.workspace import stored


def check_file_integrity(files: DataFrame, digests: DataFrame) -> DataFrame:
    """Return the integrity status and digest count of each stored or listed log file.

    ``status`` is the first of ``deleted``, ``unlisted``, ``unreadable`` and ``modified`` that
    applies, otherwise ``valid``. Bodies are hashed during the scan, so only hashes are shuffled.
    """
    listing = F.col("listing")
    expected_hashes = (
        digests.select(
            "digest_key",
            F.explode(get_elements(parse_object(F.col("body")), "$.logFiles")).alias(
                "listing"
            ),
        )
        .select(
            "digest_key",
            get_string(listing, "$.object").alias("object_key"),
            F.lower(get_string(listing, "$.hashValue")).alias("claimed"),
        )
        .dropna()
        .groupBy("object_key")
        .agg(
            F.count_distinct("digest_key").alias("n_digests"),
            F.min("claimed").alias("least_claim"),
            F.max("claimed").alias("greatest_claim"),
        )
    )
    actual_hashes = files.select(
        "object_key", _body_sha256().alias("actual"), F.lit(True).alias("stored")
    )
    actual = F.col("actual")
    n_digests = F.col("n_digests")
    status = (
        F.when(F.col("stored").isNull(), "deleted")
        .when(n_digests.isNull(), "unlisted")
        .when(actual.isNull(), "unreadable")
        .when(
            (F.col("least_claim") == actual) & (F.col("greatest_claim") == actual),
            "valid",
        )
        .otherwise("modified")
    )
    return (
        actual_hashes.join(expected_hashes, "object_key", "full")
        .filter(n_digests.isNotNull() | LogKeys().match(F.col("object_key")))
        .select(
            "object_key",
            status.alias("status"),
            F.coalesce(n_digests, F.lit(0)).alias("n_digests"),
        )
    )


def check_chain_integrity(digests: DataFrame) -> DataFrame:
    """Validate each digest's link to its predecessor and trace how far back the chain is valid.

    ``link`` is ``malformed``, ``start``, ``missing``, ``mismatch`` or ``ok``. Following the chain
    backwards, ``anchor_key`` is the first digest whose link is not ``ok`` and ``depth`` is the
    number of links to it. The chain is ``intact`` if that digest's link is ``start``.
    """
    digest = F.col("digest")
    previous_key = F.col("previous_key")
    parsed = stored(
        digests.withColumn("digest", once(parse_object(F.col("body")))).select(
            "digest_key",
            _body_sha256().alias("actual"),
            digest.isNull().alias("is_malformed"),
            get_string(digest, "$.previousDigestObject").alias("previous_key"),
            F.lower(get_string(digest, "$.previousDigestHashValue")).alias("claimed"),
        )
    )
    predecessors = parsed.select("digest_key", "actual").toDF(
        "previous_key", "previous_hash"
    )
    link = (
        F.when(F.col("is_malformed"), "malformed")
        .when(previous_key.isNull(), "start")
        .when(F.col("previous_hash").isNull(), "missing")
        .when(F.col("claimed") == F.col("previous_hash"), "ok")
        .otherwise("mismatch")
    )
    links = stored(
        parsed.join(predecessors, "previous_key", "left").select(
            "digest_key",
            link.alias("link"),
            F.when(link == "ok", previous_key).alias("parent"),
        )
    )
    roots = find_roots(links.select(F.col("digest_key").alias("node"), "parent"))
    anchors = links.filter(F.col("link") != "ok").select(
        F.col("digest_key").alias("anchor_key"),
        (F.col("link") == "start").alias("intact"),
    )
    return (
        links.join(roots.toDF("digest_key", "anchor_key", "depth"), "digest_key")
        .join(anchors, "anchor_key")
        .select(
            "digest_key", "link", "anchor_key", F.col("depth").cast("int"), "intact"
        )
    )


def _body_sha256() -> Column:
    return F.sha2("body", 256)


def verify_log_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify log files against their digests, flagging modified, deleted and unlisted files."""
    files = read_table(spark, data_dir, "log_files")
    return check_file_integrity(files, read_table(spark, data_dir, "digest_files"))


def walk_digest_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far back each digest's hash chain is valid."""
    return check_chain_integrity(read_table(spark, data_dir, "digest_files"))
