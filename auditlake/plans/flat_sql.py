"""Query flat files in place with SQL, using the typed view published by a crawl."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from auditlake.operators.choice import typed_path, typed_select
from auditlake.operators.schema import Field
from auditlake.plans.crawl import FILE_DAY, crawl_flat_folder, fetch_lines, view_schema


def query_flat_files(
    spark: SparkSession, folder: str, name: str, sql: str
) -> DataFrame:
    """Crawl the flat files under ``folder`` as the view ``name``, and run ``sql`` against it."""
    crawl_flat_folder(spark, folder, name)
    return query_crawled(spark, name, sql)


def query_crawled(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Run ``sql`` against the crawled view ``name``.

    If ``sql`` uses the unqualified view name, files are listed and read on the executors, which
    scales to any file count; see ``crawl.fetch_lines``. A database-qualified name resolves to the
    persistent view, which works in any session but cannot call Python, so Spark lists its files on
    the driver. An existing temporary view with the same name takes precedence.
    """
    view = name.rpartition(".")[2]
    if spark.catalog.tableExists(view) and spark.catalog.getTable(view).isTemporary:
        return spark.sql(sql)
    with _temporary_view(_read_typed_records(spark, name), view):
        return spark.sql(sql)


def action_summary(spark: SparkSession, name: str) -> DataFrame:
    """Aggregate records, MFA use, requests, buckets and bytes sent by action and identity type."""
    with _temporary_view(
        _read_typed_records(spark, name), f"records_{uuid.uuid4().hex}"
    ) as view:
        return spark.sql(action_summary_sql(view_schema(spark, name), view))


def action_summary_sql(schema: Field, name: str) -> str:
    """Build the SQL for ``action_summary``, selecting a typed branch of each mixed-type field."""

    def field_sql(path: str, kind: str = "string") -> str:
        return typed_path(schema, path.split("."), kind)

    def resource_sql(key: str) -> str:
        return typed_path(
            schema, ["resources", None, key], "string", element="`~resource`"
        )

    # Sanitized keys never contain ~, so the query's helper columns cannot collide with them.
    mfa_path = "userIdentity.session.mfaused"
    bytes_path = "additionalEventData.bytesTransferredOut"
    return f"""
        SELECT {field_sql("eventName")} AS event_name,
               {field_sql("userIdentity.type")} AS identity_type,
               count_if(`~first`) AS n_records,
               count_if(`~first` AND {field_sql(mfa_path, "boolean")}) AS n_mfa_boolean,
               count_if(`~first` AND {field_sql(mfa_path)} = 'true') AS n_mfa_string,
               count_if(`~first` AND {field_sql("requestParameters", "struct")} IS NOT NULL)
                   AS n_request,
               count_if(`~first` AND {field_sql("requestparameters", "struct")} IS NOT NULL)
                   AS n_request_lower,
               count(DISTINCT IF({resource_sql("type")} = 'Bucket', {resource_sql("ARN")}, NULL))
                   AS n_buckets,
               sum(IF(`~first`, coalesce({field_sql(bytes_path, "double")}, {field_sql(bytes_path, "long")}, 0D), 0D))
                   AS bytes_out
        FROM (
            SELECT *, coalesce(`~place`, 0) = 0 AS `~first`
            FROM {name}
            LATERAL VIEW OUTER posexplode({field_sql("resources", "array")}) AS `~place`, `~resource`
        )
        GROUP BY 1, 2
    """


def _read_typed_records(spark: SparkSession, name: str) -> DataFrame:
    with _temporary_view(fetch_lines(spark, name), f"lines_{uuid.uuid4().hex}") as view:
        return spark.sql(
            typed_select(view_schema(spark, name), view, "line", {"day": FILE_DAY})
        )


@contextmanager
def _temporary_view(rows: DataFrame, name: str) -> Iterator[str]:
    """Register a temporary view and drop it on exit; analyzed queries retain the view's plan."""
    rows.createTempView(name)
    try:
        yield name
    finally:
        rows.sparkSession.catalog.dropTempView(name)
