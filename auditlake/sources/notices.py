"""Parse the event notifications that the object store sends for new objects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions.expressions import once
from auditlake.functions.json_values import parse_strict, get_scalar, get_string
from auditlake.functions.keys import decode_key

# JSON paths to the bucket and key of a notification's first record.
_BUCKET_PATH = "$.Records[0].s3.bucket.name"
_KEY_PATH = "$.Records[0].s3.object.key"


def parse_versioned_notifications(notifications: DataFrame) -> DataFrame:
    """Return one row per created object in each ``payload``, unwrapping any topic envelope.

    Columns: ``bucket``, the decoded ``object_key`` and ``stored_at``, plus the optional
    ``version_id``, ``size`` and ``sequencer``, a hexadecimal number that increases with each write
    to a key. ``stored_at`` falls back to ``received_at`` if there is no event time. Test messages,
    truncated payloads and other event types, such as deletions, are dropped.
    """
    message = F.col("message")
    record = F.col("record")
    unwrapped = F.coalesce(parse_strict(get_string(message, "$.Message")), message)
    records = F.try_variant_get(unwrapped, "$.Records", "array<variant>")
    event_name = get_string(record, "$.eventName")
    stored_at = get_string(record, "$.eventTime").try_cast("timestamp_ntz")
    return (
        notifications.select(
            "received_at", once(parse_strict(F.col("payload"))).alias("message")
        )
        .select("received_at", F.explode(records).alias("record"))
        .filter(event_name.isNull() | event_name.contains("ObjectCreated"))
        .select(
            get_string(record, "$.s3.bucket.name").alias("bucket"),
            once(decode_key(get_string(record, "$.s3.object.key"))).alias("object_key"),
            F.coalesce(stored_at, "received_at").alias("stored_at"),
            get_string(record, "$.s3.object.versionId").alias("version_id"),
            get_scalar(record, "$.s3.object.size", "long").alias("size"),
            get_string(record, "$.s3.object.sequencer").alias("sequencer"),
        )
        .dropna(subset=["bucket", "object_key"])
    )


def parse_notifications(notifications: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``bucket``, ``encoded_key`` and the decoded ``object_key``.

    These columns are null for test messages and truncated payloads.
    """
    message = F.col("message")
    return (
        notifications.withColumn("message", once(parse_strict(F.col("payload"))))
        .withColumn("bucket", get_string(message, _BUCKET_PATH))
        .withColumn("encoded_key", get_string(message, _KEY_PATH))
        .withColumn("object_key", once(decode_key(F.col("encoded_key"))))
        .drop("payload", "message")
    )
