"""Fetch the exact object version referenced by a notification.

An object may be overwritten before its notification is processed. A versioned store still has the
referenced version. An unversioned store has only the latest, which must not be mistaken for it.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from auditlake.sources.objects import bucket_store_factory, map_objects, decompress_text

# Maps (bucket, key, version id) to the stored bytes, or None if that version no longer exists.
ReadVersion = Callable[[str, str, str], bytes | None]

# Separates the key from the version id in a folder that mirrors a versioned bucket.
VERSION_SUFFIX = "?versionId="
MISSING = "missing"
SUPERSEDED = "superseded"

# S3 error codes indicating that the requested version does not exist.
_NOT_FOUND_CODES = ("NoSuchBucket", "NoSuchKey", "NoSuchVersion")


def fetch_versions(
    notifications: DataFrame,
    bucket_template: str,
    read_version: ReadVersion | None = None,
) -> DataFrame:
    """Fetch each (``bucket``, ``object_key``, ``version_id``), adding ``absence`` and ``body``.

    With ``read_version``, only the requested version is accepted. Without it, or if there is no
    version id, fall back to the current object unless it differs from the notification's ``size``.
    ``absence`` is ``superseded`` if only a different version is available, ``missing`` if none is,
    and null otherwise. A storage error fails the task, so that Spark retries it.
    """
    get_store = bucket_store_factory(notifications.sparkSession, bucket_template)

    def read_mirrored_version(bucket: str, key: str, version_id: str) -> bytes | None:
        return get_store(bucket).get(key + VERSION_SUFFIX + version_id)

    def fetch(
        bucket: str, key: str, version_id: str | None, size: int | None
    ) -> tuple[str | None, str | None]:
        version_content = (
            (read_version or read_mirrored_version)(bucket, key, version_id)
            if version_id
            else None
        )
        if version_content is not None:
            return None, decompress_text(version_content)
        latest_content = get_store(bucket).get(key)
        if latest_content is None:
            return MISSING, None
        if (read_version and version_id) or size not in (None, len(latest_content)):
            return SUPERSEDED, None
        return None, decompress_text(latest_content)

    input_cols = ["bucket", "object_key", "version_id", "size"]
    return map_objects(notifications, fetch, input_cols, "absence string, body string")


def s3_client() -> Any:
    """Create an S3 client with default credentials. Requires the optional boto3 dependency."""
    import boto3

    return boto3.Session().client("s3")


def make_s3_version_reader(
    client_factory: Callable[[], Any] = s3_client,
) -> ReadVersion:
    """Return a version reader that uses the S3 API, as Arrow file systems cannot read versions.

    Each task creates its client lazily by calling ``client_factory``.
    """
    client_cache = []

    def read_version(bucket: str, key: str, version_id: str) -> bytes | None:
        if not client_cache:
            client_cache.append(client_factory())
        client = client_cache[0]
        try:
            return client.get_object(Bucket=bucket, Key=key, VersionId=version_id)[
                "Body"
            ].read()
        except client.exceptions.ClientError as error:
            if error.response["Error"]["Code"] in _NOT_FOUND_CODES:
                return None
            raise

    return read_version


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
