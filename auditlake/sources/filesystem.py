"""Read and write small metadata files and list folders through Spark's Hadoop FileSystem API."""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


def _hadoop_path(spark: SparkSession, path: str) -> Any:
    # Looking up the fully qualified class name avoids one JVM round trip per package segment.
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _resolve_filesystem(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _hadoop_path(spark, path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that readers treat it literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or ``[]`` if it does not exist."""
    filesystem, hadoop_path = _resolve_filesystem(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    return filesystem.exists(hadoop_path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve_filesystem(spark, folder)
    filesystem.mkdirs(hadoop_path)


def total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


class VersionLog:
    """A folder of versioned JSON documents, each written atomically.

    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def has(self, version: int) -> bool:
        """Return whether ``version`` exists, without listing the folder."""
        return self._filesystem.exists(self._file(version))

    def latest(self) -> tuple[int, Any]:
        """Return the latest version and its document, or ``(-1, None)`` if the log is empty."""
        filesystem, pattern = _resolve_filesystem(
            self._spark, f"{escape_glob(self._folder)}/[0-9]*.json"
        )
        sorted_statuses = filesystem.globStatus(pattern)
        if not sorted_statuses:
            return -1, None
        version = int(
            sorted_statuses[len(sorted_statuses) - 1]
            .getPath()
            .getName()
            .removesuffix(".json")
        )
        return version, self.read(version)

    def last(self) -> tuple[int, Any]:
        """Like ``latest``, but without listing the folder. Versions must be contiguous from 0."""
        version = self.length() - 1
        return version, self.read(version) if version >= 0 else None

    def length(self) -> int:
        """Count versions by binary search instead of listing. They must be contiguous from 0."""
        upper_bound = 1
        while self.has(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1),
            True,
            upper_bound // 2,
            key=lambda n: not self.has(n),
        )

    def read(self, version: int) -> Any:
        """Read the document of an existing version."""
        stream = self._filesystem.open(self._file(version))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def append(self, document: Any) -> None:
        """Write ``document`` as the next version. Versions must be contiguous from 0."""
        self.add(self.length(), document)

    def add(self, version: int, document: Any) -> None:
        """Write a new version, raising ``FileExistsError`` if it already exists."""
        filesystem = self._filesystem
        final_path = self._file(version)
        temp_path = _hadoop_path(
            self._spark, f"{self._folder}/.{uuid.uuid4().hex}.draft"
        )
        stream = filesystem.create(temp_path, False)
        try:
            stream.write(json.dumps(document).encode("ascii"))
        finally:
            stream.close()
        if filesystem.exists(final_path) or not filesystem.rename(
            temp_path, final_path
        ):
            raise FileExistsError(
                f"Another job wrote version {version} of {self._folder}."
            )

    @cached_property
    def _filesystem(self) -> Any:
        return _resolve_filesystem(self._spark, self._folder)[0]

    def _file(self, version: int) -> Any:
        return _hadoop_path(self._spark, f"{self._folder}/{version:012d}.json")
