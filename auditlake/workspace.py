"""Manage intermediate data on shared storage so that it survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from auditlake.functions.expressions import quote_text
from auditlake.sources.filesystem import total_size

Item = TypeVar("Item")
Result = TypeVar("Result")

_CONCURRENT_JOBS = 8
_MAX_BROADCAST_BYTES = 16 << 20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 2 << 20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A single-machine session without that setting gets a temporary folder. A cluster does not,
    as its other machines could not see it.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="auditlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{shared_folder(spark)}/auditlake/{prefix}-{uuid.uuid4().hex}"


def scratch_database(spark: SparkSession) -> str:
    """Create a uniquely named database so that a trial run's tables cannot collide with others."""
    name = f"auditlake_{uuid.uuid4().hex[:12]}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {quote_text(scratch_folder(spark, 'database'))}"
    )
    return name


def default_num_partitions(spark: SparkSession) -> int:
    """Return the partition count for rows that are small but expensive to process."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, n_partitions)


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` for reuse by multiple downstream steps."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """Write ``frame`` as a scratch Parquet table and read it back.

    Unlike a checkpoint, the table has accurate size statistics for join planning and supports
    column pruning. Materialize an aggregate before joining it back on its grouping key: Spark
    splits a skewed key across tasks only if both sides of the join come directly from a shuffle.
    """
    spark = frame.sparkSession
    folder = scratch_folder(spark, "stored")
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


class Scratch:
    """Manage one run's intermediate tables, for jobs too large to retain all of them.

    A step's shuffle files are deleted once its table is written, and a table is deleted when it is
    released. Only tables written by this instance can be released. Set ``n_files`` for tables
    known to be small relative to the session's partition count.
    """

    def __init__(
        self, spark: SparkSession, purpose: str, n_files: int | None = None
    ) -> None:
        self._spark = spark
        self._n_files = n_files
        self._purpose = purpose
        self._folders: dict[DataFrame, str] = {}

    def store(self, frame: DataFrame) -> DataFrame:
        """Write ``frame`` as Parquet and read it back, as ``stored`` does."""
        folder = scratch_folder(self._spark, self._purpose)
        # Coalescing would make one task hold the sort buffers of every partition that it merges.
        output = frame.repartition(self._n_files) if self._n_files else frame
        with self.step():
            output.write.parquet(folder)
        table = self._spark.read.schema(frame.schema).parquet(folder)
        self._folders[table] = folder
        return table

    def for_join(self, table: DataFrame) -> DataFrame:
        """Add a broadcast hint to a stored table if its files are small; otherwise it is shuffled.

        Use this for a key table that filters a much larger table, to avoid shuffling the latter.
        """
        can_broadcast = (
            total_size(self._spark, self._folders[table]) <= _MAX_BROADCAST_BYTES
        )
        return table.hint("broadcast") if can_broadcast else table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``. They must not be read afterwards."""
        for table in tables:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folders.pop(table))
            hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
            path.getFileSystem(hadoop_conf).delete(path, True)

    def release_all(self) -> None:
        """Delete all remaining tables."""
        self.release(*self._folders)

    @contextmanager
    def step(self) -> Iterator[None]:
        """Enable shuffle file cleanup after each action in the block."""
        previous_value = self._spark.conf.get(_SHUFFLE_CLEANUP)
        self._spark.conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            yield
        finally:
            self._spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize_with_metric(
    materialize: Callable[[DataFrame], DataFrame], frame: DataFrame, aggregate: Column
) -> tuple[DataFrame, int]:
    """Apply ``checkpointed`` or ``stored`` and compute an aggregate metric in the same pass."""
    observation = Observation()
    result = materialize(frame.observe(observation, aggregate.alias("measure")))
    return result, observation.get["measure"] or 0


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def bounded_batches(
    spark: SparkSession, n_bytes: int = _ARROW_BATCH_BYTES
) -> Iterator[None]:
    """Limit the Arrow batch size within the block, unless the session already sets a limit.

    Spark's default suits small rows. When each row is a whole file, every Python worker would hold
    multiple copies of thousands of files while processing only a few at a time.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_ARROW_BATCH_SETTING, n_bytes)
    try:
        yield
    finally:
        spark.conf.unset(_ARROW_BATCH_SETTING)


def materialize_in_bounded_batches(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` within ``bounded_batches``; it stays lazy if the session sets a limit.

    The limit applies only to actions that run while it is set, so a lazy result would bypass it.
    """
    spark = frame.sparkSession
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is not None:
        return frame
    with bounded_batches(spark):
        return Scratch(spark, "batched").store(frame)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently and return results in input order."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
