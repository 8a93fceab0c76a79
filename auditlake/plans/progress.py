"""Checkpoint a table's ingested files, partitioned by key range to limit the state each run reads.

A key range is the date in a file's key, or a hash bucket for keys without a date. Each range has a
directory with one row per file and a digest of its last file listing. A run compares digests and
reads only the changed ranges: one new file reads one range and no new files reads none, regardless
of the size of the history.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.sources.filesystem import VersionLog, list_names

RANGE = "key_range"

_PARTITION = "range"


class BatchSpec(NamedTuple):
    """The files in a batch: whole key ranges, or one of ``n_parts`` buckets of a large range."""

    ranges: list[str]
    part: int = 0
    n_parts: int = 1

    def has_part(self, *key_columns: str) -> Column:
        """Return whether a file in these ranges hashes to this batch on ``key_columns``."""
        return F.pmod(F.hash(*key_columns), F.lit(self.n_parts)) == self.part


def plan_batches(range_sizes: Mapping[str, float]) -> Iterator[BatchSpec]:
    """Pack sorted ranges into batches, splitting oversized ones. A size of 1 is a full batch."""
    ranges, batch_size = [], 0.0
    for key_range, size in sorted(range_sizes.items()):
        if ranges and batch_size + size > 1:
            yield BatchSpec(ranges)
            ranges, batch_size = [], 0.0
        if size > 1:
            yield from (
                BatchSpec([key_range], n, math.ceil(size))
                for n in range(math.ceil(size))
            )
        else:
            ranges.append(key_range)
            batch_size += size
    if ranges:
        yield BatchSpec(ranges)


class Replacement(NamedTuple):
    """A committed batch, its key ranges, and the batches containing the rows it supersedes."""

    batch_id: str
    ranges: list[str]
    outdated: list[str]


class ConversionCheckpoint:
    """The committed state of a table's conversion. ``key`` lists the columns that identify a file.

    Each file's row records its ``stamp``, the last batch that processed it (``seen_in``) and the
    batch that contains its rows (``rows_in``). The two differ if its latest version was rejected.
    """

    def __init__(self, spark: SparkSession, folder: str, key: Sequence[str]) -> None:
        self._spark = spark
        self._folder = folder
        self._key = list(key)
        self._commits = VersionLog(spark, f"{folder}/commits")
        self._version, state = self._commits.last()
        self._state = (
            {"n_batches": 0, "ranges": {}, "pending": None} if state is None else state
        )

    @property
    def next_batch_id(self) -> str:
        return f"run-{self._state['n_batches']:09d}"

    @property
    def pending(self) -> Replacement | None:
        """The last committed batch, if the rows it supersedes may still be in the table."""
        return self._state["pending"] and Replacement(*self._state["pending"])

    def differing(self, digests: Mapping[str, int]) -> dict[str, int]:
        """Return the digests of ranges that are new or have changed since their last conversion."""
        committed = {
            name: entry["digest"] for name, entry in self._state["ranges"].items()
        }
        return {
            name: digest
            for name, digest in digests.items()
            if committed.get(name) != digest
        }

    def knows_any(self, ranges: Iterable[str]) -> bool:
        return not self._state["ranges"].keys().isdisjoint(ranges)

    def read(self, ranges: Iterable[str]) -> DataFrame:
        """Read the checkpoint rows for ``ranges`` without listing any other partitions."""
        committed_ranges = self._state["ranges"]
        paths = [
            f"{self._folder}/files/{committed_ranges[name]['folder']}/{_PARTITION}={name}"
            for name in ranges
            if name in committed_ranges
        ]
        schema = ", ".join(f"{name} string" for name in self._columns)
        return self._spark.read.schema(schema).parquet(*paths)

    def commit(
        self,
        files: DataFrame,
        digests: Mapping[str, int | None],
        outdated_batches: Collection[str],
    ) -> None:
        """Commit the next batch and upsert the checkpoint rows for its ``files``.

        ``digests`` must cover every range in ``files``, with None for a partially processed range.
        """
        batch_id = self.next_batch_id
        ranges = dict(self._state["ranges"])
        commit_dir = f"{batch_id}-{uuid.uuid4().hex[:12]}"
        file_states = files.select(self._columns)
        if self.knows_any(digests):
            file_states = file_states.unionByName(
                self.read(digests).join(files, self._key, "anti")
            )
        file_states = file_states.withColumn(_PARTITION, F.col(RANGE))
        target_dir = f"{self._folder}/files/{commit_dir}"
        file_states.hint("rebalance", _PARTITION).write.parquet(
            target_dir, partitionBy=_PARTITION
        )
        written_ranges = {
            name.partition("=")[2] for name in list_names(self._spark, target_dir)
        }
        for name in digests.keys() & written_ranges:
            ranges[name] = {"folder": commit_dir, "digest": digests[name]}
        pending = (
            Replacement(batch_id, list(digests), sorted(outdated_batches))
            if outdated_batches
            else None
        )
        self._save(
            n_batches=self._state["n_batches"] + 1, ranges=ranges, pending=pending
        )

    def settle(self) -> None:
        """Record that the rows superseded by the ``pending`` batch have been deleted."""
        self._save(pending=None)

    @property
    def _columns(self) -> list[str]:
        return [*self._key, RANGE, "stamp", "seen_in", "rows_in"]

    def _save(self, **changes: object) -> None:
        self._commits.add(self._version + 1, self._state | changes)
        self._version, self._state = self._version + 1, self._state | changes
