"""A copy-on-write Parquet table, updated by writing new partitions and committing a manifest."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auditlake.sources.filesystem import VersionLog, list_names

_PARTITION_COLUMN = "partition_day"
_NULL_PARTITION = "none"


class SnapshotTable:
    """A table with atomic updates.

    Plain Parquet has no transactions, so each update is written to a new folder and then committed
    by a small manifest that maps each partition to its folder. An interrupted update leaves the
    previous version readable, and updates never overwrite or delete files.

    With ``day_of``, rows are partitioned by the date of that column, and an update can rewrite
    only the affected days.
    """

    def __init__(
        self, spark: SparkSession, folder: str, day_of: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._day_of = day_of
        self._manifests = VersionLog(spark, f"{folder}/_manifests")

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if nothing has been committed."""
        return self._manifests.latest()[0]

    def read(self, days: Collection[date | None] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the partitions for ``days``."""
        _, manifest = self._manifests.latest()
        if manifest is None:
            raise FileNotFoundError(f"Nothing has been written to {self.folder}.")
        partition_paths = manifest["partitions"]
        selected = (
            partition_paths.keys()
            if days is None
            else partition_paths.keys() & set(map(_partition_value, days))
        )
        schema = StructType.fromJson(manifest["schema"])
        paths = [
            f"{self.folder}/{partition_paths[partition]}"
            for partition in sorted(selected)
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def write(
        self,
        df: DataFrame,
        days: Collection[date | None] | None = None,
        version: int | None = None,
    ) -> None:
        """Overwrite the whole table with ``df``, or only the partitions for ``days``.

        If ``days`` is given, every row must belong to one of them. ``version`` defaults to the
        next number. A streaming job passes its batch id, and can then check ``self.version`` to
        see whether a replayed batch has already been committed.
        """
        current_version, manifest = self._manifests.latest()
        version = current_version + 1 if version is None else version
        if version <= current_version:
            raise ValueError(f"{self.folder} is already at version {current_version}.")

        version_dir = f"v{version}-{uuid.uuid4().hex[:12]}"
        output_df = df.withColumn(_PARTITION_COLUMN, self._partition_label())
        if self._day_of:
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self.folder}/{version_dir}"
        )
        new_partitions = {
            name.partition("=")[2]: f"{version_dir}/{name}"
            for name in list_names(self.spark, f"{self.folder}/{version_dir}")
            if "=" in name
        }

        unchanged_partitions = {}
        if days is not None:
            replaced_days = set(map(_partition_value, days))
            if not new_partitions.keys() <= replaced_days:
                raise ValueError(
                    f"Rows of {sorted(new_partitions.keys() - replaced_days)} are out of range."
                )
            previous_partitions = manifest["partitions"] if manifest else {}
            unchanged_partitions = {
                day: folder
                for day, folder in previous_partitions.items()
                if day not in replaced_days
            }
        new_manifest = {
            "schema": df.schema.jsonValue(),
            "partitions": {**unchanged_partitions, **new_partitions},
        }
        self._manifests.add(version, new_manifest)

    def superseded_folders(self) -> list[str]:
        """List the folders of old or interrupted updates not referenced by the current version.

        A retention job can delete them once no reader or writer is using them.
        """
        _, manifest = self._manifests.latest()
        referenced_dirs = (
            {path.split("/")[0] for path in manifest["partitions"].values()}
            if manifest
            else ()
        )
        version_dirs = (
            name for name in list_names(self.spark, self.folder) if name.startswith("v")
        )
        return [
            f"{self.folder}/{name}"
            for name in version_dirs
            if name not in referenced_dirs
        ]

    def read_superseded(self) -> DataFrame:
        """Read all data files in the table folder not referenced by the current version."""
        _, manifest = self._manifests.latest()
        version_dirs = [
            name for name in list_names(self.spark, self.folder) if name.startswith("v")
        ]
        partition_paths = {
            f"{version_dir}/{name}"
            for version_dir in version_dirs
            for name in list_names(self.spark, f"{self.folder}/{version_dir}")
            if "=" in name
        }
        unreferenced_paths = sorted(
            partition_paths.difference(manifest["partitions"].values())
        )
        reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.parquet(*(f"{self.folder}/{path}" for path in unreferenced_paths))

    def _partition_label(self) -> Column:
        if not self._day_of:
            return F.lit(_NULL_PARTITION)
        return F.coalesce(
            F.col(self._day_of).cast("date").cast("string"), F.lit(_NULL_PARTITION)
        )


def distinct_days(df: DataFrame, day: Column) -> list[date | None]:
    """Collect the distinct days in ``df``. The result is bounded by date range, not row count."""
    days = df.select(day.alias("day")).select(F.col("day").cast("date")).distinct()
    return [row[0] for row in days.collect()]


def _partition_value(day: date | None) -> str:
    return _NULL_PARTITION if day is None else day.isoformat()
