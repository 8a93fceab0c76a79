"""Write a tokenized corpus as binary shards in ``doc_id`` order, and read it back.

The output folder contains ``shards/*.pfor`` and a Parquet ``manifest`` with each shard's path and
global token offset. Only shards in the manifest are read, so files from failed tasks are ignored.

Shard layout, little-endian:

    header      "PFT1", document count, count of leading null doc ids     4 bytes, 2 x uint32
    doc ids     one per document                                          int64
    ends        each document's end token offset within the shard         int64
    token ids   see ``pfor``
"""

from __future__ import annotations

import math
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from auditlake.llm.arrays import RaggedArray, balanced_batches, to_lists
from auditlake.llm.pfor import pack, unpack
from auditlake.llm.tasks import limit_arrow_batch_size, text_as_bytes
from auditlake.llm.vocabularies import token_ids
from auditlake.sources.filesystem import qualify_path
from auditlake.sources.objects import ObjectStore
from auditlake.workspace import Scratch

_MAGIC = b"PFT1"
_HEADER_FORMAT = "<4s2I"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_BYTES_PER_READ_TASK = 32 << 20
_SHARD_SCHEMA = "task int, part int, path string, n_docs long, n_ids long, n_bytes long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: str,
    end_id: int,
    percentile: float = 95,
    shard_text_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and write to ``folder`` in ``doc_id`` order.

    The folder must not already contain a manifest. Each shard covers about ``shard_text_bytes``
    of text, and documents are never split across shards, however long. Returns the manifest.

    Null text is treated as empty and produces only ``end_id``. Every row is written: null ids sort
    first, and ties are broken by a hash of the text. Other columns are ignored. Empty input
    produces an empty manifest.
    """
    spark = docs.sparkSession
    get_encoder = token_ids(spark, vocabulary)
    store = ObjectStore(qualify_path(spark, folder))

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        for shard_index, batch in enumerate(
            balanced_batches(batches, "text", shard_text_bytes)
        ):
            ids, offsets = get_encoder()(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            content = pack_shard(batch["doc_id"], ids, offsets, percentile)
            path = f"shards/{partition_id:06d}-{shard_index:06d}-{attempt_id}.pfor"
            store.put(path, content)
            yield pa.record_batch(
                {
                    "task": pa.array([partition_id], pa.int32()),
                    "part": pa.array([shard_index], pa.int32()),
                    "path": [path],
                    "n_docs": [batch.num_rows],
                    "n_ids": [len(ids)],
                    "n_bytes": [len(content)],
                }
            )

    # Including the text hash lets range partitioning split a large group of equal ids.
    sort_keys = ["doc_id", F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), text_as_bytes().alias("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    scratch = Scratch(spark, "token-shards")
    with limit_arrow_batch_size(spark):
        shards = scratch.store(sorted_texts.mapInArrow(write_shards, _SHARD_SCHEMA))
    _add_start_offsets(shards).write.parquet(f"{folder}/manifest")
    scratch.release(shards)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard with its ``path``, sizes and global token offset ``start``."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, token ``ids`` and global token offset ``start``."""
    store = ObjectStore(qualify_path(spark, folder))

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            content = store.get(shard["path"])
            if content is None:
                raise FileNotFoundError(
                    f"The manifest of {folder} lists {shard['path']}."
                )
            doc_ids, (ids, offsets) = unpack_shard(content)
            starts = shard["start"] + offsets[:-1]
            token_lists = to_lists(ids.view(np.int32), offsets)
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": starts, "ids": token_lists}
            )

    manifest = read_manifest(spark, folder)
    n_bytes = manifest.agg(F.sum("n_bytes")).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / _BYTES_PER_READ_TASK)
    )
    shards = manifest.select("path", "start").repartition(n_partitions)
    return shards.mapInArrow(read_shards, "doc_id long, start long, ids array<int>")


def pack_shard(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, percentile: float
) -> bytes:
    """Serialize one shard. Null ``doc_ids`` must come first."""
    header = struct.pack(_HEADER_FORMAT, _MAGIC, len(doc_ids), doc_ids.null_count)
    doc_index = np.concatenate((doc_ids.fill_null(0).to_numpy(), offsets[1:])).astype(
        "<i8"
    )
    return b"".join((header, doc_index.tobytes(), pack(ids, percentile)))


def unpack_shard(content: bytes) -> tuple[pa.Array, RaggedArray]:
    """Deserialize one shard into document ids and their token ids."""
    magic, n_docs, n_null_ids = struct.unpack_from(_HEADER_FORMAT, content)
    if magic != _MAGIC:
        raise ValueError("This is not a token shard.")
    doc_ids, ends = np.frombuffer(content, "<i8", 2 * n_docs, _HEADER_BYTES).reshape(
        2, n_docs
    )
    ids = unpack(memoryview(content)[_HEADER_BYTES + 16 * n_docs :])
    doc_ids = pa.array(doc_ids.copy(), mask=np.arange(n_docs) < n_null_ids)
    return doc_ids, (ids, np.concatenate(([0], ends)))


def _add_start_offsets(shards: DataFrame) -> DataFrame:
    """Add ``start`` via a two-level prefix sum, so the global window has one row per write task."""

    def exclusive_prefix_sum(window: WindowSpec) -> Column:
        return F.sum("n_ids").over(window) - F.col("n_ids")

    task_totals = shards.groupBy("task").agg(F.sum("n_ids").alias("n_ids"))
    task_offsets = task_totals.select(
        "task", exclusive_prefix_sum(Window.orderBy("task")).alias("base")
    )
    start = F.col("base") + exclusive_prefix_sum(
        Window.partitionBy("task").orderBy("part")
    )
    return shards.join(task_offsets, "task").withColumn("start", start).drop("base")
