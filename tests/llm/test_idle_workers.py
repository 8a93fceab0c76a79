"""Tests that workers release freed memory after the map stage so later shuffles can use it."""

from __future__ import annotations

import mmap
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from auditlake.llm import exchange, tasks


def resident_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_freed_memory_is_returned_to_os():
    # The retained blocks fragment the heap so it cannot shrink automatically.
    blocks = [np.ones(64 << 10, np.uint8) for _ in range(2048)][31::32]
    rss_before = resident_bytes()
    tasks.release_free_memory()
    assert rss_before - resident_bytes() > 64 << 20
    assert all(block.all() for block in blocks)


def test_each_map_task_releases_memory_once(spark, monkeypatch):
    release_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(exchange, "release_free_memory", lambda: release_count.add(1))

    def map_batch(batch):
        ids = batch["id"].to_numpy()
        return ids % 2, {"id": ids}

    def reduce_bucket(bucket, entries):
        return pa.table(entries)

    texts = spark.range(0, 30, 1, 3).withColumn("text", F.lit("some words"))
    rows = exchange.exchange(
        texts, map_batch, {"id": "<i8"}, reduce_bucket, "id long", 20, 2
    ).collect()
    assert sorted(row.id for row in rows) == [*range(30)]
    assert release_count.value == 3
