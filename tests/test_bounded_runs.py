"""Test that incremental runs process only new or changed data. All keys and records are synthetic."""

import zlib
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from auditlake.functions.keys import key_range
from auditlake.plans import convert, incremental, normalize, parquet_crawl
from auditlake.plans.flat_table import FlatTable
from auditlake.plans.log_partitions import crawl_log_bucket, partition_totals
from auditlake.plans.progress import ConversionCheckpoint, BatchSpec, plan_batches
from auditlake.sources.objects import list_objects
from auditlake.sources.rewrites import remove_rows, with_source_file
from tests.support.buckets import (
    PREFIX,
    envelope,
    file_mtimes,
    put,
    put_flat_file,
    unreadable,
)
from tests.support.compare import collect_rows


def make_object_key(day, file_name="f"):
    return f"{PREFIX}east/2024/04/{day:02d}/{file_name}"


def read_as_external_tool(folder, columns):
    """Query the folder's Parquet files directly with DuckDB, as an external reader would."""
    scan_sql = f"read_parquet('{folder}/*/*.parquet', union_by_name = true)"
    return duckdb.sql(f"SELECT {columns} FROM {scan_sql} ORDER BY ALL").fetchall()


@contextmanager
def stopping_at(monkeypatch, owner, step):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(owner, step, lambda *_: 1 / 0)
        yield


def test_key_range_uses_date_or_falls_back_to_hash_bucket(spark):
    dated = [
        make_object_key(9),
        "flatfiles/x20240409000011110000_Trail_20240409T0149Z_7e.json.gz",
    ]
    undated = ["", "a/2024/02/30/b", "120240409/"]
    keys_df = spark.createDataFrame([(key,) for key in dated + undated], "key string")
    expected = ["2024-04-09"] * 2 + [
        f"hash-{zlib.crc32(key.encode()) % 64}" for key in undated
    ]
    assert [
        row[0] for row in keys_df.select(key_range(F.col("key"))).collect()
    ] == expected


def test_plan_batches_packs_ranges_in_order_and_splits_oversized_ranges():
    assert list(plan_batches({"d": 0.1, "a": 0.5, "b": 0.4, "c": 1.5, "e": 1.0})) == [
        BatchSpec(["a", "b"]),
        BatchSpec(["c"], 0, 2),
        BatchSpec(["c"], 1, 2),
        BatchSpec(["d"]),
        BatchSpec(["e"]),
    ]


def test_flat_files_are_sharded_listed_in_parallel_and_overwritten(spark, tmp_path):
    bucket = tmp_path / "bucket"
    folder = tmp_path / "lake" / "flatfiles"
    paths = []
    for value in (1, 2):
        for n in range(60):
            put(bucket, make_object_key(1 + n % 3, n), envelope({"n": value}))
        normalize.normalize_folder(spark, str(bucket), str(folder.parent))
        paths.append(set(file_mtimes(folder)))
    assert paths[0] == paths[1] == set(folder.glob("day=2024-04-0[123]/shard=*/*.gz"))
    assert len(paths[0]) == 60 and len({path.parent for path in paths[0]}) > 20
    assert collect_rows(spark.read.text(str(folder)).select("value").distinct()) == [
        ('{"n":2}',)
    ]

    listing_df = list_objects(spark, str(folder), keys_per_descent=20)
    partition_sizes = [
        n for _, n in listing_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 60
        and len(partition_sizes) >= 4
        and max(partition_sizes) < 30
    )


def test_run_reads_checkpoints_only_for_changed_days(spark, tmp_path):
    source = tmp_path / "flat"
    table = FlatTable(spark, str(tmp_path / "table"))
    for day in (1, 2, 3):
        put_flat_file(source, f"a_2024040{day}T0000Z", {"n": day})
    assert incremental.convert_new_files(str(source), table) == 3

    before = file_mtimes(tmp_path)
    with unreadable([*tmp_path.rglob("*.parquet"), *source.iterdir()]):
        assert incremental.convert_new_files(str(source), table) == 0
    assert file_mtimes(tmp_path) == before

    unaffected_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if "2024-04-02" not in file.parent.name
    ]
    with unreadable([*unaffected_files, *source.iterdir()]):
        put_flat_file(source, "late_20240402T0000Z", {"n": 20})
        assert incremental.convert_new_files(str(source), table) == 1
    assert read_as_external_tool(table.folder, "n") == [(1,), (2,), (3,), (20,)]


def test_run_rewrites_only_batches_with_changed_source_files(spark, tmp_path, name):
    bucket = tmp_path / "bucket"
    folder = tmp_path / "lake" / "parquettrails"

    def run_and_get_rewritten_batches():
        before = file_mtimes(folder, "batch_id=*/*.parquet")
        convert.logs_to_table(spark, str(bucket), str(folder.parent), name)
        after = file_mtimes(folder, "batch_id=*/*.parquet")
        assert read_as_external_tool(folder, "n") == sorted(
            collect_rows(spark.table(name).select("n"))
        )
        return {
            file.parent.name for file, mtime in before.items() if after[file] != mtime
        }

    put(bucket, make_object_key(1), envelope({"n": 1}))
    run_and_get_rewritten_batches()
    with unreadable(file_mtimes(bucket)):
        put(bucket, make_object_key(2), envelope({"n": 2}))
        put(bucket, make_object_key(2, "other"), envelope({"n": 3}))
        assert run_and_get_rewritten_batches() == set()
    put(bucket, make_object_key(2), envelope({"n": 4}, {"n": 5}))
    assert run_and_get_rewritten_batches() == {"batch_id=run-000000001"}
    crawled_df = spark.table(
        parquet_crawl.crawl_parquet_folder(spark, str(folder), f"{name}2").name
    )
    assert (
        read_as_external_tool(folder, "n")
        == sorted(collect_rows(crawled_df[["n"]]))
        == [(1,), (3,), (4,), (5,)]
    )


@pytest.mark.parametrize(
    ("owner", "step", "left"),
    [(ConversionCheckpoint, "commit", 1), (incremental, "remove_from_batches", None)],
)
def test_interrupted_sync_recovers_without_duplicates(
    spark, tmp_path, monkeypatch, owner, step, left
):
    table = FlatTable(spark, str(tmp_path / "table"))
    quarantine = str(tmp_path / "quarantine")

    def sync():
        return convert.sync_buckets(
            f"{tmp_path}/{{bucket}}", ["x", "y"], table, quarantine
        )

    for bucket in "xy":
        put(tmp_path / bucket, make_object_key(1), envelope({"n": 1}))
    put(tmp_path / "y", make_object_key(1, "repaired"), "{")
    assert sync() == 3
    put(tmp_path / "x", make_object_key(1), envelope({"n": "text"}))
    with stopping_at(monkeypatch, owner, step):
        sync()

    put(tmp_path / "x", make_object_key(1), "damaged since")
    put(tmp_path / "y", make_object_key(1, "repaired"), envelope({"n": 2}))
    assert (sync(), sync()) == (2, 0)
    assert read_as_external_tool(table.folder, "bucket, n") == [
        ("x", left),
        ("y", 1),
        ("y", 2),
    ]
    assert read_as_external_tool(quarantine, "bucket, status") == [
        ("x", "malformed_json")
    ]


def test_remove_rows_rewrites_files_in_place_and_preserves_types(spark, tmp_path):
    folder = tmp_path / "a %20 b"
    ts = datetime(2024, 3, 10, 12)
    rows = [
        (n, str(n % 2), ts, ts, Decimal("1.50"), {"k": [n]}, (n,)) for n in range(6)
    ]
    schema = "n long, k string, t timestamp, ntz timestamp_ntz, d decimal(5,2), "
    df = spark.createDataFrame(
        rows, schema + "m map<string,array<int>>, s struct<x:int>"
    )
    df.repartitionByRange(3, "n").write.parquet(str(folder))
    before = file_mtimes(folder, "*.parquet")
    for n_removed in (3, 0):
        to_delete_df = with_source_file(spark.read.parquet(str(folder))).filter("n < 3")
        assert remove_rows(to_delete_df, ["n", "k", "t"]) == n_removed
    assert sorted(collect_rows(spark.read.parquet(str(folder)))) == rows[3:]
    after = file_mtimes(folder, "*.parquet")
    assert after.keys() == before.keys() and len(after.items() & before.items()) == 1


def test_raw_bucket_is_queried_in_place_with_partition_pruning(spark, tmp_path, name):
    put(
        tmp_path,
        make_object_key(1, "_a: b"),
        envelope({"errorCode": "E"}, {"errorCode": 1}, 7) + "\n{",
    )
    put(tmp_path, make_object_key(1, "cut.gz"), b"\x1f\x8b")
    for invalid_key in (
        make_object_key(31),
        make_object_key(1, "deeper/f"),
        PREFIX + "f",
    ):
        put(tmp_path, invalid_key, envelope({}))
    crawl_log_bucket(spark, str(tmp_path), name)
    put(tmp_path, make_object_key(1), envelope({"a-b": "raw"}))
    put(tmp_path, make_object_key(2), "")
    view = crawl_log_bucket(spark, str(tmp_path), name)
    assert sorted(collect_rows(partition_totals(spark, name))) == [
        ("000011110000", "east", date(2024, 4, 1), 1, 3, 3, 1),
        ("000011110000", "east", date(2024, 4, 2), 2, 1, 0, 0),
    ]

    query_execution = (
        spark.table(view).filter("day(day) = 1 OR region = 'x'")._jdf.queryExecution()
    )
    optimized_plan = query_execution.optimizedPlan().toString()
    assert optimized_plan.index("listed(") < optimized_plan.rindex("Filter")
    query = f"SELECT max(record:['a-b']::string) FROM {view} WHERE day = '2024-04-01'"
    assert spark.sql(query).first()[0] == "raw"
