"""Tests for jobs with overwritten, repaired or externally written inputs. All data is synthetic."""

import json
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from auditlake.cli import main
from auditlake.operators.choice import typed_path
from auditlake.operators.envelopes import check_files
from auditlake.plans import convert, crawl, foreign_parquet, normalize
from auditlake.plans.flat_sql import query_flat_files
from auditlake.plans.flat_table import FlatTable
from auditlake.plans.retention import apply_retention
from auditlake.sources import catalog
from auditlake.sources.objects import fetch_texts, list_objects, store_objects
from auditlake.sources.snapshots import SnapshotTable
from auditlake.sources.versions import VERSION_SUFFIX
from auditlake.streaming.buckets import (
    clean_notified_versions,
    convert_journalled_files,
    read_journal,
)
from tests.support.buckets import (
    PREFIX,
    envelope,
    file_mtimes,
    put,
    put_flat_file,
    read_records,
    unreadable,
)
from tests.support.compare import collect_rows


def test_corrupted_file_clears_previous_records(spark, tmp_path):
    bucket = tmp_path / "bucket"
    lake = tmp_path / "lake"
    for body, expected in (
        (envelope({"a": 1}), [{"a": 1}]),
        ("{", []),
        (envelope({}), [{}]),
    ):
        put(bucket, PREFIX + "f", body)
        normalize.normalize_folder(spark, str(bucket), str(lake))
        assert list(read_records(lake / "flatfiles").values()) == [expected]


def test_table_and_quarantine_stay_consistent_across_repairs_and_batch_sizes(
    spark, tmp_path, name
):
    bucket = tmp_path / "bucket"
    lake = tmp_path / "lake"

    def run(batch_bytes):
        convert.logs_to_table(
            spark, str(bucket), str(lake), name, batch_bytes=batch_bytes
        )
        quarantine_df = spark.read.parquet(str(lake / "quarantine")).select(
            "object_key"
        )
        return sorted(row.n for row in spark.table(name).collect()), collect_rows(
            quarantine_df
        )

    for n in range(3):
        put(bucket, f"{PREFIX}{n}", envelope({"n": n}) if n else "{")
    assert run(70) == run(1 << 30) == ([1, 2], [(PREFIX + "0",)])
    assert len(FlatTable(spark, str(lake / "parquettrails")).batches()) > 1
    mtimes_before = file_mtimes(lake)
    assert run(70)[0] == [1, 2] and file_mtimes(lake) == mtimes_before

    put(bucket, PREFIX + "0", envelope({"n": 0}))
    for n in (1, 2):
        put(bucket, f"{PREFIX}{n}", envelope())
    assert run(1 << 30) == ([0], [])


def test_object_keys_with_empty_segments_round_trip(spark, tmp_path):
    keys = ["a//b", "a/b", "a/%00/b", "/c/"]
    objects_df = spark.createDataFrame(
        [(key, key) for key in keys], "path string, content string"
    )
    store_objects(objects_df, str(tmp_path / "bucket")).collect()
    fetched_df = fetch_texts(
        list_objects(spark, str(tmp_path / "bucket")), str(tmp_path / "bucket")
    )
    assert sorted(collect_rows(fetched_df.select("object_key", "body"))) == sorted(
        zip(keys, keys)
    )
    assert [path.name for path in tmp_path.iterdir()] == ["bucket"]


def test_preserves_unpaired_surrogates_and_reports_parser_limits(spark):
    bodies = [
        r'{"Records":[{"responseelements":{"version":1},"s":"x\ud83d \\ud83d 😀"}]}',
        '{"Records":[{"a":' + "[" * 1100 + "]" * 1100 + "}]}",
        envelope({"s": "x" * 21_000_000}),
        "[" * 1100,
    ]
    files_df = spark.createDataFrame(
        list(enumerate(bodies)), "object_key string, body string"
    )
    results = check_files(files_df).select("status", "records").collect()
    assert [row.status for row in results] == [
        "ok",
        "too_large",
        "too_large",
        "malformed_json",
    ]
    assert json.loads(results[0].records[0]) == {
        "responseelements": {},
        "s": "x\ud83d \\ud83d 😀",
    }


def test_new_object_versions_replace_existing_rows(spark, tmp_path, name):
    notifications_path = str(tmp_path / "notices")
    lake = tmp_path / "lake"
    bucket_template = f"{tmp_path}/{{bucket}}"

    def notify_and_ingest(*versions):
        rows = []
        for bucket, version, body in versions:
            put(tmp_path / bucket, f"{PREFIX}a b{VERSION_SUFFIX}{version}", body)
            s3_object = {"key": f"{PREFIX}a+b", "versionId": str(version)}
            record = {"s3": {"bucket": {"name": bucket}, "object": s3_object}}
            rows.append((datetime(2024, 4, 15), json.dumps({"Records": [record]})))
        notifications_df = spark.createDataFrame(
            rows, "received_at timestamp_ntz, payload string"
        )
        notifications_df.write.parquet(notifications_path, mode="append")
        main(["watch", notifications_path, bucket_template, str(lake)])
        main(["convert", str(lake), "--buckets", bucket_template, "--table", name])
        return sorted(
            collect_rows(spark.table(name).select("bucket", "version_id", "n"))
        )

    original_body = envelope({"n": 1}, {"n": 1})
    updated_body = envelope({"n": 2})
    assert notify_and_ingest(
        ("x", 9, original_body),
        ("x", 10, updated_body),
        ("x", 11, "{"),
        ("y", 1, original_body),
    ) == [
        ("x", "10", 2),
        ("y", "1", 1),
        ("y", "1", 1),
    ]
    assert notify_and_ingest(("x", 9, original_body), ("y", 2, envelope())) == [
        ("x", "10", 2)
    ]
    assert list(read_records(tmp_path / "x" / "flatfiles").values()) == [[{"n": 2}]]
    rejected_df = read_journal(spark, str(lake)).filter("status != 'ok'")
    assert collect_rows(rejected_df.select("version_id", "status")) == [
        ("11", "malformed_json")
    ]
    mtimes_before = file_mtimes(lake)
    main(["convert", str(lake), "--buckets", bucket_template, "--table", name])
    assert file_mtimes(lake) == mtimes_before


def test_flat_files_support_typed_sql_queries(spark, tmp_path, name):
    tags = {f"t{n}": n for n in range(5100)} | {"deep": {"k": "v"}}
    records = [
        {"eventName": "Get", "n": 1, "l": [{"k": 2}]},
        {"eventname": 1.5, "n": "1"},
    ]
    put_flat_file(tmp_path, "f", *records, {"tags": tags})
    put(tmp_path, "g.gz", "[]\n{} x\n")
    sql = f"SELECT eventName, `eventname~2`, n.long, n.string, l[0].k, tags.t7.long FROM {name}"
    assert collect_rows(query_flat_files(spark, str(tmp_path), name, sql)) == [
        ("Get", None, 1, None, 2, None),
        (None, 1.5, None, "1", None, None),
        (None, None, None, None, None, 7),
    ]
    nested_field_expr = typed_path(
        crawl.view_schema(spark, name), ["tags", "deep", "k"], "string"
    )
    assert spark.sql(f"SELECT max({nested_field_expr}) FROM {name}").first()[0] == "v"


def test_crawl_unions_external_batches_and_reads_only_new_ones(spark, tmp_path, name):
    def write(batch, **columns):
        (tmp_path / batch).mkdir(exist_ok=True)
        pq.write_table(pa.table(columns), tmp_path / batch / "part.parquet")

    write("day=1", id=["a"], size=[1], ip=["x"])
    foreign_parquet.crawl_foreign_folder(spark, str(tmp_path), name)
    write("day 2", ID=["b"], size=[1.5], ip=[{"address": "y"}])
    write("3", id=["c"], size=[3], ip=["z"])
    with unreadable([tmp_path / "day=1" / "part.parquet"]):
        foreign_parquet.crawl_foreign_folder(spark, str(tmp_path), name)

    rows = [
        {k: v for k, v in row.asDict().items() if v}
        for row in spark.table(name).collect()
    ]
    assert sorted(rows, key=lambda row: row["_batch"]) == [
        {"_batch": "3", "id": "c", "size.long": 3, "ip": "z"},
        {"_batch": "day 2", "ID~2": "b", "size.double": 1.5, "ip.address": "y"},
        {"_batch": "day=1", "id": "a", "size.long": 1, "ip": "x"},
    ]


def test_retention_recovers_from_failure_and_skips_unaffected_partitions(
    spark, tmp_path, monkeypatch
):
    rows = [
        (event_id, datetime(2024, 3, day))
        for event_id, day in zip("aabcd", (1, 1, 1, 2, 9))
    ]
    table = SnapshotTable(spark, str(tmp_path / "t"), "event_time")
    archive_path = str(tmp_path / "a")
    table.write(
        spark.createDataFrame(rows, "event_id string, event_time timestamp_ntz")
    )
    label_rows = [
        (1, "b", 1, True),
        (2, "b", 2, None),
        (3, "c", 1, True),
        (4, "a", 1, False),
    ]
    labels_df = spark.createDataFrame(
        label_rows, ["label_id", "event_id", "labelled_at", "suspicious"]
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(table, "write", lambda *_: 1 / 0)
        apply_retention(table, archive_path, labels_df, "2024-03-05")
    assert table.read().count() == 5
    for _ in range(2):
        apply_retention(table, archive_path, labels_df, "2024-03-05")
    assert sorted(collect_rows(table.read())) == rows[2:] and table.version == 1
    assert collect_rows(spark.read.parquet(archive_path).drop("batch_id")) == rows[:2]
    assert len(list((tmp_path / "t").glob("v1-*/partition_day=*"))) == 1
    all_files_df = spark.read.parquet(str(tmp_path / "t"), recursiveFileLookup=True)
    assert set(collect_rows(all_files_df)) == set(rows[2:])


def test_recrawl_detects_overwritten_deleted_and_added_batches(spark, tmp_path, name):
    folder = tmp_path / "events"

    def write(batch, **columns):
        (folder / batch).mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), folder / batch / "part [0].parquet")

    def get_published_state(view):
        table_suffixes = [
            table.removeprefix(view)
            for table in catalog.list_tables_by_prefix(spark, f"{view}_")
        ]
        return (
            table_suffixes,
            spark.table(view).dtypes,
            sorted(collect_rows(spark.table(view))),
        )

    write("1", id=[1], agent=["a"])
    write("2", id=[2, 2], mfa=["true", None])
    write("3/hour=0", id=[3], mfa=[True])
    initial_changes_df = foreign_parquet.recrawl_folder(spark, str(folder), name)
    assert {row.change for row in initial_changes_df.collect()} == {"added"}
    assert {"mfa.string", "mfa.boolean"} < set(spark.table(name).columns)

    (folder / "1" / "part [0].parquet").unlink()
    write("2", id=[2, 2], mfa=[True, False])
    write("4%", id=[4], code=pa.array([None], pa.string()))
    with unreadable(folder.glob("3/*/*")):
        discovered_columns = foreign_parquet.crawl_foreign_folder(
            spark, str(folder), name
        )
    assert list(discovered_columns) == ["id", "mfa", "code"]
    assert collect_rows(foreign_parquet.recrawl_folder(spark, str(folder), name)) == [
        ("agent", "string", 1, 0, 1, 0, "removed"),
        ("code", "string", 0, 1, 0, 0, "added"),
        ("id", "long", 3, 3, 4, 4, "kept"),
        ("mfa", "boolean", 1, 2, 1, 3, "kept"),
        ("mfa", "string", 1, 0, 1, 0, "removed"),
    ]
    foreign_parquet.crawl_foreign_folder(spark, str(folder), f"{name}2")
    assert get_published_state(name) == get_published_state(f"{name}2")


def test_unversioned_store_falls_back_to_current_object(spark, tmp_path, name):
    notifications_path = str(tmp_path / "notices")
    lake = tmp_path / "lake"
    bucket_template = f"{tmp_path}/{{bucket}}"

    def notify_and_ingest(day):
        key = f"{PREFIX}r/2024/04/0{day}/f"
        put(tmp_path / "x", key, envelope({"n": day}))
        record = {
            "s3": {"bucket": {"name": "x"}, "object": {"key": key, "versionId": "v"}}
        }
        rows = [(datetime(2024, 4, day), json.dumps({"Records": [record]}))]
        notifications_df = spark.createDataFrame(
            rows, "received_at timestamp_ntz, payload string"
        )
        notifications_df.write.parquet(notifications_path, mode="append")
        stream_df = spark.readStream.schema(notifications_df.schema).parquet(
            notifications_path
        )
        clean_notified_versions(
            stream_df, bucket_template, str(lake)
        ).awaitTermination()
        return convert_journalled_files(bucket_template, str(lake), table, name)

    table = FlatTable(spark, str(lake / "table"))
    assert notify_and_ingest(1) == 1
    with unreadable(file_mtimes(lake, "*.parquet")):
        assert notify_and_ingest(2) == 1
    with unreadable(file_mtimes(lake, "*.parquet")):
        assert convert_journalled_files(bucket_template, str(lake), table, name) == 0
    assert sorted(row.n for row in spark.table(name).collect()) == [1, 2]
