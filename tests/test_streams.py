"""Tests for streaming jobs with restarts, replayed batches and late data. All rows are synthetic."""

import json
import os
from datetime import datetime, timedelta

import pytest

from auditlake.plans.flat_table import FlatTable
from auditlake.plans.incremental import convert_new_files
from auditlake.sources.logs import fetch_notified_logs
from auditlake.sources.snapshots import SnapshotTable
from auditlake.streaming import alerts, census, cleaning, conversion, events, key_uses
from auditlake.workspace import scratch_database
from tests.support.buckets import (
    PREFIX,
    envelope,
    collect_non_null_cells,
    put,
    put_flat_file,
    read_records,
)
from tests.support.compare import assert_same_rows, collect_rows

MIDNIGHT = datetime(2024, 3, 2)
NOTIFICATION_SCHEMA = "notice_id long, payload string"
EVENT_SCHEMA = (
    "event_id string, event_time timestamp_ntz, delivered_at timestamp_ntz, event_name string, "
    "event_source string, principal string, error_code string, identity_type string, "
    "access_key_id string, source_ip string, response_elements string"
)


def at(seconds):
    return MIDNIGHT + timedelta(seconds=seconds)


def make_event(event_id, seconds, delivered_seconds=None, **values):
    timestamps = {
        "event_time": at(seconds),
        "delivered_at": at(seconds if delivered_seconds is None else delivered_seconds),
    }
    return {
        "event_id": event_id,
        "event_name": "Get",
        "event_source": "s",
        **timestamps,
        **values,
    }


def make_notification(notification_id, key):
    return notification_id, json.dumps(
        {"Records": [{"s3": {"object": {"key": PREFIX + key}}}]}
    )


def rollback_last_checkpoint_commit(checkpoint_dir):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    last_batch_id = max(
        int(file.name) for file in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the source, run the query, then replay the batch after a simulated crash."""

    def run_and_replay(start_query, schema, rows):
        source_dir = str(tmp_path / "feed")
        spark.createDataFrame(rows, schema).write.parquet(source_dir, mode="append")
        start_query(
            spark.readStream.schema(schema).parquet(source_dir)
        ).awaitTermination()
        rollback_last_checkpoint_commit(next((tmp_path / "out").rglob("_progress")))
        start_query(
            spark.readStream.schema(schema).parquet(source_dir)
        ).awaitTermination()

    return run_and_replay


def test_only_new_and_rewritten_flat_files_are_converted(spark, tmp_path):
    source_dir = tmp_path / "flatfiles"
    table_name = f"{scratch_database(spark)}.trail"
    table = FlatTable(spark, str(tmp_path / "out"))

    def convert():
        convert_new_files(str(source_dir), table, table_name, max_files_per_batch=1)
        assert collect_non_null_cells(table.read()) == collect_non_null_cells(
            spark.table(table_name)
        )
        assert (
            spark.read.parquet(table.folder).count() == spark.table(table_name).count()
        )
        return collect_non_null_cells(
            spark.table(table_name), "source_file", "file_key", "line_no"
        )

    assert convert_new_files(str(source_dir), table) == 0
    assert table.read().isEmpty()

    put_flat_file(source_dir, "1", {"a": 1}, {"a": 1})
    assert convert() == convert() == [{"a": 1}, {"a": 1}]
    assert len(table.batches()) == 1

    a_year_ago = (datetime.now() - timedelta(days=365)).timestamp()
    os.utime(
        put_flat_file(source_dir, "2", {"a": "x", "b": True}), (a_year_ago, a_year_ago)
    )
    expected = [{"a.long": 1}, {"a.long": 1}, {"a.string": "x", "b": True}]
    assert convert() == expected
    max((tmp_path / "out" / "_progress" / "commits").glob("*.json")).unlink()
    assert convert() == expected

    put_flat_file(source_dir, "1", {"a": 2})
    put_flat_file(source_dir, "2")
    assert convert() == [{"a.long": 2}]


def test_files_are_cleaned_on_notification(spark, tmp_path, deliver):
    bucket = tmp_path / "bucket"
    output_dir = tmp_path / "out"

    def start_query(stream_df):
        return cleaning.clean_notified_logs(stream_df, str(bucket), str(output_dir))

    def notify(*notifications):
        deliver(
            start_query,
            NOTIFICATION_SCHEMA,
            [make_notification(*args) for args in notifications],
        )
        return sorted(collect_rows(cleaning.read_file_outcomes(spark, str(output_dir))))

    put(bucket, PREFIX + "a b", envelope({"k-1": 1}))
    put(bucket, PREFIX + "bad", "{")
    put(bucket, PREFIX + "never announced", envelope({}))
    assert notify((1, "a+b"), (1, "a+b"), (2, "bad"), (3, "late")) == [
        (PREFIX + "a b", "written", 1, 1),
        (PREFIX + "bad", "rejected", 1, 0),
        (PREFIX + "late", "missing", 1, 0),
    ]

    put(bucket, PREFIX + "a b", envelope({"k-1": 2}, {"k-1": 3}))
    put(bucket, PREFIX + "late", envelope())
    assert notify((4, "a%20b"), (5, "late"), (2, "bad")) == [
        (PREFIX + "a b", "written", 2, 2),
        (PREFIX + "bad", "rejected", 1, 0),
        (PREFIX + "late", "written", 2, 0),
    ]
    assert sorted(read_records(output_dir / "flatfiles").values(), key=len) == [
        [],
        [{"k1": 2}, {"k1": 3}],
    ]


def test_log_stream_is_ingested_exactly_once(spark, tmp_path, deliver):
    table = FlatTable(spark, str(tmp_path / "out"))
    table_name = f"{scratch_database(spark)}.trail"
    quarantine_dir = str(tmp_path / "quarantine")
    for rows in (
        [
            (PREFIX + "1", envelope({"a-a": 1})),
            (PREFIX + "bad", "[]"),
            ("foreign", envelope({})),
        ],
        [(PREFIX + "2", envelope({"aa": {"b": "x"}}))],
    ):
        deliver(
            lambda stream_df: conversion.ingest_log_stream(
                stream_df, table, table_name, quarantine_dir
            ),
            "object_key string, body string",
            rows,
        )
    assert collect_non_null_cells(
        spark.table(table_name), "object_key", "record_no"
    ) == [
        {"aa.long": 1},
        {"aa.struct.b": "x"},
    ]
    assert collect_rows(
        spark.read.parquet(quarantine_dir).select("object_key", "status")
    ) == [(PREFIX + "bad", "bad_envelope")]


def test_field_stats_count_each_line_once_regardless_of_order(spark, tmp_path, deliver):
    table = SnapshotTable(spark, str(tmp_path / "out"))
    for rows in (
        [("c", at(5), '{"a":[1,2]}'), ("d", at(9), '{"a":null}')],
        [("b", at(5), '{"a":[3]}'), ("z", at(1), '{"a":null}'), ("a", at(0), "cut {")],
    ):
        deliver(
            lambda stream_df: census.track_field_stats(stream_df, table),
            "flat_key string, written_at timestamp_ntz, line string",
            rows,
        )
    assert_same_rows(
        collect_rows(table.read()),
        [
            ("a", "array", 2, at(5), at(5), "b"),
            ("a[]", "long", 3, at(5), at(5), "b"),
            ("a", "null", 2, at(1), at(9), "z"),
        ],
    )


def test_stream_deduplication_keeps_first_delivery(spark, tmp_path, deliver):
    output_dir = str(tmp_path / "out")
    for rows in (
        [
            make_event("a", 0, 9, principal="second"),
            make_event("a", 0, 5, principal="first"),
            make_event("b", 0, 9),
        ],
        [
            make_event("b", 0, 9),
            make_event("a", 0, 10**6),
            make_event("ancient", -(10**8), 10**6),
        ],
    ):
        deliver(
            lambda stream_df: events.deduplicate_event_stream(stream_df, output_dir),
            EVENT_SCHEMA,
            rows,
        )
    deduplicated_df = spark.read.parquet(output_dir).select("event_id", "principal")
    assert_same_rows(
        collect_rows(deduplicated_df), [("a", "first"), ("b", None), ("ancient", None)]
    )
    state_df = spark.read.format("statestore").load(f"{output_dir}/_progress")
    assert state_df.select("key.*").columns == ["event_id"]
    assert {dtype for _, dtype in state_df.select("value.*").dtypes} == {"timestamp"}


def test_error_windows_update_across_batches(spark, tmp_path, deliver):
    output_dir = str(tmp_path / "out")
    for rows in (
        [
            make_event("a", -1),
            make_event("b", 0, error_code="E"),
            make_event("c", 300, 300 + 3601),
        ],
        [
            make_event("d", 299, 299 + 3600),
            make_event("e", 1, 10**6),
            make_event("f", 10**6),
        ],
    ):
        deliver(
            lambda stream_df: events.track_error_windows(stream_df, output_dir),
            EVENT_SCHEMA,
            rows,
        )
    assert_same_rows(
        collect_rows(
            events.error_windows_table(spark, output_dir).read().drop("event_source")
        ),
        [
            (at(-300), 1, 0, 0, 0.0),
            (at(0), 2, 1, 1, 0.5),
            (at(300), 0, 0, 1, None),
            (at(999_900), 1, 0, 0, 0.0),
        ],
    )


def test_late_denial_merges_two_bursts_across_midnight(spark, tmp_path, deliver):
    output_dir = str(tmp_path / "out")

    def send_denials(**times_by_principal):
        rows = [
            make_event(
                f"{principal}{time}",
                time,
                principal=principal,
                error_code="AccessDenied",
            )
            for principal, times in times_by_principal.items()
            for time in times
        ]
        deliver(
            lambda stream_df: alerts.track_denied_bursts(stream_df, output_dir),
            EVENT_SCHEMA,
            [*rows, make_event("fine", 0, principal="ann")],
        )
        return sorted(
            collect_rows(alerts.read_burst_alerts(spark, output_dir).drop("n_actions"))
        )

    assert send_denials() == []
    bo_alert = ("bo", at(0), at(4), 5)
    assert send_denials(ann=[-302, -301, -300, *range(300, 305)], bo=range(5)) == [
        ("ann", at(300), at(304), 5),
        bo_alert,
    ]
    assert send_denials(ann=[0, 304], cy=[1, 2, 3, 4, 305]) == [
        ("ann", at(-302), at(304), 9),
        bo_alert,
    ]


def test_burst_detection_prunes_unaffected_partitions(spark, tmp_path, deliver):
    output_dir = str(tmp_path / "out")
    day_seconds = 86_400

    def send_denials(*times):
        denial_fields = {"principal": "p", "error_code": "AccessDenied"}
        rows = [make_event(str(time), time, **denial_fields) for time in times]
        deliver(
            lambda stream_df: alerts.track_denied_bursts(
                stream_df, output_dir, min_events=3
            ),
            EVENT_SCHEMA,
            rows,
        )

    send_denials(-200, 100, -9 * day_seconds, 9 * day_seconds)
    pruned_days = [at(time).date() for time in (-9 * day_seconds, 9 * day_seconds)]
    pruned_files = [
        file
        for day in pruned_days
        for file in tmp_path.glob(f"**/*day={day}/**/*.parquet")
    ]
    original_contents = {file: file.read_bytes() for file in pruned_files}
    assert len(original_contents) == 4
    for file in original_contents:
        file.write_bytes(b"damaged on purpose, so that reading this day would fail")
    send_denials(400)
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert collect_rows(alerts.read_burst_alerts(spark, output_dir)) == [
        ("p", at(-200), at(400), 3, 1)
    ]


def test_key_use_matches_late_arriving_issuance(spark, tmp_path, deliver):
    output_dir = str(tmp_path / "out")
    response = '{"credentials":{"accessKeyId":"TK1"}}'
    issuance = make_event(
        "issue",
        10,
        event_name="AssumeRole",
        source_ip="home",
        response_elements=response,
    )

    def make_key_use(event_id, seconds, source_ip="away"):
        return make_event(event_id, seconds, access_key_id="TK1", source_ip=source_ip)

    for rows in (
        [
            make_key_use("early", 9),
            make_key_use("last", 3610),
            make_key_use("expired", 3611),
            make_key_use("own", 20, "home"),
            make_event("x", 10**7),
        ],
        [issuance, issuance, make_key_use("last", 3610), make_key_use("first", 10)],
    ):
        deliver(
            lambda stream_df: key_uses.match_key_uses(stream_df, output_dir),
            EVENT_SCHEMA,
            rows,
        )
    assert collect_rows(key_uses.read_misused_keys(spark, output_dir)) == [
        ("issue", "TK1", at(10), 2, at(10))
    ]


def test_key_use_matching_prunes_partitions_outside_join_range(
    spark, tmp_path, deliver
):
    output_dir = str(tmp_path / "out")
    day_seconds = 86_400

    def make_issuance(key, seconds):
        response = json.dumps({"credentials": {"accessKeyId": key}})
        issuance_fields = {
            "event_name": "AssumeRole",
            "source_ip": "home",
            "response_elements": response,
        }
        return make_event(f"issue {key}", seconds, **issuance_fields)

    def make_key_use(key, seconds):
        return make_event(f"use {key}", seconds, access_key_id=key, source_ip="away")

    unmatched_rows = [
        make_issuance("A", -1),
        make_key_use("B", 1),
        make_issuance("far", 9 * day_seconds),
        make_key_use("other", 9 * day_seconds),
    ]
    deliver(
        lambda stream_df: key_uses.match_key_uses(stream_df, output_dir),
        EVENT_SCHEMA,
        unmatched_rows,
    )
    pruned_files = list(
        (tmp_path / "out").glob(f"*/day={at(9 * day_seconds).date()}/*/*.parquet")
    )
    assert len(pruned_files) == 2
    for file in pruned_files:
        file.write_bytes(b"damaged on purpose, so that reading this day would fail")
    late_rows = [make_key_use("A", 5), make_issuance("B", -5)]
    deliver(
        lambda stream_df: key_uses.match_key_uses(stream_df, output_dir),
        EVENT_SCHEMA,
        late_rows,
    )
    assert_same_rows(
        collect_rows(key_uses.read_misused_keys(spark, output_dir)),
        [("issue A", "A", at(-1), 1, at(5)), ("issue B", "B", at(-5), 1, at(1))],
    )


def test_duplicate_notifications_load_file_once(spark, tmp_path, deliver):
    table = FlatTable(spark, str(tmp_path / "out"))
    table_name = f"{scratch_database(spark)}.trail"
    bucket = tmp_path / "bucket"
    quarantine_dir = str(tmp_path / "quarantine")

    def start_query(notifications_df):
        files_df = fetch_notified_logs(notifications_df, str(bucket))
        return conversion.ingest_log_stream(files_df, table, table_name, quarantine_dir)

    for key in ("1", "2"):
        put(bucket, PREFIX + key, envelope({"from": key}))
        deliver(
            start_query,
            NOTIFICATION_SCHEMA,
            [make_notification(1, "1"), make_notification(2, key)],
        )
    assert collect_non_null_cells(
        spark.table(table_name), "object_key", "record_no"
    ) == [{"from": "1"}, {"from": "2"}]
