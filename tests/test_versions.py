"""Tests for parsing S3 notifications and fetching the notified versions. All data and clients are fake."""

import gzip
import io
import json
from datetime import datetime
from types import SimpleNamespace

import pytest

from auditlake.operators.envelopes import Cleaning
from auditlake.sources.notices import parse_versioned_notifications
from auditlake.sources.versions import (
    VERSION_SUFFIX,
    fetch_versions,
    make_s3_version_reader,
)
from auditlake.streaming.buckets import clean_notified_versions, read_journal
from tests.support.buckets import PREFIX, envelope, put, read_records
from tests.support.compare import collect_rows

RECEIVED_AT = datetime(2024, 4, 15)


def record(key, event="ObjectCreated:Put", **metadata):
    return {
        "eventName": event,
        "s3": {"bucket": {"name": "x"}, "object": {"key": key, **metadata}},
    }


def create_notifications_df(spark, *payloads):
    rows = [(RECEIVED_AT, payload) for payload in payloads]
    return spark.createDataFrame(rows, "received_at timestamp_ntz, payload string")


def make_fake_store_connector(bodies_by_version):
    """Return a factory for fake S3 clients that serve bodies by version ID and deny access to ``locked``."""

    class ClientError(Exception):
        def __init__(self, code):
            super().__init__(code)
            self.response = {"Error": {"Code": code}}

    def get_object(**request):
        version_id = request["VersionId"]
        if version_id not in bodies_by_version:
            raise ClientError(
                "AccessDenied" if version_id == "locked" else "NoSuchVersion"
            )
        return {
            "Body": io.BytesIO(gzip.compress(bodies_by_version[version_id].encode()))
        }

    exceptions = SimpleNamespace(ClientError=ClientError)
    return lambda: SimpleNamespace(get_object=get_object, exceptions=exceptions)


def test_parses_all_created_objects_from_notifications(spark):
    full_record = record("a+b", versionId="v", size=7, sequencer="0A")
    multi_record_payload = envelope(
        full_record | {"eventTime": "2024-04-14T09:30:00.5Z"},
        record("c", event=None),
        {},
    )
    sns_payload = json.dumps(
        {"Type": "Notification", "Message": envelope(record("d%2Be"))}
    )
    delete_payload = envelope(record("f", event="ObjectRemoved:DeleteMarkerCreated"))
    ignored_payloads = [
        delete_payload,
        '{"Event":"s3:TestEvent"}',
        multi_record_payload[:-9],
        '{"Records":7}',
        "[]",
        None,
    ]
    assert collect_rows(
        parse_versioned_notifications(
            create_notifications_df(
                spark, multi_record_payload, sns_payload, *ignored_payloads
            )
        )
    ) == [
        ("x", "a b", datetime(2024, 4, 14, 9, 30, 0, 500_000), "v", 7, "0A"),
        ("x", "c", RECEIVED_AT, None, None, None),
        ("x", "d+e", RECEIVED_AT, None, None, None),
    ]


def test_fetch_does_not_fall_back_to_latest_on_size_mismatch(spark, tmp_path):
    size = put(tmp_path / "x", "k", "latest").stat().st_size
    put(tmp_path / "x", f"k{VERSION_SUFFIX}1", "first")
    expected = {
        ("x", "k", "1", 3): (None, "first"),
        ("x", "k", "2", size + 1): ("superseded", None),
        ("x", "k", "3", size): (None, "latest"),
        ("x", "k", None, None): (None, "latest"),
        ("y", "k", "1", size): ("missing", None),
    }
    schema = "bucket string, object_key string, version_id string, size long"
    notifications_df = spark.createDataFrame(list(expected), schema)
    fetched_rows = collect_rows(
        fetch_versions(notifications_df, f"{tmp_path}/{{bucket}}")
    )
    assert {row[:4]: row[4:] for row in fetched_rows} == expected


def test_access_denied_is_not_treated_as_missing_version():
    read_version = make_s3_version_reader(make_fake_store_connector({"v": "text"}))
    assert (
        gzip.decompress(read_version("x", "k", "v")) == b"text"
        and read_version("x", "k", "gone") is None
    )
    with pytest.raises(Exception, match="AccessDenied"):
        read_version("x", "k", "locked")


def test_notified_versions_are_applied_in_sequencer_order(spark, tmp_path):
    key = PREFIX + "f"
    source_dir = str(tmp_path / "notices")
    lake_dir = str(tmp_path / "lake")
    put(tmp_path / "x", key, envelope({"n": "not announced yet"}))
    read_version = make_s3_version_reader(
        make_fake_store_connector({"zzz": envelope({"n": 1}), "a": envelope({"n": 2})})
    )
    sequencers = {"zzz": "00ff", "a": "100", "expired": "101"}
    records = (
        record(key, versionId=version_id, sequencer=sequencer)
        for version_id, sequencer in sequencers.items()
    )
    notifications_df = create_notifications_df(spark, envelope(*records))
    notifications_df.write.parquet(source_dir)

    stream_reader = spark.readStream.schema(notifications_df.schema)
    strict_config = Cleaning(fail_on_bad_file=True)
    clean_notified_versions(
        stream_reader.parquet(source_dir),
        f"{tmp_path}/{{bucket}}",
        lake_dir,
        strict_config,
        read_version=read_version,
    ).awaitTermination()
    assert list(read_records(tmp_path / "x" / "flatfiles").values()) == [[{"n": 2}]]
    status_by_version = dict(
        read_journal(spark, lake_dir).select("version_id", "status").collect()
    )
    assert status_by_version == {"zzz": "ok", "a": "ok", "expired": "superseded"}
