"""Tests for cleaning a bucket of real gzip files. All keys and corrupt contents are synthetic."""

import gzip
import json

import pytest
from pyspark.errors import SparkRuntimeException

from auditlake.functions.json_text import NestedFields
from auditlake.operators.envelopes import UNWANTED_FIELDS, Cleaning, check_files
from auditlake.plans import normalize
from auditlake.reports.raw_logs import decompress_lines, list_corrupt_objects
from auditlake.sources.objects import fetch_texts, list_objects, store_objects
from auditlake.sources.snapshots import SnapshotTable
from tests.support.buckets import PREFIX, envelope, put, read_records
from tests.support.compare import collect_rows

LINE_SCHEMA = "file_key string, line_no int, line string"


def make_files_df(spark, *bodies):
    return spark.createDataFrame(
        [(f"k{n}", body) for n, body in enumerate(bodies)],
        "object_key string, body string",
    )


def cleaned(spark, record: str, **options) -> str:
    files_df = make_files_df(spark, '{"Records":[' + record + "]}")
    return check_files(files_df, Cleaning(**options)).first().records[0]


@pytest.mark.parametrize(
    ("record", "expected"),
    [
        ('{"X-Req-Id":"a-b","a_b":1}', '{"XReqId":"a-b","a_b":1}'),
        ('{"l":[{"a:b":{"c.d":1}}]}', '{"l":[{"ab":{"cd":1}}]}'),
        ('{"café-x":1,"---":2}', '{"caféx":1,"":2}'),
        ('{"s":"k-v\\": z","n":null,"e":{},"l":[]}', None),
        ('{"a":1.10,"b":1e400,"c":-0,"d":0.12345678901234567890123}', None),
        (
            '{"responseelements":{"version":1,"amount":12.0}}',
            '{"responseelements":{"amount":12.0}}',
        ),
        ('{"responseelements":{"version":null}}', '{"responseelements":{}}'),
        (
            '{"request-parameters":{"max-items":5,"k":1}}',
            '{"requestparameters":{"k":1}}',
        ),
        ('{"responseElements":{"version":1},"requestParameters":{"maxItems":5}}', None),
        ('{"responseelements":null,"x":{"responseelements":{"version":1}}}', None),
        ('{"responseelements":"version"}', None),
    ],
)
def test_cleans_single_record(spark, record, expected):
    assert cleaned(spark, record) == (expected or record)


def test_cleaning_options(spark):
    record = '{"responseElements":{"Version":1,"é":2}}'
    case_insensitive_fields = NestedFields(UNWANTED_FIELDS, ignore_case=True)
    assert (
        cleaned(spark, record, drop=case_insensitive_fields)
        == '{"responseElements":{"é":2}}'
    )
    custom_fields = NestedFields((("responseElements", "é"),))
    assert (
        cleaned(spark, record, drop=custom_fields)
        == '{"responseElements":{"Version":1}}'
    )
    ascii_record = cleaned(spark, record, drop=NestedFields(()), ascii_only=True)
    assert ascii_record == '{"responseElements": {"Version": 1, "\\u00e9": 2}}'


def test_cleans_large_record_with_deep_nesting_and_many_escapes(spark):
    nested_json = '{"a-b":' * 400 + "1.0" + "}" * 400
    record = f'{{"t":"{'\\"x' * 500_000}","deep":{nested_json},"l":[{",".join(['{"k:v":1.5}'] * 50_000)}]}}'
    assert cleaned(spark, record) == record.replace("a-b", "ab").replace("k:v", "kv")


def test_validation_and_cleaning_use_no_shuffle_or_python_udf(spark, given_tables):
    valid_df = check_files(
        spark.read.parquet(f"{given_tables}/log_files.parquet")
    ).filter("status = 'ok'")
    plan = valid_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_listing_returns_all_keys_under_prefix_and_excludes_siblings(spark, tmp_path):
    expected_keys = [
        PREFIX + name
        for name in ("_a", ".b", "c:d %20+é", *(f"r{n}/2024/x" for n in range(300)))
    ]
    for key in (
        *expected_keys,
        PREFIX[:-1] + "-Digest/x",
        "other/" + PREFIX + "x",
        "top",
    ):
        put(tmp_path, key, b"123")
    assert sorted(
        collect_rows(list_objects(spark, str(tmp_path), PREFIX).drop("delivered_at"))
    ) == [(key, 3) for key in sorted(expected_keys)]
    assert (
        list_objects(spark, str(tmp_path), PREFIX[:-1]).count()
        == len(expected_keys) + 1
    )
    assert list_objects(spark, str(tmp_path)).count() == len(expected_keys) + 3
    assert list_objects(spark, str(tmp_path), "nothing/here/").isEmpty()


def test_rejects_path_traversal_outside_bucket(spark, tmp_path):
    put(tmp_path, "outside", "text")
    put(tmp_path, "bucket/inside", "text")
    keys_df = spark.createDataFrame(
        [("inside",), ("../outside",), (str(tmp_path / "outside"),)],
        "object_key string",
    )
    assert [
        row.found for row in fetch_texts(keys_df, str(tmp_path / "bucket")).collect()
    ] == [
        True,
        False,
        False,
    ]
    objects_df = keys_df.selectExpr("object_key AS path", "'x' AS content")
    with pytest.raises(Exception, match="Cannot store an object"):
        store_objects(objects_df, str(tmp_path / "bucket")).collect()


def test_bucket_is_cleaned_per_file_and_rerun_is_idempotent(spark, tmp_path):
    bucket = tmp_path / "bucket"
    lake = tmp_path / "lake"
    put(
        bucket,
        PREFIX + "a/bc",
        envelope({"n-o": 1}, {"n-o": 1}) + "\n" + envelope({"n-o": 3}),
    )
    put(bucket, PREFIX + "ab/c", envelope({"no": 4}))
    put(bucket, PREFIX + "empty", envelope())
    put(bucket, PREFIX + "bad", envelope({"no": 5}) + "\n{")
    put(bucket, PREFIX + "cut", gzip.compress(envelope({"no": 6}).encode())[:-3])
    put(bucket, "AuditLogs/000011110000/Trail-Digest/x", envelope({"no": 7}))

    for _ in range(2):
        report_df = normalize.normalize_folder(spark, str(bucket), str(lake))
        status_df = report_df.select("object_key", "status", "bad_line_no", "n_records")
        assert sorted(collect_rows(status_df)) == [
            (PREFIX + "a/bc", "ok", None, 3),
            (PREFIX + "ab/c", "ok", None, 1),
            (PREFIX + "bad", "malformed_json", 1, 0),
            (PREFIX + "cut", "unreadable", None, 0),
            (PREFIX + "empty", "ok", None, 0),
        ]
        records_by_file = read_records(lake / "flatfiles")
        assert sorted(
            [record["no"] for record in records] for records in records_by_file.values()
        ) == [
            [],
            [1, 1, 3],
            [4],
        ]


def test_quarantine_stores_invalid_files_with_rejection_reasons(spark, tmp_path):
    bodies = [envelope({}), '{"Records":[{"a":1,"a":2}]}', None, envelope({}) + "\n[]"]
    normalize.quarantine_bad_files(make_files_df(spark, *bodies), str(tmp_path))
    assert sorted(collect_rows(SnapshotTable(spark, str(tmp_path)).read())) == [
        ("k1", "duplicate_key", 0, bodies[1]),
        ("k2", "unreadable", None, None),
        ("k3", "bad_envelope", 1, bodies[3]),
    ]


def test_strict_mode_fails_on_invalid_file(spark, tmp_path):
    with pytest.raises(
        SparkRuntimeException, match="Rejected log file k1: malformed_json"
    ):
        normalize.quarantine_bad_files(
            make_files_df(spark, envelope({}), "{"),
            str(tmp_path),
            fail_on_bad_file=True,
        )
    assert SnapshotTable(spark, str(tmp_path)).version == -1


def test_corrupt_objects_are_reported(spark, tmp_path):
    objects_df = spark.createDataFrame(
        [("good", gzip.compress(b"a\n\nb")), ("plain", b"a")],
        "object_key string, content binary",
    )
    assert collect_rows(decompress_lines(objects_df, str(tmp_path))) == [
        ("good", 0, "a"),
        ("good", 1, ""),
        ("good", 2, "b"),
    ]
    assert collect_rows(list_corrupt_objects(spark, str(tmp_path))) == [("plain",)]
