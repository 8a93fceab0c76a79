"""Tests for each raw log cleaning step against a pure-Python reference implementation."""

import json
import re
from collections import Counter

import pytest

from auditlake.plans import normalize
from auditlake.reports import delivery, raw_logs
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows, table_rows


def raw_lines(tables):
    for file in table_rows(tables, "log_files"):
        for line_no, line in enumerate(plain.split_lines(file["body"])):
            yield file["object_key"], line_no, plain.parse(line)


def raw_elements(tables):
    for key, line_no, value in raw_lines(tables):
        for position, element in enumerate(
            plain.at(value, "Records", of_kind="array") or []
        ):
            yield (key, line_no, position), element


def raw_records(tables):
    return [
        (record_key, element)
        for record_key, element in raw_elements(tables)
        if isinstance(element, dict)
    ]


def with_canonical_json(df):
    """Collect rows, normalizing JSON whitespace, escapes and key order in the last column."""
    return [
        (*row[:-1], row[-1] and plain.canonical_json(plain.parse(row[-1])))
        for row in collect_rows(df)
    ]


def n_members(value):
    return len(value) if isinstance(value, dict) else None


def test_scan_gzip_lines(spark, tables):
    expected = [
        (row["object_key"], line_no, line)
        for row in table_rows(tables, "gzip_objects")
        for line_no, line in enumerate(plain.split_lines(plain.gunzip(row["content"])))
    ]
    assert_same_rows(collect_rows(raw_logs.scan_gzip_lines(spark, tables)), expected)


def test_json_parse_summarizes_structure_per_line(spark, tables):
    def summarize_structure(value):
        if value is plain.INVALID:
            return "invalid", None, None, None, None
        nodes = [((), value), *plain.nodes(value)]
        kinds = Counter(plain.kind(child) for _, child in nodes)
        depth = max(
            len(steps) + isinstance(child, dict | list) for steps, child in nodes
        )
        return plain.kind(value), depth, kinds["long"], kinds["double"], kinds["null"]

    expected = [
        (key, line_no, *summarize_structure(value))
        for key, line_no, value in raw_lines(tables)
    ]
    assert_same_rows(collect_rows(raw_logs.json_parse(spark, tables)), expected)


def test_ascii_serialization_matches_reference_exactly(spark, tables):
    def serialize(record):
        with_placeholders = json.dumps(
            record, default=lambda number: f"<number {number.text}>"
        )
        return re.sub('"<number (.*?)>"', r"\1", with_placeholders)

    expected = [
        (*record_key, serialize(record)) for record_key, record in raw_records(tables)
    ]
    assert_same_rows(collect_rows(raw_logs.json_serialize(spark, tables)), expected)


def test_sanitize_keys(spark, tables):
    def summarize_sanitization(value):
        if value is plain.INVALID:
            return "not_json", None, None, None
        try:
            sanitized = plain.sanitize_keys(value)
        except plain.KeyCollisionError:
            return "collision", None, None, None
        n_renamed = sum(
            plain.clean_key(key) != key for key in plain.collect_keys(value)
        )
        return (
            "ok",
            n_renamed,
            len("".join(plain.collect_keys(sanitized))),
            plain.canonical_json(sanitized),
        )

    expected = [
        (key, line_no, *summarize_sanitization(value))
        for key, line_no, value in raw_lines(tables)
    ]
    assert_same_rows(
        with_canonical_json(raw_logs.sanitize_keys(spark, tables)), expected
    )


def test_counts_spellings_per_sanitized_key(spark, tables):
    key_counts = Counter(
        key for _, _, value in raw_lines(tables) for key in plain.collect_keys(value)
    )
    spelling_counts = Counter(map(plain.clean_key, key_counts))
    expected = [
        (key, plain.clean_key(key), n, spelling_counts[plain.clean_key(key)])
        for key, n in key_counts.items()
    ]
    assert_same_rows(collect_rows(raw_logs.strip_non_word(spark, tables)), expected)


def test_unnest_records(spark, tables):
    expected = [
        (
            *record_key,
            plain.at(element, "eventID"),
            n_members(element),
            plain.canonical_json(element),
        )
        for record_key, element in raw_elements(tables)
    ]
    assert_same_rows(
        with_canonical_json(raw_logs.unnest_records(spark, tables)), expected
    )


def n_dropped(before, after):
    return sum(
        (n_members(before[key]) or 0) - (n_members(after[key]) or 0) for key in before
    )


def test_drops_nested_fields(spark, tables):
    expected = []
    for record_key, record in raw_records(tables):
        pruned = plain.drop_fields(record, plain.DROPPED_FIELDS)
        sizes = [n_members(pruned.get(parent)) for parent, _ in plain.DROPPED_FIELDS]
        expected.append(
            (
                *record_key,
                n_dropped(record, pruned),
                *sizes,
                plain.canonical_json(pruned),
            )
        )
    assert_same_rows(
        with_canonical_json(raw_logs.drop_nested_fields(spark, tables)), expected
    )


@pytest.mark.parametrize(
    ("query", "pair"),
    list(
        zip(
            [raw_logs.drop_response_version, raw_logs.drop_request_maxitems],
            plain.DROPPED_FIELDS,
        )
    ),
)
def test_drops_single_field(spark, tables, query, pair):
    record_pairs = [
        (record_key, record, plain.drop_fields(record, [pair]))
        for record_key, record in raw_records(tables)
    ]
    expected = [
        (*record_key, n_dropped(record, pruned), plain.canonical_json(pruned))
        for record_key, record, pruned in record_pairs
    ]
    assert_same_rows(with_canonical_json(query(spark, tables)), expected)


def test_drops_fields_case_insensitively(spark, tables):
    expected = []
    for row, record in plain.flat_records(tables):
        pruned = plain.drop_fields(record, plain.DROPPED_FIELDS, plain.ascii_lower)
        counts = n_dropped(record, pruned), len(plain.collect_keys(pruned))
        expected.append(
            (row["flat_key"], row["line_no"], *counts, plain.canonical_json(pruned))
        )
    assert_same_rows(
        with_canonical_json(normalize.drop_fields_any_case(spark, tables)), expected
    )


def test_validate_files(spark, tables):
    validation_results = [
        (file["object_key"], *plain.validate_log_file(file["body"]))
        for file in table_rows(tables, "log_files")
    ]
    expected = [
        (key, status, line_no, len(records))
        for key, status, line_no, records in validation_results
    ]
    assert_same_rows(collect_rows(normalize.validate_files(spark, tables)), expected)


def test_backfill(spark, tables):
    expected = []
    for row in table_rows(tables, "gzip_objects"):
        if plain.is_log(row["object_key"]):
            status, _, records = plain.validate_log_file(plain.gunzip(row["content"]))
            outcome = {"ok": "written", "unreadable": "unreadable"}.get(
                status, "rejected"
            )
            expected.append(
                (
                    row["object_key"],
                    outcome,
                    len(records),
                    len("".join(plain.collect_keys(records))),
                )
            )
    assert_same_rows(
        collect_rows(normalize.backfill_gzip_objects(spark, tables)), expected
    )


def test_writes_flat_files(spark, tables):
    expected = []
    for file in table_rows(tables, "log_files"):
        status, _, records = plain.validate_log_file(file["body"])
        if status == "ok" and plain.is_log(file["object_key"]):
            event_ids = [plain.at(record, "eventID") for record in records] or [None]
            expected.append(
                (file["object_key"], len(records), event_ids[0], event_ids[-1])
            )
    assert_same_rows(
        collect_rows(normalize.sink_ndjson_gzip(spark, tables).drop("path")), expected
    )


def test_decodes_object_keys_from_notifications(spark, tables):
    expected = set()
    for notification in table_rows(tables, "object_notices"):
        s3_entity = plain.at(
            plain.parse(notification["payload"]), "Records", 0, "s3", of_kind="struct"
        )
        bucket = plain.at(s3_entity, "bucket", "name")
        key = plain.at(s3_entity, "object", "key")
        expected.add(
            (
                notification["notice_id"],
                bucket,
                key,
                plain.parse_notification_key(notification["payload"]),
            )
        )
    assert_same_rows(collect_rows(delivery.decode_object_key(spark, tables)), expected)


def test_find_unprocessed_files(spark, tables):
    processed_keys = {row["flat_key"] for row in table_rows(tables, "flat_lines")}
    readable_keys = {
        file["object_key"]
        for file in table_rows(tables, "log_files")
        if file["body"] is not None
    }
    notifications_by_key = plain.group_by_key(
        (plain.parse_notification_key(n["payload"]), n)
        for n in table_rows(tables, "object_notices")
    )
    expected = [
        (
            key,
            min(n["received_at"] for n in notifications),
            len({n["notice_id"] for n in notifications}),
            key in readable_keys,
        )
        for key, notifications in notifications_by_key.items()
        if plain.is_log(key) and plain.flat_key(key) not in processed_keys
    ]
    assert_same_rows(
        collect_rows(delivery.find_unprocessed_files(spark, tables)), expected
    )


def test_gzip_objects_are_decompressed_once_without_materializing_text(
    spark, given_tables
):
    lines_df = raw_logs.scan_gzip_lines(spark, given_tables)
    assert (
        lines_df._jdf.queryExecution().executedPlan().toString().count("MapInArrow")
        == 1
    )
    assert all(file.endswith("gzip_objects.parquet") for file in lines_df.inputFiles())


def test_find_unprocessed_files_pushes_down_null_body_filter(
    spark, given_tables, capsys
):
    delivery.find_unprocessed_files(spark, given_tables).explain("formatted")
    scans = [
        node for node in capsys.readouterr().out.split("\n\n") if "body:string" in node
    ]
    assert scans
    assert all("IsNull(body)" in scan for scan in scans)
