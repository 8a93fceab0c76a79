"""Test that object rewrites use bounded batches. All keys and records are synthetic."""

import json
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from auditlake.sources.rewrites import remove_rows, with_source_file
from auditlake.streaming.buckets import clean_notified_versions
from tests.support.buckets import PREFIX, envelope, put, read_records
from tests.support.transfers import LONG_RECORD, N_FILES, few_files_at_once


def test_large_row_group_is_rewritten_in_bounded_batches(spark, tmp_path):
    file = tmp_path / "part.parquet"
    row_ids = range(60_000)
    columns = {
        "key": [n % 7 for n in row_ids],
        "n": row_ids,
        "text": ["x" * 1000] * len(row_ids),
    }
    pq.write_table(pa.table(columns), file)
    to_delete_df = with_source_file(spark.read.parquet(str(file))).filter("key = 0")
    assert remove_rows(to_delete_df, ["key"]) == len(row_ids[::7])

    rewritten = pq.ParquetFile(file)
    row_groups = [
        rewritten.read_row_group(index) for index in range(rewritten.num_row_groups)
    ]
    assert [n for rows in row_groups for n in rows["n"].to_pylist()] == [
        n for n in row_ids if n % 7
    ]
    assert max(rows.nbytes for rows in row_groups) < 20_000_000


def test_notified_versions_are_written_in_bounded_batches(spark, tmp_path):
    def put_and_build_notification(key):
        put(tmp_path / "x", key, envelope(LONG_RECORD))
        s3_event = {"s3": {"bucket": {"name": "x"}, "object": {"key": key}}}
        return datetime(2024, 4, 1), json.dumps({"Records": [s3_event]})

    schema = "received_at timestamp_ntz, payload string"
    feed_dir = str(tmp_path / "feed")
    notifications = [put_and_build_notification(f"{PREFIX}{n}") for n in range(N_FILES)]
    spark.createDataFrame(notifications, schema).write.parquet(feed_dir)
    stream = spark.readStream.schema(schema).parquet(feed_dir)
    bucket_template = f"{tmp_path}/{{bucket}}"
    with few_files_at_once(tmp_path / "notes"):
        clean_notified_versions(
            stream, bucket_template, str(tmp_path / "lake")
        ).awaitTermination()
    assert (
        list(read_records(tmp_path / "x" / "flatfiles").values())
        == [[LONG_RECORD]] * N_FILES
    )
