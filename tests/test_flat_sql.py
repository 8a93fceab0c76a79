"""Tests for SQL over flat files with executor-side file listing. All records are synthetic."""

import bz2
import gzip
from datetime import date

import pytest

from auditlake.plans import crawl, flat_sql
from tests.support.buckets import put, put_flat_file, unreadable
from tests.support.compare import collect_rows


def test_existing_temp_view_is_not_replaced(spark, tmp_path, name):
    put_flat_file(tmp_path, "f", {"n": 1}, {"n": 2})
    spark.range(1).createTempView("trail_own")
    name, sql = f"{name}_own", f"SELECT id, n FROM trail_own, {name}_own"
    actual = collect_rows(flat_sql.query_flat_files(spark, str(tmp_path), name, sql))
    assert sorted(actual) == [(0, 1), (0, 2)]
    assert [
        row.n_records for row in flat_sql.action_summary(spark, name).collect()
    ] == [2]
    assert spark.catalog.dropTempView("trail_own")


def test_no_file_is_listed_on_the_driver(spark, tmp_path, name):
    name = f"{name}_flat"
    put_flat_file(tmp_path, "day=2024-04-01/shard=0/a", {"n": 1}, {"n": 2})
    next_day_file = put_flat_file(tmp_path, "day=2024-04-02/shard=0/b", {"n": 3})
    put(tmp_path, "plain.json", b'\xef\xbb\xbf{"n":4}\r\n[]\n{"n":5,"s":"\xff"}')
    put(tmp_path, "packed.bz2", bz2.compress(b'{"n":6}\n'))
    put(
        tmp_path,
        "members.gz",
        gzip.compress(b'{"n":7}\n') + gzip.compress(b'{"n":8}\n'),
    )
    put(tmp_path, "empty.gz", b"")
    put_flat_file(tmp_path, "_hidden", {"n": 9})
    metrics = spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics
    n_discovered_before = metrics.METRIC_FILES_DISCOVERED().getCount()

    full_scan_sql = "SELECT * FROM trail_flat"
    actual = collect_rows(
        flat_sql.query_flat_files(spark, str(tmp_path), name, full_scan_sql)
    )
    assert [
        row.n_records for row in flat_sql.action_summary(spark, name).collect()
    ] == [8]
    assert metrics.METRIC_FILES_DISCOVERED().getCount() == n_discovered_before
    assert sorted(actual) == sorted(collect_rows(spark.table(name)))
    assert not spark.catalog.tableExists("trail_flat")

    single_day_sql = "SELECT n, _day FROM trail_flat WHERE _day = '2024-04-01'"
    with unreadable([next_day_file]):
        actual = collect_rows(flat_sql.query_crawled(spark, name, single_day_sql))
        with pytest.raises(Exception, match="Cannot read the file day=2024-04-02"):
            crawl.fetch_lines(spark, name).collect()
    assert sorted(actual) == [(1, date(2024, 4, 1)), (2, date(2024, 4, 1))]
