"""Test conversion driven by the cleaning jobs' arrival log. All keys and records are synthetic."""

import pytest

from auditlake.plans.flat_table import FlatTable
from auditlake.plans.incremental import convert_new_files
from auditlake.plans.normalize import arrival_log, flat_folder, normalize_files
from auditlake.plans.progress import ConversionCheckpoint
from auditlake.sources.filesystem import VersionLog
from auditlake.sources.objects import list_objects
from tests.support.buckets import PREFIX, envelope, file_mtimes, put, put_flat_file
from tests.support.compare import collect_rows


def test_version_log_length_uses_logarithmic_lookups(spark, tmp_path, monkeypatch):
    log = VersionLog(spark, str(tmp_path))
    for n in range(6):
        assert log.length() == n
        log.append({"n": n})
    assert log.latest() == log.last() == (5, {"n": 5}) and log.read(2) == {"n": 2}

    lookups = []
    monkeypatch.setattr(
        log, "has", lambda version: lookups.append(version) or version < 1_000_000
    )
    assert log.length() == 1_000_000 and len(lookups) <= 42


def test_lists_only_requested_folders(spark, tmp_path):
    for key in ("a/1", "a/x/2", "ab/3", "b/4", "5"):
        put(tmp_path, key, "")
    listing_df = list_objects(spark, str(tmp_path), within=["a", "b", "gone"])
    assert sorted(row.object_key for row in listing_df.collect()) == [
        "a/1",
        "a/x/2",
        "b/4",
    ]
    assert list_objects(spark, str(tmp_path), within=[]).collect() == []


def test_lists_only_days_in_arrival_log_and_noop_run_starts_no_job(
    spark, tmp_path, monkeypatch
):
    lake = str(tmp_path)
    table = FlatTable(spark, str(tmp_path / "table"))
    log = arrival_log(spark, lake)
    status_tracker = spark.sparkContext.statusTracker()

    def normalize(*files):
        rows = [
            (f"{PREFIX}east/2024/04/0{day}/{name}", body) for day, name, body in files
        ]
        normalize_files(
            spark.createDataFrame(rows, "object_key string, body string"), lake
        )

    def convert(arrivals=log):
        return convert_new_files(flat_folder(lake), table, arrivals=arrivals)

    def read_values():
        return sorted(n for (n,) in collect_rows(table.read().select("n")))

    normalize(*((day, "f", envelope({"n": day})) for day in (1, 2, 3)))
    assert convert() == 3

    put_flat_file(
        tmp_path / "flatfiles", "day=2024-04-03/shard=0/x_20240403T0000Z", {"n": 30}
    )
    before = file_mtimes(tmp_path), max(status_tracker.getJobIdsForGroup())
    assert convert() == 0
    assert (file_mtimes(tmp_path), max(status_tracker.getJobIdsForGroup())) == before

    normalize((1, "late", envelope({"n": 10})), (2, "f", "damaged since"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ConversionCheckpoint, "commit", lambda *_: 1 / 0)
        convert()
    assert (convert(), convert(), read_values()) == (2, 0, [1, 3, 10])
    assert (convert(arrivals=None), read_values()) == (1, [1, 3, 10, 30])
