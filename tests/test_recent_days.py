"""Tests for runs that list only a bucket's recent date partitions. All files are synthetic."""

from datetime import date

import pytest

from auditlake.cli import main
from auditlake.sources.objects import list_objects
from tests.support.buckets import PREFIX, envelope, file_mtimes, put

DAYS = [
    "2023/12/31",
    "2024/03/31",
    "2024/04/01",
    "2024/04/02",
    "2024/10/01",
    "2025/01/01",
]
UNDATED_KEYS = ["loose", "120230/f", "r/2024/f", "r/x2023/f"]


@pytest.mark.parametrize(
    ("since", "days"),
    [(None, DAYS), (date(2024, 4, 2), DAYS[3:]), (date(2024, 1, 1), DAYS[1:])],
)
def test_listing_prunes_earlier_date_partitions(spark, tmp_path, since, days):
    for key in [*UNDATED_KEYS, *(f"r/{day}/f" for day in DAYS)]:
        put(tmp_path, PREFIX + key, "")
    listed_objects = list_objects(spark, str(tmp_path), since=since).collect()
    expected = {*UNDATED_KEYS, *(f"r/{day}/f" for day in days)}
    assert {row.object_key.removeprefix(PREFIX) for row in listed_objects} == expected


def test_full_run_backfills_only_skipped_partitions(spark, tmp_path, name):
    bucket = tmp_path / "bucket"
    lake = tmp_path / "lake"

    def run_pipeline(*options):
        main(["run", str(bucket), str(lake), "--table", name, *options])
        return sorted(row.day for row in spark.table(name).collect())

    for day in DAYS:
        put(bucket, f"{PREFIX}r/{day}/f", envelope({"day": day}))
    assert run_pipeline("--since", "2024-04-02") == DAYS[3:]
    mtimes_before = file_mtimes(lake, "*.parquet")
    assert run_pipeline() == run_pipeline("--since", "3d") == DAYS
    assert mtimes_before.items() <= file_mtimes(lake, "*.parquet").items()
