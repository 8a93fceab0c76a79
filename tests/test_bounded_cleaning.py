"""Test that bucket cleaning uses bounded batches. All keys and records are synthetic."""

from auditlake.plans.normalize import normalize_folder
from tests.support.buckets import PREFIX, envelope, put, read_records
from tests.support.transfers import LONG_RECORD, N_FILES, few_files_at_once


def test_cleaned_files_are_written_in_bounded_batches(spark, tmp_path):
    for n in range(N_FILES):
        put(tmp_path / "bucket", f"{PREFIX}{n}", envelope(LONG_RECORD))
    with few_files_at_once(tmp_path / "notes"):
        normalize_folder(spark, str(tmp_path / "bucket"), str(tmp_path / "lake"))
    assert (
        list(read_records(tmp_path / "lake" / "flatfiles").values())
        == [[LONG_RECORD]] * N_FILES
    )
