"""Test that record repair uses bounded batches. All records are synthetic."""

import json

from pyspark.sql import functions as F

from auditlake.functions.json_text import NestedFields
from auditlake.plans.normalize import repair_records
from tests.support.buckets import read_records
from tests.support.transfers import LONG_RECORD, N_FILES, few_files_at_once


def test_repaired_files_are_written_in_bounded_batches(spark, tmp_path):
    line = F.lit(json.dumps(LONG_RECORD | {"Reply": {"Version": 1}})).alias("line")
    keys_df = spark.range(N_FILES).selectExpr("string(id) AS file_key", "0 AS line_no")
    fields = NestedFields((("reply", "version"),), ignore_case=True)
    target = tmp_path / "flat"
    with few_files_at_once(tmp_path / "notes"):
        repair_records(keys_df.select("*", line), fields, str(target))
    assert (
        list(read_records(target).values()) == [[LONG_RECORD | {"Reply": {}}]] * N_FILES
    )
