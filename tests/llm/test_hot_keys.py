"""Tests that duplicate and empty texts do not cause bucket skew. All texts are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from auditlake.llm import exchange, minimizers, shingle_sets
from auditlake.llm.tasks import row_key, text_as_bytes
from tests.llm.support import documents, random_text
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def docs(spark):
    """Return equal numbers of identical rows, empty texts with null IDs, and distinct documents."""
    rng = random.Random(1)
    duplicate = (0, random_text(rng, 150))
    rows = [
        row
        for n in range(1, 200)
        for row in (duplicate, (None, ""), (n, random_text(rng, 40)))
    ]
    return documents(spark, rows)


def screened(docs):
    segments = docs.select(
        *row_key(), F.lit(0).alias("base"), text_as_bytes().alias("text")
    )
    return minimizers.screen_for_repeats(
        segments.filter(F.length("text") >= 200), 200, 64
    )


def described(docs):
    return shingle_sets.compute_shingle_set_stats(docs, 5, 75)


@pytest.mark.parametrize(
    ("module", "run"), [(minimizers, screened), (shingle_sets, described)]
)
def test_buckets_are_not_skewed(docs, monkeypatch, module, run):
    bucket_sizes = {}

    def spy_exchange(texts, map_fn, dtypes, reduce_fn, schema, batch_bytes, n_buckets):
        def count_entries(bucket, entries):
            return pa.table({"bucket": [bucket], "n": [len(entries["row_id"])]})

        count_schema = "bucket long, n long"
        counts = exchange.exchange(
            texts, map_fn, dtypes, count_entries, count_schema, 8000, n_buckets
        )
        bucket_sizes.update(counts.collect())
        return exchange.exchange(
            texts, map_fn, dtypes, reduce_fn, schema, batch_bytes, n_buckets
        )

    monkeypatch.setattr(exchange, "_ENTRIES_PER_BUCKET", 200)
    monkeypatch.setattr(module, "exchange", spy_exchange)
    run(docs)
    for is_passthrough in (False, True):
        sizes = [
            n for bucket, n in bucket_sizes.items() if (bucket < 0) == is_passthrough
        ]
        assert max(sizes) < 0.12 * sum(sizes)


@pytest.mark.parametrize("run", [screened, described])
def test_multi_stage_shuffle_matches_single_stage(docs, monkeypatch, run):
    monkeypatch.setattr(exchange, "_ENTRIES_PER_BUCKET", 500)
    single_stage_rows = collect_rows(run(docs))
    monkeypatch.setattr(exchange, "_FAN_OUT", 4)
    multi_stage_df = run(docs)
    assert (
        multi_stage_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("GroupsInArrow")
        == 3
    )
    assert single_stage_rows
    assert_same_rows(collect_rows(multi_stage_df), single_stage_rows)
