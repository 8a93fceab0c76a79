"""Tests that Arrow batches sent to Python workers stay bounded regardless of partition size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from auditlake.llm import decontamination, exchange, tasks, toxicity
from auditlake.llm.arrays import BATCH_BYTES
from auditlake.llm.jaccard_join import find_near_duplicate_groups
from auditlake.llm.substring_dedup import remove_repeated_substrings
from auditlake.workspace import bounded_batches, materialize_in_bounded_batches

N_TEXTS, N_WORDS = 200, 600
TEXT_BYTES = 65 * N_WORDS - 1
MAX_BATCH_BYTES = (2 << 20) + TEXT_BYTES
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def docs(spark):
    """Build a single 8 MB partition of synthetic texts. Only texts 0 and 199 are duplicates."""
    start = F.col("id") % (N_TEXTS - 1) * N_WORDS
    word_ids = F.sequence(start, start + N_WORDS - 1)
    words = F.transform(word_ids, lambda word_id: F.sha2(word_id.cast("string"), 256))
    return spark.range(0, N_TEXTS, 1, 1).select(
        F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text")
    )


@pytest.fixture
def oversized(spark, monkeypatch):
    """Return an accumulator counting oversized batches passed to ``exchange.balanced_batches``."""
    count = spark.sparkContext.accumulator(0)
    split_batches = exchange.balanced_batches
    limit = MAX_BATCH_BYTES

    def count_and_split(batches, column, n_bytes=BATCH_BYTES):
        for batch in batches:
            count.add(int(batch[column].nbytes > limit))
            yield from split_batches([batch], column, n_bytes)

    monkeypatch.setattr(exchange, "balanced_batches", count_and_split)
    return count


def test_substring_dedup_uses_bounded_batches(spark, docs, oversized):
    lengths = (
        remove_repeated_substrings(docs)
        .orderBy("doc_id")
        .select(F.length("kept"))
        .collect()
    )
    assert [size for (size,) in lengths] == [0, *[TEXT_BYTES] * (N_TEXTS - 2), 0]
    assert oversized.value == 0
    assert spark.conf.get(ARROW_BATCH_SETTING, None) is None


def test_near_duplicate_detection_uses_bounded_batches(spark, docs, oversized):
    groups = find_near_duplicate_groups(docs).orderBy("doc_id").collect()
    assert [row.component_id for row in groups] == [*range(N_TEXTS - 1), 0]
    assert oversized.value == 0
    assert spark.conf.get(ARROW_BATCH_SETTING, None) is None


def test_pipeline_materializes_lazy_stages_in_bounded_batches(spark, docs, monkeypatch):
    def compute_batch_sizes(spark, docs, sf_dir):
        def measure(batches):
            for batch in batches:
                yield batch.from_pydict(
                    {"n_bytes": [batch["text"].nbytes], "n_rows": [len(batch)]}
                )

        return docs.mapInArrow(measure, "n_bytes long, n_rows long")

    monkeypatch.setattr(corpus_pipeline, "read_text_table", lambda *_: docs)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("batch_sizes", compute_batch_sizes)]
    )
    batches = corpus_pipeline.run(spark, "unused").collect()
    assert sum(batch.n_rows for batch in batches) == N_TEXTS
    assert max(batch.n_bytes for batch in batches) <= MAX_BATCH_BYTES
    assert spark.conf.get(ARROW_BATCH_SETTING, None) is None


@pytest.mark.parametrize(
    ("stage", "n_rows"),
    [
        ("toxicity", N_TEXTS),
        ("repeated_passages", N_TEXTS - 2),
        ("decontamination", N_TEXTS),
        ("tokenization", N_TEXTS),
    ],
)
def test_standalone_stage_uses_bounded_batches(
    spark, docs, oversized, monkeypatch, tmp_path, stage, n_rows
):
    make_slices = tasks.balanced_slices
    limit = MAX_BATCH_BYTES

    def count_and_slice(sizes, n_bytes):
        oversized.add(int(sizes.sum() > limit))
        return make_slices(sizes, n_bytes)

    monkeypatch.setattr(tasks, "balanced_slices", count_and_slice)
    for module in (decontamination, toxicity):
        monkeypatch.setattr(module, "balanced_batches", exchange.balanced_batches)
    labels = docs.select("doc_id", F.lit(0).alias("toxic"))
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    items = spark.sql("SELECT 1L AS item_id, 'one two three four five' AS text")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    if stage != "repeated_passages":
        docs = docs.withColumn("text", F.repeat(F.lit("word "), TEXT_BYTES // 5))

    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, str(tmp_path))
    assert spark.conf.get(ARROW_BATCH_SETTING, None) is None
    assert len(result.collect()) == n_rows
    assert oversized.value == 0


def test_skips_materialization_when_batches_are_already_bounded(spark, docs):
    with bounded_batches(spark):
        assert materialize_in_bounded_batches(docs) is docs
