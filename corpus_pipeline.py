"""Convert raw documents to token ids, with toxicity filtering, deduplication and decontamination.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder containing the ``labels``
and ``benchmark`` tables. All stages except the last preserve the input columns. Empty input
produces empty output; see each operator's docstring for edge case handling.

Texts are sent to Python workers in small Arrow batches. To enforce this, a stage that ends in a
Python UDF materializes its result in the shared folder when called on its own, unless the session
already sets a batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm import byte_bpe
from auditlake.llm.decontamination import drop_contaminated
from auditlake.llm.jaccard_join import drop_near_duplicates
from auditlake.llm.queries import MULTILINGUAL_RANKS, train_toxicity_classifier
from auditlake.llm.substring_dedup import with_deduplicated_text
from auditlake.llm.toxicity import drop_toxic
from auditlake.sources.tables import read_table, read_text_table
from auditlake.workspace import Scratch, bounded_batches, materialize_in_bounded_batches


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags.

    Texts are scored in full, with null treated as empty. Identical texts get the same prediction;
    a score of exactly 0.5 counts as toxic.
    """
    with bounded_batches(spark):
        model = train_toxicity_classifier(spark, docs, sf_dir)
    return materialize_in_bounded_batches(drop_toxic(docs, model))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    The Jaccard similarity threshold of 0.75 is inclusive. One copy of a duplicate row is kept,
    but texts with no words are never dropped.
    """
    return drop_near_duplicates(docs, percent=75, shingle_words=5)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and drop documents left empty.

    Null, empty and shorter texts are unchanged. Very long texts are searched in chunks.
    """
    deduplicated = materialize_in_bounded_batches(
        with_deduplicated_text(docs, length=200)
    )
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    A match needs 75% of the item's shingles, anywhere in the text. Null and empty texts are kept.
    """
    with bounded_batches(spark):
        return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document to token ``ids`` and hash the decoded text for round-trip validation.

    Returns one row per input row, without truncation. A null or empty text has no ids.
    """
    encoded = byte_bpe.encode_and_decode(docs, MULTILINGUAL_RANKS).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )
    return materialize_in_bounded_batches(encoded)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in order, materializing each stage's output."""
    scratch = Scratch(spark, "corpus")
    docs = read_text_table(spark, sf_dir, "documents")
    previous_tables = []
    for _, stage in STAGES:
        with bounded_batches(spark):
            docs = scratch.store(stage(spark, docs, sf_dir))
        scratch.release(*previous_tables)
        previous_tables = [docs]
    return docs
