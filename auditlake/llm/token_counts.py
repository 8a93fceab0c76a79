"""Count tokens in Arrow batches. Tasks return only the counts, and no shuffle is needed."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm.arrays import row_sums
from auditlake.llm.tasks import make_batched_text_udf, text_as_bytes
from auditlake.llm.vocabularies import token_lengths


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag for each row.

    ``vocabulary`` is a ``.json`` file from the tokenizers library or a SentencePiece ``.model``.
    No special tokens are added, and nothing is truncated. Batches are balanced by byte size. Texts
    are split at word boundaries the tokenizer never crosses, so a repeated word is encoded once.
    Very long text without spaces is also split before punctuation, except with SentencePiece,
    where that would change the token ids. An unbroken run of letters is never split.

    Null text is treated as empty and has no tokens. Each input row produces one output row,
    including duplicates and null ids. Other columns are ignored. Empty input returns no rows.
    """
    get_length_fn = token_lengths(docs.sparkSession, vocabulary)
    count_udf = make_batched_text_udf(
        lambda texts: pa.array(row_sums(*get_length_fn()(texts))), "long"
    )
    counts = docs.select(
        "doc_id",
        F.octet_length(text_as_bytes()).cast("long").alias("n_bytes"),
        count_udf(text_as_bytes()).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
