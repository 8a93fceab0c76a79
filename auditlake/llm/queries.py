"""Queries that run each operator with its production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm import byte_bpe, chat
from auditlake.llm.decontamination import flag_contaminated
from auditlake.llm.embedding_dedup import find_duplicate_embeddings
from auditlake.llm.html_extraction import extract_main_text
from auditlake.llm.importance import resample
from auditlake.llm.jaccard_join import find_near_duplicate_groups
from auditlake.llm.language_model import fit_language_model, score_texts
from auditlake.llm.substring_dedup import remove_repeated_substrings
from auditlake.llm.tasks import limit_arrow_batch_size
from auditlake.llm.token_counts import count_tokens
from auditlake.llm.token_files import read_token_files, write_token_files
from auditlake.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from auditlake.sources.tables import read_table, read_text_table
from auditlake.workspace import scratch_folder, stored

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Keep Arrow batches small: token IDs passing through two Python workers are buffered several times.
_BYTES_PER_TRANSFER = 2 << 20


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those with more than 512 tokens."""
    return count_tokens(
        _read_documents(spark, data_dir), "byte_bpe_50k.json", limit=512
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token shards, then read back a digest of each document."""
    output_dir = scratch_folder(spark, "tokens")
    documents_df = read_table(spark, data_dir, "documents")
    write_token_files(documents_df, output_dir, "word_bpe_49k.json", end_id=2)
    digests_df = read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        F.size("ids").cast("long").alias("n_tokens"),
        F.crc32(byte_bpe.as_uint32_bytes(F.col("ids"))).alias("ids_crc32"),
    )
    with limit_arrow_batch_size(spark, _BYTES_PER_TRANSFER):
        return stored(digests_df)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token IDs and decoded text."""
    ids = F.col("ids")
    digests_df = byte_bpe.encode(
        _read_documents(spark, data_dir), MULTILINGUAL_RANKS
    ).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(byte_bpe.as_uint32_bytes(ids), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decoded(spark, ids, MULTILINGUAL_RANKS), 256).alias(
            "decoded_sha256"
        ),
    )
    with limit_arrow_batch_size(spark, _BYTES_PER_TRANSFER):
        return stored(digests_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity classifier trained without the ``held_out`` labels."""
    documents_df = _read_documents(spark, data_dir)
    scored_df = score_toxicity(
        documents_df, train_toxicity_classifier(spark, documents_df, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def train_toxicity_classifier(
    spark: SparkSession, documents_df: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train on the ``labels`` table, holding out 20% of the documents for evaluation."""
    return fit_toxicity(
        documents_df, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 75% of a ``benchmark`` item."""
    return flag_contaminated(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each label's embeddings into connected components at cosine similarity >= 0.98."""
    return find_duplicate_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_text_table(spark, data_dir, "pages"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and summarize the result for each document."""
    return remove_repeated_substrings(
        _read_documents(spark, data_dir), length=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 75%."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), percent=75, shingle_words=5
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to ``benchmark`` and rank the sampled 5%."""
    target_df = read_table(spark, data_dir, "benchmark")
    resampled_df = resample(
        _read_documents(spark, data_dir), target_df, percent=5, min_words=20, seed=42
    )
    return resampled_df.select("doc_id", "n_features", "weight", "score", "rank")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained without the 10% ``held_out`` split."""
    documents_df = _read_documents(spark, data_dir)
    is_held_out = _is_held_out(one_in=10)
    model = fit_language_model(documents_df.filter(~is_held_out))
    return score_texts(documents_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def chat_digests(conversations_df: DataFrame) -> DataFrame:
    """Format conversation turns and compute digests using only the formatted output."""
    formatted = F.col("formatted")
    parsed_df = chat.format_reply_trees(
        chat.turns_to_reply_tree(conversations_df)
    ).select(
        "conv_id",
        chat.parse_turns(formatted).alias("turns"),
        F.array_join(chat.extract_loss_texts(formatted, F.col("loss_spans")), "").alias(
            "loss"
        ),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "documents")


def _is_held_out(one_in: int = 5) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % one_in == 0
