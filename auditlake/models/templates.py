"""Mine templates from free-text error messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.operators.events import first_deliveries
from auditlake.sources.tables import read_table
from auditlake.workspace import checkpointed, materialize_with_metric, stored

WILDCARD = "<*>"

_WORD = r"""(?:"[^"]*+"|'[^']*+'(?!\w)|\S)++"""
# Quoted text, anything with a digit, and names with inner punctuation, such as a:b/c or a.b.c.
_VARIABLE_PATTERN = r"""\A["']|\d|\w[:/@=]\w|\w\.\w+\.\w"""


def learn_templates(
    events: DataFrame, min_variants: int = 3, new_days: int = 7
) -> DataFrame:
    """Count failed events by error code and message template.

    Obvious variables are masked with wildcards first. Each pass then masks the positions where
    otherwise identical messages have at least ``min_variants`` distinct words, or where one already
    has a wildcard, until convergence. Messages are matched by hash, never compared pairwise. A
    template ``is_new`` if it first occurred in the ``new_days`` days ending at the latest message.
    """
    message = F.col("error_message")
    event_time = F.col("event_time")
    failures = first_deliveries(
        events, "error_code", message, event_time, where=message.rlike(r"\S")
    )
    words = F.regexp_extract_all(message, F.lit(_WORD), 0)
    templates, n_literals = _merge_templates(
        failures.select(
            "error_code",
            F.transform(
                words, lambda word: _mask_word(word, word.rlike(_VARIABLE_PATTERN))
            ).alias("words"),
            F.lit(1).alias("n_events"),
            event_time.alias("first_seen"),
            event_time.alias("last_seen"),
            message.alias("example"),
        )
    )
    prev_n_literals = None
    while n_literals != prev_n_literals:
        prev_n_literals = n_literals
        templates, n_literals = _merge_templates(
            _generalize_templates(templates, min_variants)
        )

    last_day = templates.agg(F.max("last_seen").cast("date")).scalar()
    return templates.select(
        "error_code",
        F.array_join("words", " ").alias("template"),
        "n_events",
        "first_seen",
        "last_seen",
        (F.datediff(last_day, F.col("first_seen").cast("date")) < new_days).alias(
            "is_new"
        ),
        "example",
    )


def _merge_templates(templates: DataFrame) -> tuple[DataFrame, int]:
    """Merge duplicate templates and return them with their total count of non-wildcard words."""
    merged = templates.groupBy("error_code", "words").agg(
        F.sum("n_events").alias("n_events"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("example").alias("example"),
    )
    return materialize_with_metric(
        checkpointed, merged, F.sum(F.size(F.array_remove("words", WILDCARD)))
    )


def _generalize_templates(templates: DataFrame, min_variants: int) -> DataFrame:
    """Put a wildcard at each position that varies among otherwise identical templates."""

    def hash_word(word: Column, position: Column) -> Column:
        return F.xxhash64("error_code", position, word)

    template_hash = F.aggregate(
        F.transform("words", hash_word),
        F.xxhash64(F.size("words")),
        lambda acc, x: acc.bitwiseXOR(x),
    )
    hashed_templates = templates.withColumn("whole", template_hash)
    # Messages of two words or fewer have too little context to show that they share a template.
    candidates = (
        hashed_templates.filter(F.size("words") > 2)
        .select("error_code", "whole", F.posexplode("words").alias("position", "word"))
        .withColumn(
            "rest",
            F.col("whole").bitwiseXOR(hash_word(F.col("word"), F.col("position"))),
        )
    )
    is_variable = (F.count("*") >= min_variants) | F.bool_or(F.col("word") == WILDCARD)
    variable_slots = stored(
        candidates.groupBy("rest", "position")
        .agg(is_variable.alias("varies"))
        .filter("varies")
    )
    wildcard_positions = (
        candidates.join(variable_slots, ["rest", "position"])
        .groupBy("whole")
        .agg(F.collect_set("position").alias("positions"))
    )
    masked_words = F.transform(
        "words", lambda word, i: _mask_word(word, F.array_contains("positions", i))
    )
    return hashed_templates.join(wildcard_positions, "whole", "left").withColumn(
        "words", masked_words
    )


def _mask_word(word: Column, is_variable: Column) -> Column:
    return F.when(is_variable, WILDCARD).otherwise(word)


def error_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures in the event table by message template, flagging new templates."""
    return learn_templates(read_table(spark, data_dir, "audit_events"))
