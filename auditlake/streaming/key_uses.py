"""Flag temporary access keys used from a different IP address than they were issued to.

An issuance or a use can arrive arbitrarily late, so state can never be evicted. Both are
therefore stored in day-partitioned tables rather than in the state store, and each batch reads
only the partitions that its rows can match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditlake.functions.expressions import once
from auditlake.functions.times import (
    SECONDS_PER_HOUR,
    explode_date_range,
    interval_seconds,
    time_bucket,
)
from auditlake.operators.events import ASSUME_ROLE, issued_key, is_successful_call
from auditlake.sources.batches import (
    BATCH_ID,
    read_batches,
    read_daily_partitions,
    write_batch,
    write_daily_partitions,
)
from auditlake.sources.snapshots import distinct_days
from auditlake.streaming.runner import format_batch_id, for_each_batch
from auditlake.workspace import cached

_MATCH_SCHEMA = (
    "issue_id string, issued_key string, issued_at timestamp_ntz, use_id string, "
    "used_at timestamp_ntz"
)


def match_key_uses(
    events: DataFrame,
    folder: str,
    window_seconds: int = SECONDS_PER_HOUR,
    n_salts: int = 8,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each key use from a different IP address, with its issuance, to ``<folder>/matches``.

    A use matches up to ``window_seconds`` after the issuance. Either may arrive first and with any
    delay, as they are stored in ``<folder>/issues`` and ``<folder>/uses``. Keys issued to services
    are excluded. The join is on access key, time slot and a salt, which spreads a hot key across
    multiple tasks.
    """
    issued_at = F.col("issued_at")
    used_at = F.col("used_at")
    window = interval_seconds(window_seconds)
    issuance_folder = f"{folder}/issues"
    use_folder = f"{folder}/uses"

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        batch_id = format_batch_id(batch_number)
        with cached(_extract_key_issuances(batch)) as issuances, cached(
            _extract_key_uses(batch)
        ) as uses:
            write_daily_partitions(issuances, issuance_folder, batch_id, issued_at)
            write_daily_partitions(uses, use_folder, batch_id, used_at)
            use_days = distinct_days(
                issuances, explode_date_range(issued_at, issued_at + window)
            )
            issuance_days = distinct_days(
                uses, explode_date_range(used_at - window, used_at)
            )
            stored_uses = read_daily_partitions(
                batch.sparkSession, use_folder, uses.schema, use_days
            )
            stored_issuances = read_daily_partitions(
                batch.sparkSession, issuance_folder, issuances.schema, issuance_days
            )
            prior_issuances = stored_issuances.filter(F.col(BATCH_ID) < batch_id)
            new_issuance_matches = _matches(
                issuances, stored_uses, window_seconds, n_salts
            )
            prior_issuance_matches = _matches(
                prior_issuances, uses, window_seconds, n_salts
            )
            write_batch(
                new_issuance_matches.union(prior_issuance_matches),
                f"{folder}/matches",
                batch_id,
            )

    events_with_ip = events.filter(F.col("source_ip").isNotNull())
    return for_each_batch(
        events_with_ip, process_batch, f"{folder}/_progress", trigger_interval
    )


def read_misused_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Read each issuance flagged by ``match_key_uses``, with its match count and first use time."""
    return (
        read_batches(spark, f"{folder}/matches", _MATCH_SCHEMA)
        .groupBy("issue_id", "issued_key", "issued_at")
        .agg(
            F.count_distinct("use_id").alias("n_uses"),
            F.min("used_at").alias("first_use_at"),
        )
    )


def _extract_key_issuances(events: DataFrame) -> DataFrame:
    return (
        events.filter(
            is_successful_call(ASSUME_ROLE)
            & ~F.col("identity_type").eqNullSafe("Service")
        )
        .select(
            F.col("event_id").alias("issue_id"),
            F.col("event_time").alias("issued_at"),
            F.col("source_ip").alias("issued_to"),
            once(issued_key()).alias("issued_key"),
        )
        .dropna()
        .distinct()
    )


def _extract_key_uses(events: DataFrame) -> DataFrame:
    uses = events.select(
        F.col("event_id").alias("use_id"),
        F.col("event_time").alias("used_at"),
        F.col("source_ip").alias("used_from"),
        F.col("access_key_id").alias("issued_key"),
    )
    return uses.dropna().distinct()


def _matches(
    issuances: DataFrame, uses: DataFrame, window_seconds: int, n_salts: int
) -> DataFrame:
    issued_at = F.col("issued_at")
    used_at = F.col("used_at")
    expires_at = issued_at + interval_seconds(window_seconds)
    slots = F.sequence(
        time_bucket(issued_at, window_seconds), time_bucket(expires_at, window_seconds)
    )
    salted_uses = uses.withColumns(
        {
            "slot": time_bucket(used_at, window_seconds),
            "salt": F.pmod(F.hash("use_id"), F.lit(n_salts)),
        }
    )
    return (
        issuances.withColumn("slot", F.explode(slots))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1))))
        .join(salted_uses, ["issued_key", "slot", "salt"])
        .filter(used_at.between(issued_at, expires_at))
        .filter(F.col("used_from") != F.col("issued_to"))
        .select("issue_id", "issued_key", "issued_at", "use_id", "used_at")
    )
