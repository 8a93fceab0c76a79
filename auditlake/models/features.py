"""Event features used to train the models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NULL_PLACEHOLDER = "(none)"


def traits() -> dict[str, Column]:
    """Return coarse, non-null categorical feature columns for the event table.

    IP addresses and user agents are truncated to their network prefix and product, so that models
    generalize to related values.
    """
    features = {
        "action": F.col("event_name"),
        "outcome": F.col("error_code"),
        "region": F.col("region"),
        "network": F.regexp_extract("source_ip", r"\A[^.:]*(?:[.:][^.:]*)?", 0),
        "client": F.regexp_extract("user_agent", r"\A[^\s.]*", 0),
        "identity": F.col("identity_type"),
        "second_factor": F.col("mfa"),
        "key_type": F.substring("access_key_id", 1, 2),
        "is_foreign": F.col("caller_account_id") != F.col("account_id"),
        "time_of_day": F.floor(F.hour("event_time") / 6),
    }
    return {
        name: F.coalesce(feature.cast("string"), F.lit(_NULL_PLACEHOLDER))
        for name, feature in features.items()
    }
