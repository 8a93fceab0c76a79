"""Forecast log volume, to size and schedule the conversion runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.sources.tables import read_table
from auditlake.workspace import checkpointed

_DAYS_PER_WEEK = 7


def forecast_next_week(events: DataFrame, n_weeks: int = 4) -> DataFrame:
    """Forecast each account's daily row count for the seven days after the table's last event.

    The model is a linear trend plus a per-weekday intercept, fitted by least squares to the daily
    counts of the last ``n_weeks``. Every weekday occurs equally often in that window, so the fit
    has a closed form: the slope is estimated across weeks, and each weekday's mean is extrapolated
    along the trend. Days without events contribute zero to both sums, so no gap filling is needed.
    """
    if n_weeks < 2:
        raise ValueError("A trend needs at least two weeks.")
    daily_counts = checkpointed(
        events.groupBy(
            "account_id", F.col("event_time").cast("date").alias("day")
        ).count()
    )
    last_day = F.lit(daily_counts.agg(F.max("day")).first()[0]).cast("date")

    day_index = n_weeks * _DAYS_PER_WEEK - 1 - F.datediff(last_day, "day")
    centered_week = F.floor(day_index / _DAYS_PER_WEEK) - (n_weeks - 1) / 2
    week_sum_of_squares = n_weeks * (n_weeks**2 - 1) / 12
    slope = F.sum(centered_week * F.col("count")) / (
        _DAYS_PER_WEEK * _DAYS_PER_WEEK * week_sum_of_squares
    )
    weekday_means = [
        F.sum(
            F.when(day_index % _DAYS_PER_WEEK == weekday, F.col("count")).otherwise(0)
        )
        / n_weeks
        for weekday in range(_DAYS_PER_WEEK)
    ]
    predicted = F.col("mean") + F.col("slope") * (_DAYS_PER_WEEK * (n_weeks + 1) / 2)
    return (
        daily_counts.filter(day_index >= 0)
        .groupBy("account_id")
        .agg(slope.alias("slope"), F.array(*weekday_means).alias("means"))
        .select("account_id", "slope", F.posexplode("means").alias("weekday", "mean"))
        .select(
            "account_id",
            F.date_add(last_day, F.col("weekday") + 1).alias("day"),
            F.round(F.greatest(predicted, F.lit(0.0)), 3).alias("predicted_rows"),
            F.round("slope", 6).alias("trend_per_day"),
        )
    )


def forecast_log_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each account's daily log volume for the coming week."""
    return forecast_next_week(read_table(spark, data_dir, "audit_events"))
