"""Test that sketch-based estimates stay within their error bounds."""

import math
from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F

from auditlake.reports import estimates
from tests.support import plain
from tests.support.compare import collect_rows, table_rows


def is_close(estimate, exact):
    return abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_distinct_callers(spark, tables):
    events_by_account_day = plain.group_by_key(
        ((e["account_id"], e["event_time"].date()), e)
        for e in table_rows(tables, "audit_events")
    )

    def count_distinct(account, day, n_days, column):
        events = (
            e
            for days_ago in range(n_days)
            for e in events_by_account_day.get((account, day - timedelta(days_ago)), ())
        )
        return len({event[column] for event in events} - {None})

    actual_rows = collect_rows(estimates.approx_distinct_callers(spark, tables))
    assert sorted(row[:3] for row in actual_rows) == sorted(
        (*key, len(rows)) for key, rows in events_by_account_day.items()
    )
    for account, day, _, day_principals, week_principals, week_addresses in actual_rows:
        assert is_close(day_principals, count_distinct(account, day, 1, "principal"))
        assert is_close(week_principals, count_distinct(account, day, 7, "principal"))
        assert is_close(week_addresses, count_distinct(account, day, 7, "source_ip"))


def test_sketches_stay_small_at_high_cardinality(spark):
    events_df = spark.range(400_000).selectExpr(
        "'a' AS account_id",
        "CAST(date_add(DATE '2024-03-01', CAST(id % 2 AS int)) AS timestamp_ntz) AS event_time",
        "CAST(id div 2 + id % 2 * 100000 AS string) AS principal",
        "CAST(NULL AS string) AS source_ip",
    )
    summaries_df = estimates.daily_summaries(events_df)
    assert summaries_df.agg(F.max(F.length("principals"))).first()[0] < 20_000
    latest = (
        estimates.rolling_distinct_counts(summaries_df).orderBy(F.desc("day")).first()
    )
    assert is_close(latest.day_principals, 200_000) and is_close(
        latest.week_principals, 300_000
    )
    assert latest.week_addresses == 0


def test_download_quantiles(spark, tables):
    events = table_rows(tables, "audit_events")
    sizes_by_account = plain.group_by_key(
        (e["account_id"], e["bytes_out"]) for e in events if e["bytes_out"] is not None
    )
    actual_rows = collect_rows(estimates.approx_download_quantiles(spark, tables))
    assert sorted(row[0] for row in actual_rows) == sorted(sizes_by_account)
    for account, n, *quantiles, max_size in actual_rows:
        sorted_sizes = sorted(sizes_by_account[account])
        assert (n, max_size) == (len(sorted_sizes), sorted_sizes[-1])
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n) + 1, n)
            assert sorted_sizes[min_rank - 1] <= estimate <= sorted_sizes[max_rank - 1]


def assert_heavy_hitters(actual_rows, exact_counts):
    total = exact_counts.total()
    assert {address for address, n in exact_counts.items() if n >= 0.01 * total} <= {
        row[0] for row in actual_rows
    }
    for address, estimate, total_rows in actual_rows:
        assert total_rows == total and exact_counts[address] >= 0.005 * total
        assert abs(estimate - exact_counts[address]) <= 0.005 * total


def test_heavy_hitters(spark, tables):
    exact_counts = Counter(
        e["source_ip"]
        for e in table_rows(tables, "audit_events")
        if e["source_ip"] is not None
    )
    assert_heavy_hitters(
        collect_rows(estimates.heavy_hitter_addresses(spark, tables)), exact_counts
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    address_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 100 IN (1, 2) THEN 'warm' ELSE string(id) END"
    events_df = spark.range(300_000).selectExpr(f"{address_expr} AS source_ip")
    exact_counts = Counter(dict(collect_rows(events_df.groupBy("source_ip").count())))
    assert_heavy_hitters(collect_rows(estimates.heavy_hitters(events_df)), exact_counts)
