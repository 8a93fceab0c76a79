"""Tests for event deduplication across the different read strategies."""

import pytest
from pyspark.sql import functions as F

from auditlake.operators import events as event_operators
from auditlake.operators.events import (
    first_deliveries,
    selective_first_deliveries,
    is_successful_call,
)
from auditlake.plans.warehouse import deduplicate
from auditlake.sources.tables import read_table
from auditlake.workspace import stored
from tests.support.compare import assert_matches_sql

FIRST_LOGINS_SQL = """
SELECT event_id, principal
FROM (SELECT DISTINCT ON (event_id) * FROM audit_events ORDER BY event_id, delivered_at)
WHERE event_name = 'ConsoleLogin' AND error_code IS NULL AND mfa
"""


@pytest.fixture
def events(spark, made_up_tables):
    return read_table(spark, made_up_tables, "audit_events")


def is_successful_mfa_login():
    return is_successful_call("ConsoleLogin") & F.col("mfa")


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_never_selects_a_later_duplicate(events, made_up_tables):
    result_df = first_deliveries(events, "principal", where=is_successful_mfa_login())
    assert_matches_sql(result_df, made_up_tables, FIRST_LOGINS_SQL)


@pytest.mark.parametrize("limit", [0, 1000])
def test_selective_filter_broadcasts_ids_only_within_limit(
    events, made_up_tables, monkeypatch, limit
):
    monkeypatch.setattr(event_operators, "_MAX_BROADCAST_IDS", limit)
    result_df = selective_first_deliveries(
        events, "principal", where=is_successful_mfa_login()
    )
    assert ("Broadcast" in get_executed_plan(result_df)) == (limit > 0)
    assert_matches_sql(result_df, made_up_tables, FIRST_LOGINS_SQL)


def test_removes_duplicates_across_deduplicated_batches(events, made_up_tables):
    batch_df = stored(deduplicate(events))
    result_df = selective_first_deliveries(
        batch_df.union(batch_df), "principal", where=is_successful_mfa_login()
    )
    assert_matches_sql(result_df, made_up_tables, FIRST_LOGINS_SQL)


def test_deduplicated_table_uses_predicate_pushdown_without_shuffle(
    events, made_up_tables
):
    result_df = first_deliveries(
        stored(deduplicate(events)),
        "principal",
        where=is_successful_mfa_login(),
        distinct=True,
    )
    assert "Exchange" not in get_executed_plan(
        result_df
    ) and "PushedFilters: [IsNotNull(" in get_executed_plan(result_df)
    assert_matches_sql(result_df, made_up_tables, FIRST_LOGINS_SQL)
