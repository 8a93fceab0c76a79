"""Tests for model outputs against held-out labels or a reference computation."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from auditlake.models import forecast, peer_groups, templates, triage
from auditlake.sources.tables import read_table
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows, table_rows


def area_under_roc(labelled_scores):
    positives = np.array([score for label, score in labelled_scores if label])[:, None]
    negatives = np.array([score for label, score in labelled_scores if not label])[
        None, :
    ]
    return ((positives > negatives) + 0.5 * (positives == negatives)).mean()


def first_deliveries(tables):
    events = sorted(
        table_rows(tables, "audit_events"),
        key=lambda e: e["delivered_at"],
        reverse=True,
    )
    return {event["event_id"]: event for event in events}


def decided_labels(tables):
    labels = sorted(
        table_rows(tables, "triage_labels"),
        key=lambda row: (row["labelled_at"], row["label_id"]),
    )
    return plain.group_by_key(
        (row["event_id"], row["suspicious"])
        for row in labels
        if row["suspicious"] is not None
    )


def test_classifier_meets_auc_threshold_on_held_out_labels(spark, tables):
    latest_labels = {
        event_id: labels[-1] for event_id, labels in decided_labels(tables).items()
    }
    actual = collect_rows(triage.classify_suspicious_events(spark, tables))
    expected = [
        (
            event_id,
            (
                "unlabelled"
                if event_id not in latest_labels
                else "test" if event_id[-1] in "0123" else "train"
            ),
            latest_labels.get(event_id),
        )
        for event_id in first_deliveries(tables)
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert all(0 <= score <= 1 for *_, score in actual)
    held_out = [(label, score) for _, split, label, score in actual if split == "test"]
    assert area_under_roc(held_out) >= 0.85


def test_classifier_is_independent_of_held_out_labels_and_partitioning(
    spark, made_up_tables
):
    events_df, labels_df = (
        read_table(spark, made_up_tables, name)
        for name in ("audit_events", "triage_labels")
    )
    flipped_labels_df = labels_df.withColumn(
        "suspicious", F.col("suspicious") != F.col("event_id").rlike("[0-3]$")
    )
    baseline_df = triage.suspicion_scores(events_df, labels_df).select(
        "event_id", "score"
    )
    perturbed_df = triage.suspicion_scores(
        events_df.repartition(5), flipped_labels_df
    ).select("event_id", "score")
    assert sorted(collect_rows(baseline_df)) == sorted(collect_rows(perturbed_df))


def test_classifier_returns_neutral_score_without_labels(spark, made_up_tables):
    events_df, labels_df = (
        read_table(spark, made_up_tables, name)
        for name in ("audit_events", "triage_labels")
    )
    scores_df = triage.suspicion_scores(events_df, labels_df.limit(0)).select("score")
    assert collect_rows(scores_df.distinct()) == [(0.5,)]


def test_every_event_after_baseline_gets_an_anomaly_score(spark, tables):
    events = first_deliveries(tables).values()
    cutoff = datetime(2024, 3, 15)
    known_principals = {
        event["principal"] for event in events if event["event_time"] < cutoff
    } - {None}
    expected = [
        (e["event_id"], e["principal"], e["principal"] in known_principals)
        for e in events
        if e["event_time"] >= cutoff
    ]
    actual = collect_rows(triage.score_unusual_activity(spark, tables))
    assert_same_rows([row[:3] for row in actual], expected)
    assert np.isfinite([score for *_, score in actual]).all()


def test_anomaly_score_meets_auc_threshold_on_unseen_labels(spark, given_tables):
    unanimous_labels = {
        event_id: labels[0]
        for event_id, labels in decided_labels(given_tables).items()
        if len(set(labels)) == 1
    }
    actual = collect_rows(triage.score_unusual_activity(spark, given_tables))
    labelled_scores = [
        (unanimous_labels[event_id], score)
        for event_id, *_, score in actual
        if event_id in unanimous_labels
    ]
    assert area_under_roc(labelled_scores) >= 0.75


def test_peer_groups(spark, tables):
    events = [
        event
        for event in table_rows(tables, "audit_events")
        if event["principal"] is not None
    ]
    services = sorted({event["event_source"] for event in events})
    usage = {
        principal: Counter(event_sources)
        for principal, event_sources in plain.group_by_key(
            (e["principal"], e["event_source"]) for e in events
        ).items()
    }
    profiles = {
        principal: np.array([counts[service] for service in services]) / counts.total()
        for principal, counts in usage.items()
        if counts.total() >= 10
    }

    actual = collect_rows(peer_groups.cluster_principals(spark, tables))
    cluster_profiles = plain.group_by_key(
        (cluster, profiles[principal]) for principal, _, cluster, _ in actual
    )
    assignments = {principal: cluster for principal, _, cluster, _ in actual}
    expected = [
        (
            principal,
            usage[principal].total(),
            assignments[principal],
            float(
                np.linalg.norm(
                    profile - np.mean(cluster_profiles[assignments[principal]], 0)
                )
            ),
        )
        for principal, profile in profiles.items()
    ]
    assert_same_rows(actual, expected)
    assert cluster_profiles.keys() <= set(range(8))
    total_sum_of_squares = np.var(list(profiles.values()), axis=0).sum() * len(profiles)
    assert sum(distance**2 for *_, distance in actual) <= total_sum_of_squares / 4


def test_peer_groups_are_independent_of_partitioning_and_handle_few_principals(
    spark, given_tables
):
    events_df = read_table(spark, given_tables, "audit_events")
    profiles_df = peer_groups.service_profiles(events_df)
    assert_same_rows(
        collect_rows(peer_groups.assign_peer_groups(profiles_df.repartition(5))),
        collect_rows(peer_groups.assign_peer_groups(profiles_df)),
    )
    single_principal_df = peer_groups.assign_peer_groups(profiles_df.limit(1))
    assert collect_rows(single_principal_df.select("cluster", "distance")) == [(0, 0.0)]
    assert peer_groups.assign_peer_groups(
        peer_groups.service_profiles(events_df.limit(0))
    ).isEmpty()


def test_peer_groups_handle_high_service_cardinality(spark):
    row_id = F.col("id")
    principal = F.floor(row_id / 400)
    service = F.when(row_id % 2 == 0, -1 - principal % 2).otherwise(row_id)
    events_df = spark.range(24_000).select(
        principal.cast("string").alias("principal"),
        service.cast("string").alias("event_source"),
    )
    actual = peer_groups.assign_peer_groups(
        peer_groups.service_profiles(events_df), n_groups=2
    ).collect()
    assert len(actual) == 60
    assert len({row.cluster for row in actual}) == 2
    assert len({(int(row.principal) % 2, row.cluster) for row in actual}) == 2
    # Each principal uses 200 services unique to it, as does each of the 29 others in its cluster.
    expected = np.sqrt(200 * (29**2 + 29)) / (400 * 30)
    assert np.allclose([row.distance for row in actual], expected)


def test_forecast_matches_least_squares_fit(spark, tables):
    counts = Counter(
        (e["account_id"], e["event_time"].date())
        for e in table_rows(tables, "audit_events")
    )
    days = [
        max(day for _, day in counts) + timedelta(offset) for offset in range(-27, 8)
    ]
    design_matrix = np.array(
        [
            [day_index, *(day.weekday() == w for w in range(7))]
            for day_index, day in enumerate(days)
        ],
        float,
    )
    expected = []
    for account in {account for account, day in counts if day in days}:
        coeffs = np.linalg.lstsq(
            design_matrix[:28], [counts[account, day] for day in days[:28]]
        )[0]
        expected += [
            (
                account,
                day,
                round(max(float(row @ coeffs), 0.0), 3),
                round(float(coeffs[0]), 6),
            )
            for day, row in zip(days[28:], design_matrix[28:])
        ]
    assert_same_rows(
        collect_rows(forecast.forecast_log_volume(spark, tables)), expected
    )


def test_templates_cover_every_message(spark, tables):
    events = first_deliveries(tables).values()
    expected = Counter(
        e["error_code"] for e in events if (e["error_message"] or "").strip()
    )
    result_df = templates.error_message_templates(spark, tables)
    assert (
        dict(collect_rows(result_df.groupBy("error_code").sum("n_events"))) == expected
    )
    assert result_df.count() <= 3 * len(expected)


def test_learns_templates_and_flags_new_ones(spark):
    # The messages are synthetic.
    baseline_messages = [
        f"Quota for {resource} exceeded in {region}"
        for resource in ("disks", "keys", "queues")
        for region in ("east", "west", "north")
    ]
    baseline_messages += [
        'No table "a b" in zone-1',
        'No table "c" in zone-22',
        "Key is disabled",
        "Key is expired",
    ]
    rows = [(message, datetime(2024, 3, 1)) for message in baseline_messages] + [
        ("Signature does not match", datetime(2024, 3, 20))
    ]
    events_df = spark.createDataFrame(
        rows, "error_message string, event_time timestamp_ntz"
    ).selectExpr(
        "*",
        "error_message AS event_id",
        "event_time AS delivered_at",
        "'Failed' AS error_code",
    )
    assert_same_rows(
        collect_rows(
            templates.learn_templates(events_df).select(
                "template", "n_events", "is_new"
            )
        ),
        [
            ("Quota for <*> exceeded in <*>", 9, False),
            ("No table <*> in <*>", 2, False),
            ("Key is disabled", 1, False),
            ("Key is expired", 1, False),
            ("Signature does not match", 1, True),
        ],
    )


def test_template_learning_iterates_until_convergence(spark):
    # The messages are constructed so that each pass can detect only one more wildcard position.
    rows = [
        (f"Cannot {a}{b}{c} {a}{b} {a} now",) for a, b, c in product("xyz", repeat=3)
    ]
    events_df = spark.createDataFrame(rows, "error_message string").selectExpr(
        "*",
        "error_message AS event_id",
        "timestamp_ntz '2024-03-01' AS event_time",
        "timestamp_ntz '2024-03-01' AS delivered_at",
        "'Failed' AS error_code",
    )
    result_df = templates.learn_templates(events_df).select("template", "n_events")
    assert collect_rows(result_df) == [("Cannot <*> <*> <*> now", 27)]
