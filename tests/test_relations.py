"""Tests for graph and similarity queries against brute-force reference implementations."""

from collections import defaultdict
from itertools import combinations
from random import Random

import pytest

from auditlake.operators.graphs import connected_components, find_roots
from auditlake.operators.similarity import similar_sets
from auditlake.reports import identities
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows, table_rows


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return set(components.values())


def test_reachable_roles(spark, tables):
    events = table_rows(tables, "audit_events")
    assumed_roles = defaultdict(set)
    for event in events:
        if event["event_name"] == "AssumeRole" and event["error_code"] is None:
            assumed_roles[event["principal"]] |= {
                plain.at(plain.parse(event["request_parameters"]), "roleArn")
            } - {None}

    expected = []
    for user in {
        event["principal"] for event in events if event["identity_type"] == "User"
    } - {None}:
        visited, frontier = {user}, {(role, role) for role in assumed_roles[user]}
        for hops in range(1, len(assumed_roles) + 2):
            reached = plain.group_by_key(
                (role, first_hop) for role, first_hop in frontier if role not in visited
            )
            expected += [
                (user, role, hops, min(first_hops))
                for role, first_hops in reached.items()
            ]
            visited |= reached.keys()
            frontier = {
                (next_role, first_hop)
                for role, first_hops in reached.items()
                for first_hop in first_hops
                for next_role in assumed_roles.get(role, ())
            }
    assert_same_rows(
        collect_rows(identities.role_reachability(spark, tables)), expected
    )


def test_principals_linked_by_source_ip(spark, tables):
    principal_ips = {
        (event["principal"], event["source_ip"])
        for event in table_rows(tables, "audit_events")
        if event["principal"] is not None
        and event["identity_type"] in ("User", "Role", "Root")
    }
    principals_by_ip = plain.group_by_key(
        (ip, principal) for principal, ip in principal_ips if ip is not None
    )
    edges = [
        pair
        for principals in principals_by_ip.values()
        for pair in combinations(principals, 2)
    ]
    expected = [
        (
            principal,
            min(component),
            len(component),
            sum(principals[0] in component for principals in principals_by_ip.values()),
        )
        for component in reference_components(
            {principal for principal, _ in principal_ips}, edges
        )
        for principal in component
    ]
    assert_same_rows(
        collect_rows(identities.linked_principals(spark, tables)), expected
    )


def test_connected_components_with_long_path_star_and_isolated_nodes(spark):
    nodes = [f"n{i}" for i in range(400)]
    Random(1).shuffle(nodes)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], node) for node in nodes[200:350]),
        nodes[351:353],
    ]
    result_df = connected_components(
        spark.createDataFrame([(node,) for node in nodes], "node string"),
        spark.createDataFrame(edges, "a string, b string"),
    )
    nodes_by_component = plain.group_by_key(
        (component, node) for node, component in collect_rows(result_df)
    )
    assert set(map(frozenset, nodes_by_component.values())) == reference_components(
        nodes, edges
    )


def test_find_roots_resolves_long_chain_and_excludes_cycles(spark):
    chain = [(n, n - 1 if n else None) for n in range(130)]
    cycles = [(200, 201), (201, 202), (202, 200), (203, 200), (300, 300)]
    result_df = find_roots(
        spark.createDataFrame(chain + cycles, "node int, parent int")
    )
    assert_same_rows(collect_rows(result_df), [(n, 0, n) for n in range(130)])


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    rng = Random(threshold)
    sets = {
        f"o{i}": {
            "everywhere",
            *(f"i{int(rng.paretovariate(0.7))}" for _ in range(rng.randint(0, 12))),
        }
        for i in range(150)
    }
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]
    rows = [(owner, item) for owner, items in sets.items() for item in items]
    result_df = similar_sets(
        spark.createDataFrame(rows * 2, "owner string, item string"), threshold
    )
    assert_same_rows(
        collect_rows(result_df), [pair for pair in expected if pair[-1] >= threshold]
    )
