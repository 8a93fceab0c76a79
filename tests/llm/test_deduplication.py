"""Tests for Jaccard, substring and embedding deduplication against brute-force references."""

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest

from auditlake.llm import jaccard_join, queries, substring_dedup
from auditlake.llm.embedding_dedup import find_duplicate_embeddings
from auditlake.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from auditlake.llm.substring_dedup import (
    remove_repeated_substrings,
    with_deduplicated_text,
)
from auditlake.workspace import Scratch
from tests.llm import support
from tests.llm.support import documents, edge_case_rows, random_text, reference_sql
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    table_rows,
)


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["x", "y", random_text(rng, 1)])
    return " ".join(words)


def near_duplicate_rows():
    """Build rows with near-threshold groups, a transitive chain, shared passages, short texts and an exact tie."""
    rng = random.Random(3)
    original = random_text(rng, 120)
    passage = random_text(rng, 60)
    chain_text = random_text(rng, 150)
    texts = [apply_random_edits(rng, original, rng.randrange(7)) for _ in range(120)]
    texts += [f"{random_text(rng, rng.randrange(25))} {passage}" for _ in range(60)]
    for _ in range(40):
        texts.append(
            chain_text := apply_random_edits(rng, chain_text, rng.choice([1, 2, 3, 5]))
        )
    texts += [
        "A b C",
        "a B\tc",
        "a b",
        "É",
        "é",
        "1 2 3 4 5 6 7",
        "1 2 3 4 5 6 7 8",
        None,
        " ",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, 100))
    return [
        *edge_case_rows(),
        *rows,
        rows[0],
        (None, original),
        (None, "p q"),
        (None, "P q"),
        (1, ""),
    ]


@pytest.mark.parametrize("percent", [75, 40])
def test_near_duplicate_groups_match_brute_force(spark, percent):
    rows = near_duplicate_rows()
    actual = collect_rows(find_near_duplicate_groups(documents(spark, rows), percent))
    assert_same_rows(actual, support.reference_jaccard_groups(rows, percent))


def test_tiling_preserves_all_candidate_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_HOLDERS_PER_TILE", 16)
    rng = random.Random(7)
    sizes = [rng.randrange(80, 120) for _ in range(300)]
    postings = [
        (node % 2, node, rng.choice([0, node]), size, rng.randint(3 * size // 4, size))
        for node, size in enumerate(sizes)
    ]
    expected = [
        (a, b)
        for (key_a, a, comp_a, size_a, remaining_a), (
            key_b,
            b,
            comp_b,
            size_b,
            remaining_b,
        ) in combinations(postings, 2)
        if key_a == key_b
        and comp_a != comp_b
        and 175 * min(remaining_a, remaining_b) >= 75 * (size_a + size_b)
    ]
    prefixes = spark.createDataFrame(
        postings, ["place", "node", "component", "size", "left"]
    )
    pairs = jaccard_join._find_cross_component_pairs(
        prefixes, 75, Scratch(spark, "pairs")
    )
    assert_same_rows(collect_rows(pairs), expected)


def test_million_templated_pages_yield_pairs_only_with_base_template(spark):
    size_expr = "CASE WHEN id = 0 THEN 80 WHEN id < 4 THEN 100 ELSE 110 END AS size"
    prefixes = spark.range(1_000_000).selectExpr(
        "0L AS place", "id AS node", "id AS component", size_expr, "80 AS `left`"
    )
    pairs = jaccard_join._find_cross_component_pairs(
        prefixes, 75, Scratch(spark, "pairs")
    )
    assert_same_rows(collect_rows(pairs), [(0, 1), (0, 2), (0, 3)])


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(random.Random(4), 50)
    expected = [(2, text), (7, "twice"), (8, None), (9, ""), (9, ""), (None, "alone")]
    docs = documents(
        spark, [*expected, (5, text.replace("k", "K")), (None, text), (7, "twice")]
    )
    deduplicated = drop_near_duplicates(
        docs.union(documents(spark, [(3, f"{text} more")]))
    )
    assert deduplicated.columns == docs.columns
    assert_same_rows(collect_rows(deduplicated.select("doc_id", "text")), expected)


def repeated_span_rows(length):
    """Build rows with repeats of sizes around ``length``: overlapping, periodic and at text boundaries."""
    rng = random.Random(length)
    source = random_text(rng, 400).encode("ascii", "ignore").decode()
    texts = [
        source,
        "ab" * length,
        "z" * length,
        "y" * (length + 1),
        source[-length // 2 :],
    ]
    for size in [
        length - 1,
        length,
        length + 1,
        *rng.choices(range(1, 3 * length), k=60),
    ]:
        start = rng.choice([0, 7, rng.randrange(len(source))])
        texts.append(
            random_text(rng, rng.randrange(3))
            + source[start:][:size]
            + random_text(rng, size % 9)
        )
    passage = random_text(rng, length // 4)
    boilerplate = random_text(rng, length // 5)
    texts += [
        f"{passage}|{passage}",
        *(apply_random_edits(rng, source, 12) for _ in range(6)),
    ]
    texts += [
        f"{random_text(rng, 3)}{boilerplate}{random_text(rng, 2)}" for _ in range(40)
    ]
    duplicate = (99, random_text(rng, length))
    return [
        *edge_case_rows()[:12],
        *enumerate(texts, 100),
        duplicate,
        duplicate,
        (None, passage),
        (100, boilerplate),
    ]


@pytest.mark.parametrize(
    ("length", "screens"), [(200, (64, 8)), (200, ()), (75, (20,)), (3, (8,))]
)
def test_substring_dedup_matches_brute_force(spark, monkeypatch, length, screens):
    monkeypatch.setattr(substring_dedup, "_WINDOWS_PER_STRETCH", 700)
    rows = repeated_span_rows(length)
    deduplicated = collect_rows(
        remove_repeated_substrings(documents(spark, rows), length, screens)
    )
    actual = [(*row[:3], list(map(tuple, row[3]))) for row in deduplicated]
    assert_same_rows(actual, support.reference_substring_dedup(rows, length))


def test_substring_dedup_preserves_valid_utf8_and_columns(spark):
    shared = "0123456789abcdef"
    long_text = random_text(random.Random(5), 9000).replace(" ", "")
    rows = [(1, f"aé{shared}éb"), (2, f"cǩ{shared}èd"), (3, shared), (4, None), (5, "")]
    docs = documents(spark, rows)
    deduplicated = with_deduplicated_text(docs, length=16)
    assert deduplicated.columns == docs.columns
    assert sorted(collect_rows(deduplicated.select("doc_id", "text"))) == [
        (1, "ab"),
        (2, "cd"),
        *rows[3:],
    ]
    unchanged = remove_repeated_substrings(
        documents(spark, [(1, long_text)]), screens=(64,)
    )
    assert unchanged.first().kept == long_text.encode()


def vector_rows():
    """Build clusters with cosine similarities on both sides of 0.98, duplicates and degenerate vectors."""
    rng = np.random.default_rng(6)
    vectors = []
    for n_dims, n_rows in ((64, 150), (64, 30), (13, 40), (1, 4)):
        centroid = rng.standard_normal(n_dims)
        noise = rng.standard_normal((n_rows, n_dims)) * rng.uniform(
            0.05, 0.22, (n_rows, 1)
        )
        vectors += ((centroid + noise) * rng.uniform(0.1, 9, (n_rows, 1))).tolist()
    vectors += [vectors[0], vectors[0], [1e200, 1e200], [1e-200, 1e-200], [1.0, 2.0]]
    for degenerate in (
        None,
        [],
        [0.0, 0.0],
        [1.0, None, 2.0],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ):
        vectors += [degenerate, degenerate]
    rows = [(n, vector, 1 + (n % 7 == 3)) for n, vector in enumerate(vectors)]
    return [
        *rows,
        rows[1],
        (None, vectors[2], 1),
        (900, vectors[0], None),
        (901, vectors[0], None),
    ]


@pytest.mark.parametrize(
    "options", [{}, {"tile_rows": 16, "block_dims": 5, "group_rows": 24}]
)
def test_embedding_dedup_matches_brute_force(spark, options):
    rows, unit_vectors = vector_rows(), {}
    for index, (_, vector, label) in enumerate(rows):
        values = np.array(vector or [], float)
        if label is not None and np.isfinite(values).all() and values.any():
            values /= np.abs(values).max()
            unit_vectors[index] = (label, len(values)), values / np.linalg.norm(values)
    edges = [
        (a, b)
        for (a, (key_a, x)), (b, (key_b, y)) in combinations(unit_vectors.items(), 2)
        if key_a == key_b and x @ y >= 0.98
    ]
    ids = [row[0] for row in rows]
    endpoints = [node for edge in edges for node in edge]
    min_ids = [
        support.smallest_id(ids, component)
        for component in support.connected_components(len(rows), edges)
    ]
    expected = [
        (i, endpoints.count(n), min_id, i == min_id)
        for n, (i, min_id) in enumerate(zip(ids, min_ids))
    ]

    vectors = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )
    assert_same_rows(
        collect_rows(
            find_duplicate_embeddings(
                support.with_colliding_columns(vectors), **options
            )
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    vectors = spark.createDataFrame(
        [], "vec_id long, embedding array<float>, label int"
    )
    assert find_duplicate_embeddings(vectors).collect() == []
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


@pytest.mark.parametrize("query", [queries.near_duplicates, queries.embedding_groups])
def test_duplicate_group_queries_match_reference_sql(spark, given_tables, query):
    assert_matches_sql(
        query(spark, given_tables), given_tables, reference_sql(query.__name__)
    )


def test_repeated_substrings_query_matches_reference(spark, given_tables):
    rows = [
        (row["doc_id"], row["text"]) for row in table_rows(given_tables, "documents")
    ]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, retained, spans in support.reference_substring_dedup(
            rows, 200
        )
    ]
    assert_same_rows(
        collect_rows(queries.repeated_substrings(spark, given_tables)), expected
    )
