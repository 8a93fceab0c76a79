"""Tests for importance resampling against zlib and a pure-Python reference."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from auditlake.llm import queries
from auditlake.llm.importance import resample
from auditlake.llm.numbering import add_row_numbers
from auditlake.llm.span_crc import BLOCK_SIZE, compute_span_crcs
from auditlake.session import with_settings
from auditlake.workspace import Scratch
from tests.llm.support import documents, edge_case_rows, random_text
from tests.support.compare import assert_same_rows, collect_rows, table_rows

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def hash_ngrams(text):
    words = split_words(text)
    ngrams = (
        words[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(words) - n + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) % 10_000 for ngram in ngrams]


def reference_resample(rows, targets, percent):
    features = [hash_ngrams(text) for _, text in rows]
    src = Counter(bucket for buckets in features for bucket in buckets)
    tgt = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    src_total = src.total() + 10_000
    tgt_total = tgt.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000 * math.log((tgt[b] + 1) * src_total / ((src[b] + 1) * tgt_total))
        )
        for b in src
    }
    results, eligible = [], []
    for (doc_id, text), buckets in zip(rows, features):
        digest = hashlib.sha256(
            f"42:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        weight = sum(map(log_ratios.get, buckets))
        results.append([doc_id, len(buckets), weight, weight + gumbel_noise, None])
        eligible += results[-1:] * (len(split_words(text)) >= 20)
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[4] = rank
    return results


@settings(deadline=None)
@given(st.binary(min_size=1, max_size=9), st.integers(1, 700), st.randoms())
def test_overlapping_span_crcs_match_zlib(pattern, repeats, rng):
    content = pattern * repeats
    spans = [sorted(rng.sample(range(len(content) + 1), 2)) for _ in range(20)]
    crcs = compute_span_crcs(np.frombuffer(content, np.uint8), *np.array(spans).T)
    assert crcs.tolist() == [zlib.crc32(content[start:end]) for start, end in spans]


def test_span_crcs_match_zlib_at_block_boundaries_and_for_large_spans():
    content = random.Random(1).randbytes(3_000_001)
    ends = np.array([*range(1, 4 * BLOCK_SIZE + 2), len(content)])
    crcs = compute_span_crcs(
        np.frombuffer(content, np.uint8), np.zeros_like(ends), ends
    )
    assert crcs.tolist() == [zlib.crc32(content[:end]) for end in ends]


def test_resample_handles_edge_cases_and_ties(spark):
    rng = random.Random(2)
    rows = edge_case_rows() + [
        (100 + n, random_text(rng, 17 + n % 6)) for n in range(60)
    ]
    rows += (
        [(1000 + n, rows[-1][1]) for n in range(200)]
        + [rows[-1]] * 2
        + [(None, rows[-1][1])]
    )
    targets = [rows[-1][1], None, "", "One, two; ONE-two"]
    expected = reference_resample(rows, targets, 60)
    sampled_scores = [score for *_, score, rank in expected if rank]
    assert len(set(sampled_scores)) < len(sampled_scores) - 2

    target_df = documents(spark, [(None, text) for text in targets])
    result = resample(documents(spark, rows), target_df, percent=60)
    assert_same_rows(collect_rows(result.select(*COLUMNS)), expected)


def test_resample_handles_empty_source_or_target(spark):
    empty_df = documents(spark, [])
    rows = [(1, "a b " * 10)]
    assert resample(empty_df, documents(spark, rows)).isEmpty()
    result = resample(documents(spark, rows), empty_df, percent=100)
    assert_same_rows(
        collect_rows(result.select(*COLUMNS)), reference_resample(rows, [], 100)
    )


def test_row_numbers_are_sequential_across_partitions(spark):
    session = with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    df = add_row_numbers(
        session.range(500).selectExpr("id * 7 % 500 AS n"), Scratch(session, "t"), "n"
    )
    assert len(df.inputFiles()) > 4
    assert sorted(collect_rows(df)) == [(n, n) for n in range(500)]


def test_importance_sample_query_matches_reference(spark, given_tables):
    rows = [
        (row["doc_id"], row["text"]) for row in table_rows(given_tables, "documents")
    ]
    targets = [row["text"] for row in table_rows(given_tables, "benchmark")]
    result = queries.importance_sample(spark, given_tables)
    assert result.dtypes == [(name, "bigint") for name in COLUMNS]
    assert_same_rows(collect_rows(result), reference_resample(rows, targets, 5))
