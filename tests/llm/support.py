"""Small synthetic corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import auditlake.llm

# Column names that the operators use internally.
COLLIDING_COLUMNS = "row result row_id row_tag n_tokens ids score cut size node hash kept host key".split()

# Synthetic edge cases for tokenizers and splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  leading and trailing  ",
    "it's 'll 12 345 can't\tTAB\r\nline\x0bvt\x0cff\x1cfs\x00nul",
    "no  break  em 　 wide  line \u0085 next ▁ bar",
    "before <|endoftext|> after<|endoftext|><|startoftext|> <s> </s>",
    "é ́x ΟΔΟΣ Σ İstanbul straße 日本語 の テキスト 🙂🙂 👩‍💻",
    "a" * 3000,
    "word" + " " * 300 + "word\n" + "\n" * 50 + " x",
]


def random_text(rng: random.Random, n_words: int) -> str:
    syllables = "ka lo mi né su ta vö re in on th ere ß zu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def with_colliding_columns(frame: DataFrame) -> DataFrame:
    return frame.withColumns({name: F.lit("other") for name in COLLIDING_COLUMNS})


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return with_colliding_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge case texts, a very long text, a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, random_text(random.Random(1), 60_000)]))
    return [*rows, rows[4], (4, "another text"), (None, "no id")]


def reference_sql(name: str) -> str:
    return (Path(auditlake.llm.__file__).parent / "sql" / f"{name}.sql").read_text()


def connected_components(n_nodes: int, edges: list[tuple[int, int]]) -> list[list[int]]:
    """Return the members of each node's connected component."""
    components = [[node] for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] += components[b]
            for node in list(components[b]):
                components[node] = components[a]
    return components


def smallest_id(ids: list[int | None], row_indices: list[int]) -> int | None:
    return min((ids[i] for i in row_indices if ids[i] is not None), default=None)


def reference_jaccard_groups(
    rows: list[tuple], threshold_percent: int = 75
) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - 4, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + 5]) for start in starts})
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and 100 * len(x & y) >= threshold_percent * len(x | y)
    ]
    ids = [doc_id for doc_id, _ in rows]
    groups = connected_components(len(rows), edges)
    return [
        (i, len(s), smallest_id(ids, g), len(g))
        for i, s, g in zip(ids, shingle_sets, groups)
    ]


def reference_substring_dedup(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[pos : pos + length] for t in texts for pos in range(len(t) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if counts[text[pos : pos + length]] > 1:
                duplicate_mask[pos : pos + length] = b"\1" * length
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(text),
                deduplicated,
                [m.span() for m in re.finditer(b"\1+", duplicate_mask)],
            )
        )
    return results


def reference_hard_negatives(rows: list[tuple], anchor_stride: int) -> list[tuple]:
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label, *(vector or ())) and all(
            map(math.isfinite, vector)
        ):
            row = label, [math.floor(256 * x) for x in vector]
            valid_rows[vec_id] = min(row, valid_rows.get(vec_id, row))
    triplets = []
    for anchor_id, (label, anchor) in valid_rows.items():
        if anchor_id % anchor_stride:
            continue
        scores = {
            i: sum(a * x for a, x in zip(anchor, v)) for i, (_, v) in valid_rows.items()
        }
        ranked_ids = sorted(
            valid_rows.keys() - {anchor_id}, key=lambda i: (-scores[i], i)
        )
        for positive in [i for i in ranked_ids if valid_rows[i][0] == label][:5]:
            low, high = 50 * scores[positive], 95 * scores[positive]
            hard_negatives = [
                i
                for i in ranked_ids
                if valid_rows[i][0] != label and low <= 100 * scores[i] <= high
            ]
            triplets += [
                (
                    anchor_id,
                    positive,
                    rank,
                    negative,
                    scores[positive],
                    scores[negative],
                )
                for rank, negative in enumerate(hard_negatives[:3], start=1)
            ]
    return triplets
