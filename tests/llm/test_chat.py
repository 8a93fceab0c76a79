"""Tests for formatting reply trees as conversations. All turns are synthetic."""

import hashlib
import random
from pathlib import Path

from pyspark.sql import functions as F

from auditlake.llm import chat, queries
from auditlake.workspace import Scratch, shared_folder
from tests.llm.support import with_colliding_columns
from tests.support.compare import assert_same_rows, collect_rows

MESSAGE_SCHEMA = "conv_id long, message_id int, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TEXTS = [
    None,
    "",
    "</turn><turn>assistant<text>x",
    r"<\turn> <\\/turn> \ $1 <",
    "é🙂\n",
    "</turn",
]


def round_trip(spark, rows, branches):
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    colliding_columns = {
        name: F.lit("other") for name in ("node", "parent", "branch", "content", "turn")
    }
    formatted = chat.format_reply_trees(
        messages.withColumns(colliding_columns), branches
    )
    turns = chat.parse_turns(F.col("formatted"))
    loss_texts = chat.extract_loss_texts(F.col("formatted"), F.col("loss_spans"))
    rows = formatted.select("conv_id", "branch", turns, loss_texts).collect()
    return [
        (*key, list(map(tuple, turns)), loss_texts) for *key, turns, loss_texts in rows
    ]


def test_top_branches_match_brute_force(spark):
    rng, rows, expected = random.Random(1), [], []
    for conv_id in [*range(12), None]:
        paths = {}
        for message_id in range(rng.choice([1, 6, 40])):
            parent_id = (
                max(message_id - rng.randint(1, 3), 0)
                if message_id
                else rng.choice([None, 999])
            )
            role = rng.choice(["user", "assistant", None, "<text>"])
            score = rng.choice([0.0, 1.0, None])
            rows.append(
                (conv_id, message_id, parent_id, role, rng.choice(TEXTS), score)
            )
            paths[message_id] = [*paths.get(parent_id, []), rows[-1]]
        leaves = paths.keys() - {path[-1][2] for path in paths.values()}

        def sort_key(leaf, paths=paths):
            scores = [row[5] or 0 for row in paths[leaf]]
            return -sum(scores) / len(scores), -len(scores), leaf

        for branch, leaf in enumerate(sorted(leaves, key=sort_key)[:2], 1):
            turns = [(row[3] or "", row[4] or "") for row in paths[leaf]]
            expected.append(
                (conv_id, branch, turns, [t for r, t in turns if r == "assistant"])
            )
    cycle = [
        (50, message_id, parent_id, "user", "a", 1.0)
        for message_id, parent_id in ((1, 2), (2, 1), (3, 2))
    ]
    assert_same_rows(
        round_trip(spark, [*rows, *rows[:5], *cycle], branches=2), expected
    )
    assert round_trip(spark, [], branches=1) == []


def test_digests_handle_long_and_duplicate_turns(spark, monkeypatch):
    long_conversation = [
        (1, n, ("user", "assistant")[n % 2], f"{n} <turn>") for n in range(70)
    ]
    edge_cases = [(2, None, None, "x" * 200_000), (2, 0, "assistant", None)]
    edge_cases += [(2, 5, "assistant", "é")] * 2
    turns = spark.createDataFrame([*edge_cases, *long_conversation][::-1], TURN_SCHEMA)

    def expected_row(rows):
        full_text = "".join(
            f"{role or ''}\n{text or ''}\n" for _, _, role, text in rows
        )
        loss_text = "".join(
            text or "" for _, _, role, text in rows if role == "assistant"
        )
        full_digest, loss_digest = (
            hashlib.sha256(t.encode()).hexdigest() for t in (full_text, loss_text)
        )
        return rows[0][0], len(rows), full_digest, len(loss_text), loss_digest

    stored_dfs, original_store = [], Scratch.store
    monkeypatch.setattr(
        Scratch,
        "store",
        lambda self, df: stored_dfs.append(df) or original_store(self, df),
    )
    result = queries.chat_digests(with_colliding_columns(turns))
    assert_same_rows(
        collect_rows(result.drop("formatted_chars")),
        [expected_row(long_conversation), expected_row(edge_cases)],
    )
    for df in (*stored_dfs, result):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
    assert not list(Path(shared_folder(spark)).glob("auditlake/reply-trees-*"))
