"""Tests for decontamination when benchmark items share an instruction. All texts are synthetic."""

import random
from collections import Counter

from auditlake.llm import decontamination
from auditlake.workspace import Scratch
from tests.llm.support import documents, random_text
from tests.llm.test_filters import reference_containment_scores
from tests.support.compare import assert_same_rows, collect_rows


def test_phrase_shared_by_all_items_does_not_cause_join_fanout(spark):
    rng = random.Random(1)
    phrase = random_text(rng, 30)
    items = [
        (n, f"{phrase} {random_text(rng, rng.randint(12, 30))}") for n in range(40)
    ]
    items += [(40, phrase), (41, f"{phrase} {random_text(rng, 3)}")]
    rows = [
        (n, f"{random_text(rng, 20)} {phrase} {random_text(rng, 20)}")
        for n in range(30)
    ]
    rows += [(100 + n, " ".join(text.split()[n % 14 :])) for n, text in items]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    sketches = decontamination._build_sketches(
        benchmark, 75, 5, Scratch(spark, "test")
    ).collect()
    assert max(Counter(value for row in sketches for value in row.sketch).values()) == 2
    matches = decontamination.find_contained_items(documents(spark, rows), benchmark)
    matches = collect_rows(matches.select("doc_id", "item_id", "containment"))
    assert_same_rows(matches, reference_containment_scores(rows, items))
