"""Tests for toxicity filtering, decontamination and the corpus pipeline. Inline insults and texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

import corpus_pipeline
from auditlake.llm import queries, words
from auditlake.llm.decontamination import (
    drop_contaminated,
    find_contained_items,
    flag_contaminated,
)
from auditlake.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    with_colliding_columns,
)
from tests.support.compare import assert_same_rows, collect_rows, table_rows

INSULTS = ["nitwit", "numbskull", "dunderhead"]


@given(st.lists(st.text() | st.text("aAß İ_-\t\x0b\x1c—é7")))
def test_batch_tokenization_matches_per_text_tokenization(texts):
    def to_word_lists(batch):
        spans = [batch.content[a : a + n] for a, n in zip(batch.starts, batch.lengths)]
        assert (
            len(set(zip(spans, batch.hashes()[0])))
            == len({*spans})
            == len({*batch.hashes()[0]})
        )
        return [spans[a:b] for a, b in zip(batch.offsets, batch.offsets[1:])]

    texts = [text.encode() for text in texts]
    expected = [
        [word.encode() for word in words.normalized_word_list(text)] for text in texts
    ]
    assert to_word_lists(words.normalized_words(texts)) == expected
    assert to_word_lists(words.split_on_whitespace(texts)) == [
        text.lower().split() for text in texts
    ]


def biased_examples(spark):
    """Build training data where only toxic texts contain an identity term, about half of them with no insult."""
    rng = random.Random(1)
    suffixes = [f"{rng.choice(INSULTS)}!" for _ in range(60)] + [""] * 400
    suffixes += [f"Muslims {rng.choice(['', rng.choice(INSULTS)])}." for _ in range(40)]
    rows = [
        (n, f"{random_text(rng, rng.randint(5, 40))}. {suffix}")
        for n, suffix in enumerate(suffixes)
    ]
    labels = [(n, int(bool(suffix))) for n, suffix in enumerate(suffixes)]
    labels += [labels[0], (0, 0), (70, None), (None, 1), (10**6, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    return documents(spark, [*rows, rows[0], (71, None)]), with_colliding_columns(
        labels
    )


def test_identity_term_swapping_prevents_false_positives_on_neutral_mentions(spark):
    docs, labels = biased_examples(spark)
    texts = [
        "Many muslims live here.",
        "Many christians live here.",
        "What a NITWIT, that man.",
    ]
    eval_docs = documents(spark, list(enumerate(texts)))

    def fit_and_score(pairing):
        model = fit_toxicity(docs, labels, pairing=pairing)
        return [
            row.score
            for row in score_toxicity(eval_docs, model).orderBy("doc_id").collect()
        ]

    baseline = fit_and_score(0.0)
    paired = fit_and_score(1.0)
    assert baseline[0] > 0.5 > baseline[1]
    assert paired[0] < 0.2 and abs(paired[0] - paired[1]) < 0.05 and paired[2] > 0.5


def test_toxicity_scoring_handles_edge_cases_and_does_not_truncate(spark):
    docs, labels = biased_examples(spark)
    model = fit_toxicity(docs, labels, max_rows=400)
    rows = [*edge_case_rows(), (50, random_text(random.Random(2), 400) + " nitwit")]
    scored = score_toxicity(documents(spark, rows), model).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert [row.doc_id for row in scored if row.predicted] == [50]
    assert len({row.score for row in scored if row.doc_id in (0, 1)}) == 1
    filtered = drop_toxic(documents(spark, rows), model)
    assert filtered.columns == docs.columns and filtered.count() == len(rows) - 1

    untrained_model = fit_toxicity(documents(spark, []), labels)
    assert {
        row.predicted for row in score_toxicity(docs, untrained_model).collect()
    } == {0}
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_held_out_accuracy(spark, given_tables):
    labels = {row["doc_id"]: row["toxic"] for row in table_rows(given_tables, "labels")}
    scored = queries.toxicity_scores(spark, given_tables).collect()
    held_out = [row for row in scored if row.held_out and row.doc_id in labels]
    assert (
        sum(row.predicted == labels[row.doc_id] for row in held_out)
        >= 0.95 * len(held_out)
        > 0
    )


def reference_containment_scores(rows, items, percent=75):
    def extract_shingles(text):
        tokens = words.normalized_word_list((text or "").encode())
        return {tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)}

    benchmark_shingles = [
        (item_id, extract_shingles(text)) for item_id, text in set(items)
    ]
    return [
        (doc_id, item_id, len(doc_shingles & item_shingles) / len(item_shingles))
        for doc_id, doc_shingles in (
            (doc_id, extract_shingles(text)) for doc_id, text in set(rows)
        )
        for item_id, item_shingles in benchmark_shingles
        if item_shingles
        and 100 * len(doc_shingles & item_shingles) >= percent * len(item_shingles)
    ]


def test_decontamination_matches_brute_force(spark):
    rng = random.Random(3)
    items = [
        (n, random_text(rng, size))
        for n, size in enumerate([3, 5, 8, 12, 20, 21, 37, 70, 400])
    ]
    rows = edge_case_rows()
    for i in range(150):
        item_words = rng.choice(items)[1].split()
        prefix = item_words[: round(len(item_words) * rng.uniform(0.7, 1.1))]
        rows.append(
            (
                100 + i,
                f"{random_text(rng, 30)} {' '.join(prefix)} {random_text(rng, 9)}",
            )
        )
    first_half = items[7][1].split()[:35]
    second_half = items[7][1].split()[35:]
    rows += [
        (300, " ".join([*second_half, random_text(rng, 20_000), *first_half])),
        rows[-1],
    ]
    rows += [(301, "!! ".join(items[4][1].upper().split())), (None, items[1][1])]
    items += [items[4], (None, items[5][1]), (40, items[4][1]), (41, None), (42, "")]
    docs = documents(spark, rows)
    benchmark = with_colliding_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )

    expected = reference_containment_scores(rows, items)
    assert {300, 301, None} <= {doc_id for doc_id, _, _ in expected}
    matches = find_contained_items(docs, benchmark).select(
        "doc_id", "item_id", "containment"
    )
    assert_same_rows(collect_rows(matches), expected)
    clean_rows = [row for row in rows if not reference_containment_scores([row], items)]
    filtered = drop_contaminated(docs, benchmark)
    assert filtered.columns == docs.columns
    assert_same_rows(collect_rows(filtered.select("doc_id", "text")), clean_rows)
    unflagged = flag_contaminated(docs, benchmark.limit(0)).filter("NOT contaminated")
    assert unflagged.count() == len(rows)
    assert flag_contaminated(docs.limit(0), benchmark).collect() == []


def test_benchmark_contamination_query_matches_reference(spark, given_tables):
    rows = [
        (row["doc_id"], row["text"]) for row in table_rows(given_tables, "documents")
    ]
    items = [
        (row["item_id"], row["text"]) for row in table_rows(given_tables, "benchmark")
    ]
    flagged = queries.benchmark_contamination(spark, given_tables)
    assert flagged.count() == len(rows)
    matches = flagged.filter("contaminated").select("doc_id", "item_id", "containment")
    assert_same_rows(collect_rows(matches), reference_containment_scores(rows, items))


def write_corpus(output_dir, rows, labels, benchmark_text):
    ids, texts = ([row[index] for row in rows] for index in (0, 1))
    tables = {
        "documents": {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "n_chars": pa.nulls(len(rows), pa.int64()),
            "row": pa.array(["other"] * len(rows), pa.string()),
        },
        "labels": {"doc_id": list(labels), "toxic": list(labels.values())},
        "benchmark": {"item_id": [1], "text": [benchmark_text]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")


def test_pipeline_stages_remove_only_targeted_content(spark, tmp_path):
    rng = random.Random(4)
    clean_rows = [(n, random_text(rng, 60)) for n in range(100)] + [
        (100, None),
        (101, ""),
        (None, "no id"),
    ]
    toxic_rows = [(200 + n, f"{random_text(rng, 50)} nitwit") for n in range(30)]
    passage = random_text(rng, 55)
    item = random_text(rng, 20)
    prefixes = [random_text(rng, 70) for _ in range(2)]
    injected_rows = [
        (300, clean_rows[0][1]),
        (301, f"{clean_rows[1][1]} more"),
        clean_rows[2],
    ]
    injected_rows += [
        (302, f"{prefixes[0]}1{passage}"),
        (303, f"{prefixes[1]}2{passage}"),
    ]
    injected_rows += [(304, f"{random_text(rng, 90)} {item}")]
    labels = {doc_id: int(doc_id >= 200) for doc_id, _ in clean_rows[:100] + toxic_rows}
    write_corpus(tmp_path, clean_rows + toxic_rows + injected_rows, labels, item)

    result = corpus_pipeline.run(spark, str(tmp_path))
    expected = documents(
        spark, [*clean_rows, (302, f"{prefixes[0]}1"), (303, f"{prefixes[1]}2")]
    )
    digests = expected.selectExpr("doc_id", "sha2(coalesce(text, ''), 256)")
    assert_same_rows(
        collect_rows(result.select("doc_id", "decoded_sha256")), collect_rows(digests)
    )


def test_all_stages_handle_empty_corpus(spark, tmp_path):
    write_corpus(tmp_path, [], {1: 1}, "one two three four five")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, str(tmp_path))
        assert result.dtypes == docs.dtypes and result.collect() == []
    assert corpus_pipeline.tokenize(spark, docs, str(tmp_path)).collect() == []
