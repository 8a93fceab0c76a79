"""Tests for token counting, encoding and storage, using the tokenizer libraries as reference."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from auditlake.llm import byte_bpe, pfor, queries, segments, vocabularies
from auditlake.llm.tasks import read_vocabulary
from auditlake.llm.token_counts import count_tokens
from auditlake.llm.token_files import read_token_files, write_token_files
from tests.llm.support import documents, edge_case_rows, random_text
from tests.support.compare import assert_same_rows, collect_rows, table_rows

RANKS = queries.MULTILINGUAL_RANKS


def library_encoder(vocabulary):
    content = read_vocabulary(vocabulary)
    if vocabulary.endswith(".model"):
        return SentencePieceProcessor(model_proto=content).encode
    if vocabulary.endswith(".json"):
        tokenizer = Tokenizer.from_buffer(content)
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    return make_reference_encoder(byte_bpe.parse_ranks(content), byte_bpe.SPLIT_PATTERN)


def make_reference_encoder(ranks, pattern):
    encoding = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def random_text_rows():
    rng = random.Random(2)
    parts = [*" \n\t'sA7.é日", "  ", " ", " ", "the", "<|endoftext|>"]
    return [
        (100 + n, "".join(rng.choices(parts, k=rng.randrange(30)))) for n in range(600)
    ]


def little_endian(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_full_text_encoding(spark, name):
    rows = edge_case_rows() + random_text_rows()
    encode = library_encoder(name)
    counts = [
        (i, len((text or "").encode()), len(encode(text or ""))) for i, text in rows
    ]
    actual = collect_rows(count_tokens(documents(spark, rows), name, limit=1))
    assert_same_rows(actual, [(*row, row[2] > 1) for row in counts])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoding_matches_per_word_encoding(name):
    rng = random.Random(3)
    parts = [*" \n\t\x1c\x85\xa0\u0301\u3000|｜'sA7.éΣİ日", "<|endoftext|>"]
    suffixes = ("".join(rng.choices(parts, k=rng.randrange(6))) for _ in range(20_000))
    words = [(rng.choice([" ", "\n", ""]) + suffix).encode() for suffix in suffixes]
    words += [f" a{chr(code)}".encode() for code in range(0x800)]
    encode = vocabularies._load_tokenizer(read_vocabulary(name))
    inputs = []
    encode_batch = vocabularies._batch_encoder(
        lambda texts: inputs.extend(texts) or encode(texts)
    )
    assert encode_batch(words) == encode(words)
    assert len(inputs) < 0.8 * len(words)


def test_word_colliding_with_separator_token_is_encoded_individually():
    def encode_lengths(texts):
        return [list(map(len, text.split())) for text in texts]

    assert vocabularies._batch_encoder(encode_lengths)([b" one", b" a", b" word"]) == [
        [3],
        [1],
        [4],
    ]


def test_segment_cache_resets_on_overflow(monkeypatch):
    monkeypatch.setattr(segments, "_MEMO_SLOTS", 8)
    monkeypatch.setattr(segments, "_MEMO_VALUES", 16)
    to_bytes = segments.SegmentEncoder(lambda parts: map(list, parts))
    for seed in range(4):
        texts = [random_text(random.Random(seed), 40).encode(), b"", b" a  b "]
        values, offsets = to_bytes(pa.array(texts))
        assert [
            bytes(part.tolist()) for part in np.split(values, offsets[1:-1])
        ] == texts


def test_bpe_matches_tiktoken_and_round_trips(spark):
    rows = edge_case_rows() + random_text_rows()
    encode = library_encoder(RANKS)
    encoded = byte_bpe.encode(documents(spark, rows), RANKS)
    actual = collect_rows(
        encoded.withColumn("back", byte_bpe.decoded(spark, F.col("ids"), RANKS))
    )
    assert_same_rows(
        actual, [(i, encode(text or ""), (text or "").encode()) for i, text in rows]
    )


def test_encode_and_decode_uses_one_python_worker(spark):
    rows = edge_case_rows()
    encode = library_encoder(RANKS)
    result = byte_bpe.encode_and_decode(documents(spark, rows), RANKS)
    assert (
        result._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")
        == 1
    )
    expected = [(i, encode(text or ""), (text or "").encode()) for i, text in rows]
    assert_same_rows(collect_rows(result), expected)


@pytest.mark.parametrize("character_class", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(character_class):
    text = "".join(chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000)
    matched = bytes(
        make_reference_encoder({bytes([n]): n for n in range(256)}, character_class)(
            text
        )
    ).decode()
    assert set(byte_bpe.make_word_splitter(character_class)(text)) == set(matched)


def test_unknown_ids_decode_to_null(spark):
    rows = [(None,), ([],), ([-1],), ([64, None],), ([10**6],), ([64],)]
    ids = spark.createDataFrame(rows, "ids array<int>")
    decoded = ids.select(byte_bpe.decoded(spark, F.col("ids"), RANKS))
    assert [row[0] for row in decoded.collect()] == [None, b"", None, None, None, b"a"]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("abc", min_size=1, max_size=40), min_size=1, max_size=20),
)
def test_backtracking_matches_tiktoken_with_tokens_unreachable_by_merges(tokens, words):
    all_tokens = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(all_tokens)}
    encoder = byte_bpe.WordEncoder(ranks)
    reference = make_reference_encoder(ranks, ".+")
    assert [encoder.encode(word.encode()) for word in words] == list(
        map(reference, words)
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**32 - 1), max_size=400),
    st.sampled_from([1, 50, 95, 100]),
    st.integers(0, 400),
    st.integers(0, 400),
)
def test_pfor_unpacks_arbitrary_ranges(values, percentile, start, stop):
    packed = pfor.pack(np.array(values, np.uint32), percentile)
    assert pfor.unpack(packed).tolist() == values
    assert pfor.unpack(packed, start, stop).tolist() == values[start:stop]


def test_pfor_outliers_do_not_increase_block_bit_width():
    values = 40_000 + np.arange(12_800, dtype=np.uint32) % 16
    values[::100] = 4_000_000
    assert len(pfor.pack(values)) < 0.7 * len(values)
    assert len(pfor.pack(values, percentile=100)) > 2.5 * len(values)


def test_token_files_contain_all_rows_in_order(spark, tmp_path):
    rows = edge_case_rows() + random_text_rows()
    encode = library_encoder("word_bpe_49k.json")
    manifest = write_token_files(
        documents(spark, rows),
        str(tmp_path),
        "word_bpe_49k.json",
        2,
        shard_text_bytes=2000,
    )
    assert manifest.count() == len(list(tmp_path.glob("shards/*.pfor"))) > 5
    actual = sorted(
        collect_rows(read_token_files(spark, str(tmp_path))), key=lambda row: row[1]
    )
    assert [row[0] for row in actual] == [
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [row[1] for row in actual] == np.cumsum(
        [0, *(len(row[2]) for row in actual[:-1])]
    ).tolist()
    expected = [(doc_id, [*encode(text or ""), 2]) for doc_id, text in rows]
    assert_same_rows([(doc_id, ids) for doc_id, _, ids in actual], expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty_df = documents(spark, [])
    assert count_tokens(empty_df, "byte_bpe_50k.json").count() == 0
    assert byte_bpe.encode(empty_df, RANKS).collect() == []
    write_token_files(empty_df, str(tmp_path), "word_bpe_49k.json", 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_token_queries_match_reference_on_provided_documents(spark, given_tables):
    texts = sorted(
        (row["doc_id"], row["text"]) for row in table_rows(given_tables, "documents")
    )
    encoders = map(library_encoder, ("byte_bpe_50k.json", "word_bpe_49k.json", RANKS))
    byte_ids, word_ids, tiktoken_ids = (
        [encode(text) for _, text in texts] for encode in encoders
    )
    counts = []
    shards = []
    round_trips = []
    offset = 0
    for (doc_id, text), a, b, c in zip(texts, byte_ids, word_ids, tiktoken_ids):
        counts.append((doc_id, len(text.encode()), len(a), len(a) > 512))
        shards.append((doc_id, offset, len(b) + 1, zlib.crc32(little_endian([*b, 2]))))
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (little_endian(c), text.encode())
        )
        round_trips.append((doc_id, len(c), *digests))
        offset += len(b) + 1
    assert_same_rows(collect_rows(queries.token_counts(spark, given_tables)), counts)
    assert_same_rows(collect_rows(queries.token_shards(spark, given_tables)), shards)
    assert_same_rows(
        collect_rows(queries.bpe_round_trip(spark, given_tables)), round_trips
    )
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
