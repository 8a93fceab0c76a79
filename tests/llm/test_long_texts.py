"""Tests that long texts without spaces are tokenized in small chunks. All texts are synthetic."""

import random

import pytest

from auditlake.llm import segments, vocabularies
from auditlake.llm.tasks import read_vocabulary
from auditlake.llm.token_counts import count_tokens
from tests.llm.support import documents
from tests.llm.test_tokens import library_encoder

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def japanese_text(n_words):
    words = [
        "日本語",
        "の",
        "テキスト",
        "です。",
        "これは",
        "、",
        "「本」",
        "2024年",
        "ました！",
    ]
    return "".join(random.Random(1).choices(words, k=n_words))


def test_large_text_without_spaces_splits_into_bounded_chunks():
    text = japanese_text(1_250_000)
    chunks = list(segments.pieces(text, 2048))
    assert (
        len(text.encode()) > 10**7
        and "".join(chunks) == text
        and max(map(len, chunks)) < 2300
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunked_encoder_bounds_input_size_and_preserves_token_ids(name):
    encode = vocabularies._load_tokenizer(read_vocabulary(name))
    sizes = []
    encode_chunked = vocabularies._chunked_encoder(
        lambda chunks: sizes.extend(map(len, chunks)) or encode(chunks)
    )
    texts = [b"short", japanese_text(20_000).encode(), b"", b'{"a":12,"b":"c"}' * 2000]
    assert list(map(list, encode_chunked(texts))) == encode(texts)
    assert max(sizes) < 7000


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunk_boundaries_preserve_token_ids_after_any_character(name):
    rng = random.Random(2)
    encode = vocabularies._load_tokenizer(read_vocabulary(name))
    characters = [chr(code) for code in range(0x12000) if not 0x3400 <= code < 0xE000]
    suffixes = ["", "", "a", " ", "'", "'s", "́", "\n", "!", "<|endoftext|>"]
    text = "".join(
        c + rng.choice(segments.WORD_ENDS) + rng.choice(suffixes) for c in characters
    )
    chunks = [chunk.encode() for chunk in segments.pieces(text, 1)]
    assert len(chunks) > 5000
    assert [token for ids in encode(chunks) for token in ids] == encode(
        [text.encode()]
    )[0]


@pytest.mark.parametrize("name", [TOKENIZER_FILES[0], "piece_bpe_32k.model"])
def test_token_count_matches_library_for_text_without_spaces(spark, name):
    text = japanese_text(5000)
    token_counts = count_tokens(documents(spark, [(1, text)]).coalesce(1), name)
    assert token_counts.first().n_tokens == len(library_encoder(name)(text))
