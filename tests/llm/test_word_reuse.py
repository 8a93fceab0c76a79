"""Tests that each distinct word is tokenized once, with little extra tokenizer input.

The texts and small vocabularies are synthetic.
"""

import random
import string

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from auditlake.llm import vocabularies
from auditlake.llm.tasks import read_vocabulary

WORDS = [
    f"{a}{b}{c}ly" for a in "bcdéFд" for b in string.ascii_lowercase for c in "aeiou"
]


def capture_encoder_inputs(spark, monkeypatch, vocabulary, texts):
    """Return the text sent to the tokenizer, asserting that token IDs match full-text encoding."""
    load_tokenizer = vocabularies._load_tokenizer
    inputs = []

    def load_spy_tokenizer(content):
        encode = load_tokenizer(content)
        return lambda parts: inputs.extend(parts) or encode(parts)

    monkeypatch.setattr(vocabularies, "_load_tokenizer", load_spy_tokenizer)
    monkeypatch.setattr(
        vocabularies, "per_worker", lambda _, build, *args: build(*args)
    )
    tokenize = vocabularies.token_ids(spark, vocabulary)
    inputs.clear()
    ids, offsets = tokenize(pa.array([text.encode() for text in texts]))
    reference = Tokenizer.from_buffer(read_vocabulary(vocabulary))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected
    return b"".join(inputs).decode()


def write_small_vocabulary(folder, split, merges=(), suffix="", added=()):
    tokens = [
        *string.printable,
        *(f"{character}{suffix}" for character in string.printable),
    ]
    vocab = {
        token: n
        for n, token in enumerate(dict.fromkeys([*tokens, *map("".join, merges)]))
    }
    tokenizer = Tokenizer(models.BPE(vocab, list(merges), end_of_word_suffix=suffix))
    tokenizer.pre_tokenizer = split
    tokenizer.add_tokens(list(added))
    tokenizer.save(str(folder / "small.json"))
    return str(folder / "small.json")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_is_encoded_once_regardless_of_trailing_punctuation(
    spark, monkeypatch, name
):
    texts = [f"so {word}, {word}. {word}?\nand {word} too" for word in WORDS]
    assert capture_encoder_inputs(spark, monkeypatch, name, texts).count("ly") == len(
        WORDS
    )


def test_omits_separators_when_vocabulary_has_end_of_word_suffix(spark, monkeypatch):
    text = "".join(f" {word}" for word in WORDS)
    assert len(
        capture_encoder_inputs(spark, monkeypatch, "word_bpe_49k.json", [text])
    ) == len(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_for_arbitrary_adjacent_characters(
    spark, monkeypatch, name
):
    parts = [*"    \n,.;:!?|'sAj7éΣİ×日́̌\xa0", "the", "<|endoftext|>"]
    rng = random.Random(4)
    texts = ["".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(10_000)]
    texts += [f"a {chr(code)}, a{chr(code)} {chr(code)}b. c" for code in range(0x800)]
    capture_encoder_inputs(spark, monkeypatch, name, texts)


@pytest.mark.parametrize(
    "vocabulary",
    [
        {"split": pre_tokenizers.WhitespaceSplit(), "merges": [("x", ",")]},
        {"split": pre_tokenizers.WhitespaceSplit(), "suffix": "</w>"},
        {"split": pre_tokenizers.Whitespace(), "added": ["etc."]},
        {"split": pre_tokenizers.Whitespace(), "suffix": "</w>", "added": ["box"]},
        {
            "split": pre_tokenizers.Split(
                Regex(r"\w+?(?:_|q|\b)|\S"), "removed", invert=True
            ),
            "suffix": "</w>",
        },
    ],
)
def test_token_ids_match_reference_for_custom_word_boundaries(
    spark, monkeypatch, tmp_path, vocabulary
):
    texts = ["a box, a fox. An aqua box etc. and a café too", "toolboxes, boxy é"]
    capture_encoder_inputs(
        spark, monkeypatch, write_small_vocabulary(tmp_path, **vocabulary), texts
    )
