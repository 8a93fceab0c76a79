"""Byte-level BPE in linear time, by backtracking over the matches of an Aho-Corasick automaton.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent
pair (van Antwerpen and Neubeck, "So many tokens, so little time", 2024). The encoder therefore
tries the longest token first and backtracks when no token is compatible with the previous one.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.arrays import (
    balanced_slices,
    from_binary,
    from_lists,
    lengths_to_offsets,
    row_sums,
    to_binary,
    to_lists,
)
from auditlake.llm.segments import SPACE_AND_NEWLINE, SegmentEncoder
from auditlake.llm.tasks import (
    make_batched_text_udf,
    per_worker,
    read_vocabulary,
    text_as_bytes,
)

# GPT-2 style pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16.0, which tiktoken still treats as unassigned.
_POST_UNICODE_16_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()
_UNASSIGNED = "\uffff"

_PAIR_CACHE_SIZE = 1 << 18
_IDS_PER_BATCH = 1 << 19
# Encoding uses about 20 bytes of array memory per byte of text.
_BYTES_PER_BATCH = 1 << 19


def encode(docs: DataFrame, vocabulary: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Tokenize each row using the ranks in a ``.tiktoken`` file, returning ``doc_id`` and ``ids``.

    Each match of ``pattern`` is encoded independently, with no special tokens. Null text is
    treated as empty and yields no ids; invalid UTF-8 bytes are encoded as is. Runs in linear time
    even on text with no word boundaries. Returns one row per input row, including duplicates and
    rows with a null id, so empty input gives empty output. Other columns are ignored, and no
    shuffle is required.
    """
    encode_batch = _make_encoder(docs.sparkSession, vocabulary, pattern)
    encode_udf = make_batched_text_udf(encode_batch, "array<int>", _BYTES_PER_BATCH)
    return docs.select("doc_id", encode_udf(text_as_bytes()).alias("ids"))


def decoded(spark: SparkSession, ids: Column, vocabulary: str) -> Column:
    """Decode token ``ids`` to bytes. Return null if the array is null or has an unknown id."""
    return F.arrow_udf(_make_decoder(spark, vocabulary), "binary")(ids)


def encode_and_decode(
    docs: DataFrame, vocabulary: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return the output of ``encode`` plus a ``decoded`` column with the round-tripped bytes.

    Both steps run in one Python worker; chaining ``encode`` and ``decoded`` needs two per task.
    """
    encode_batch = _make_encoder(docs.sparkSession, vocabulary, pattern)
    decode_batch = _make_decoder(docs.sparkSession, vocabulary)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encode_batch(texts)
        return pa.StructArray.from_arrays([ids, decode_batch(ids)], ["ids", "decoded"])

    round_trip_udf = make_batched_text_udf(
        round_trip, "struct<ids:array<int>,decoded:binary>", _BYTES_PER_BATCH
    )
    return docs.select("doc_id", round_trip_udf(text_as_bytes()).alias("forms")).select(
        "doc_id", "forms.*"
    )


def as_uint32_bytes(ids: Column) -> Column:
    """Pack token ``ids`` as little-endian uint32 values, the usual on-disk format."""

    def pack(rows: pa.Array) -> pa.Array:
        values, offsets = from_lists(rows)
        return to_binary(values.astype("<u4"), offsets)

    return F.arrow_udf(pack, "binary")(ids)


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a ``.tiktoken`` file, where each line holds a Base64-encoded token and its rank."""
    lines = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def make_word_splitter(pattern: str) -> Callable[[str], list[str]]:
    """Build a pre-tokenizer that finds ``pattern`` matches using tiktoken's character classes."""
    word_regex = regex.compile(pattern)
    char_ranges = (
        "-".join(chr(int(bound, 16)) for bound in span.split("-"))
        for span in _POST_UNICODE_16_RANGES
    )
    post_unicode_16_regex = re.compile(f"[{''.join(char_ranges)}]")

    def split(text: str) -> list[str]:
        if text.isascii() or not post_unicode_16_regex.search(text):
            return word_regex.findall(text)
        masked = post_unicode_16_regex.sub(_UNASSIGNED, text)
        return [
            text[match.start() : match.end()] for match in word_regex.finditer(masked)
        ]

    return split


def _make_encoder(
    spark: SparkSession, vocabulary: str, pattern: str
) -> Callable[[pa.Array], pa.Array]:
    def build_encoder(content: bytes) -> SegmentEncoder:
        encoder = WordEncoder(parse_ranks(content))
        split_words = make_word_splitter(pattern)

        def encode_segment(segment: bytes) -> list[int]:
            words = split_words(segment.decode("utf-8", "surrogateescape"))
            ids = []
            for word in words:
                ids += encoder.encode(word.encode("utf-8", "surrogateescape"))
            return ids

        # Only the default pattern guarantees that a match never extends from a word into whitespace.
        separators = SPACE_AND_NEWLINE if pattern == SPLIT_PATTERN else b""
        return SegmentEncoder(
            lambda segments: map(encode_segment, segments), separators
        )

    get_encoder = per_worker(spark, build_encoder, read_vocabulary(vocabulary))
    return lambda texts: to_lists(*get_encoder()(texts))


def _make_decoder(
    spark: SparkSession, vocabulary: str
) -> Callable[[pa.Array], pa.Array]:
    def build_token_lookup(content: bytes) -> pa.Array:
        tokens = {rank: token for token, rank in parse_ranks(content).items()}
        return pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 2)], pa.large_binary()
        )

    get_token_lookup = per_worker(
        spark, build_token_lookup, read_vocabulary(vocabulary)
    )

    def decode_chunk(rows: pa.Array) -> pa.Array:
        token_lookup = get_token_lookup()
        unknown_id = len(token_lookup) - 1
        offsets = lengths_to_offsets(pc.list_value_length(rows).fill_null(0).to_numpy())
        ids = rows.flatten().fill_null(unknown_id).to_numpy()
        tokens = token_lookup.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        data, byte_offsets = from_binary(tokens)
        is_valid = rows.is_valid().to_numpy(zero_copy_only=False)
        if tokens.null_count:
            is_valid &= (
                row_sums(tokens.is_null().to_numpy(zero_copy_only=False), offsets) == 0
            )
        return pc.if_else(is_valid, to_binary(data, byte_offsets[offsets]), None)

    def decode(rows: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(rows).fill_null(0).to_numpy() + 1
        chunks = [
            decode_chunk(rows[row_slice])
            for row_slice in balanced_slices(sizes, _IDS_PER_BATCH)
        ]
        return pa.concat_arrays([pa.array([], pa.binary()), *chunks])

    return decode


class WordEncoder:
    """BPE encoder for single words. Stores bytes as Latin-1 because the automaton takes strings."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        if not all(chr(byte) in self._ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._next_shorter = {
            token: self._longest_proper_prefix(token) for token in self._ranks
        }
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._compatible)

    def encode(self, word_bytes: bytes) -> list[int]:
        """Return the token ids that repeatedly merging the lowest-ranked pair would produce."""
        word = word_bytes.decode("latin-1")
        if word in self._ranks:
            return [self._ranks[word]]
        longest_match = [""] * (len(word) + 1)
        for end, match in self._automaton.iter(word):
            longest_match[end + 1 - len(match)] = match

        # A prefix has only one valid encoding, so a failed position never needs to be retried.
        dead_end = bytearray(len(word) + 1)
        tokens, position, token = [""], 0, longest_match[0]
        is_compatible = self._may_follow
        next_shorter = self._next_shorter
        size = len(word)
        while position < size:
            if not token:
                dead_end[position] = True
                last_token = tokens.pop()
                position -= len(last_token)
                token = next_shorter[last_token]
            elif not dead_end[position + len(token)] and is_compatible(
                tokens[-1], token
            ):
                tokens.append(token)
                position += len(token)
                token = longest_match[position]
            else:
                token = next_shorter[token]
        return [self._ranks[token] for token in tokens[1:]]

    def _longest_proper_prefix(self, token: str) -> str:
        prefix = token[:-1]
        while prefix and prefix not in self._ranks:
            prefix = prefix[:-1]
        return prefix

    def _compatible(self, left: str, right: str) -> bool:
        """Check that BPE encodes ``left + right`` as the same two tokens. ``left`` may be empty."""
        parts, ranks = list(left + right), self._ranks
        while merges := [
            (ranks[pair], index)
            for index, pair in enumerate(map(str.__add__, parts, parts[1:]))
            if pair in ranks
        ]:
            _, index = min(merges)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == ([left, right] if left else [right])
