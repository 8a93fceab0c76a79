"""Apply public tokenizer files to text segments that can safely be encoded independently."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import batched, chain, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from auditlake.llm.segments import SPACE_AND_NEWLINE, WORD_ENDS, SegmentEncoder, pieces
from auditlake.llm.tasks import per_worker, read_vocabulary

Encode = Callable[[list[bytes]], list[Sequence[int]]]

_CHUNK_CHARACTERS = 2048
_WORDS_PER_BATCH = 512
_DELIMITER = b" |"
_PUNCTUATION = ",.;:!?"
# A short segment with a safe split point at both ends: it starts with a separator and ends with a
# one- or two-byte non-whitespace character.
_WORD = re.compile(rb"[ \n][^|]{1,64}(?:(?<=[!-~])|(?<=[\xC3-\xDF][\x80-\xBF]))")
# (separators, whether a segment keeps its leading separator), ordered from finest to coarsest.
_SPLIT_STRATEGIES = ((SPACE_AND_NEWLINE, True), (b" ", True), (b" ", False))
# Covers every kind of context around a split point. A split strategy must preserve its token ids.
_PROBE = (
    " One of the  two   words.\nIt's in 12 345 'll cafés, ( ) -\n\nx \n y\n\tz; ;\n \n7\n8 "
    "of the United States\n日本 語 end "
).encode()
# Probe for splits between a letter or digit and a word terminator.
_WORD_END_PROBE = "".join(
    f"{word}{end}{following}"
    for end in WORD_ENDS
    for word, following in (
        ("It", ""),
        ("です", "」"),
        ("語", " "),
        ("12", "3"),
        ("é", "'s"),
    )
)
# Probe for splits before punctuation that lies between a word and a separator.
_PUNCTUATION_PROBE = "".join(
    f"{word}{mark}{separator}"
    for mark in _PUNCTUATION
    for word, separator in (("It", " "), ("it's", "\n"), ("12", "  "), ("U.S", "\n\n"))
).encode()


def token_ids(spark: SparkSession, vocabulary: str) -> Callable[[], SegmentEncoder]:
    """Return a task-side encoder factory that maps texts to token ids, adding no special tokens."""
    return _broadcast_tokenizer(spark, vocabulary, lambda ids: ids)


def token_lengths(spark: SparkSession, vocabulary: str) -> Callable[[], SegmentEncoder]:
    """Return a task-side encoder factory that maps texts to per-segment token counts."""
    return _broadcast_tokenizer(spark, vocabulary, lambda ids: [len(ids)])


def _broadcast_tokenizer(
    spark: SparkSession, vocabulary: str, keep: Callable[[Sequence[int]], Sequence[int]]
) -> Callable[[], SegmentEncoder]:
    content = read_vocabulary(vocabulary)
    is_sentencepiece = vocabulary.endswith(".model")
    load = _load_sentencepiece if is_sentencepiece else _load_tokenizer

    def build_encoder(
        content: bytes, punctuation: bytes, word_end_ids: Sequence[int]
    ) -> SegmentEncoder:
        base_encode = load(content)
        strategy = _detect_split_strategy(base_encode)
        splits_by_word = strategy == (SPACE_AND_NEWLINE, True)
        encode = _chunked_encoder(
            _undelimited_batch_encoder(base_encode, word_end_ids)
            if splits_by_word
            else base_encode
        )
        safe_punctuation = _safe_punctuation(base_encode, strategy, punctuation)
        return SegmentEncoder(
            lambda segments: map(keep, encode(segments)), *strategy, safe_punctuation
        )

    word_boundaries = (b"", []) if is_sentencepiece else _find_word_boundaries(content)
    return per_worker(spark, build_encoder, content, *word_boundaries)


def _find_word_boundaries(content: bytes) -> tuple[bytes, list[int]]:
    """Return the punctuation that never merges with a preceding word, and the end-of-word ids.

    Only BPE is inspected: other models may treat an entire word as unknown or too long.
    """
    tokenizer = json.loads(content)
    model = tokenizer["model"]
    if model.get("type") != "BPE":
        return b"", []
    added_tokens = [token["content"] for token in tokenizer.get("added_tokens", [])]
    merged_marks = re.findall(
        f"[A-Za-z0-9]([{_PUNCTUATION}])", " ".join([*model["vocab"], *added_tokens])
    )
    punctuation = "".join(
        mark for mark in _PUNCTUATION if mark not in merged_marks
    ).encode()
    suffix = model.get("end_of_word_suffix")
    # An alphabetic added token would lack the end-of-word suffix.
    if not suffix or any("".join(token.split()).isalpha() for token in added_tokens):
        return punctuation, []
    return punctuation, [
        i for token, i in model["vocab"].items() if token.endswith(suffix)
    ]


def _undelimited_batch_encoder(encode: Encode, word_end_ids: Sequence[int]) -> Encode:
    """Like ``_batch_encoder``, but omit delimiters between words that end in ``word_end_ids``.

    This applies to purely alphabetic words. Encoding a delimiter costs a third as much as a word.
    """
    encode_delimited = _batch_encoder(encode)
    if not word_end_ids:
        return encode_delimited
    is_word_end = np.zeros(max(word_end_ids) + 2, bool)
    is_word_end[word_end_ids] = True

    def find_word_ends(ids: Sequence[int]) -> list[int]:
        return (
            np.flatnonzero(is_word_end.take(np.array(ids, np.int32), mode="clip")) + 1
        ).tolist()

    def emits_word_end(letter: str) -> bool:
        probe_ids = encode([f" {letter}".encode(), f" a{letter}".encode()])
        return all(find_word_ends(ids) == [len(ids)] for ids in probe_ids)

    letters = "".join(
        filter(emits_word_end, filter(str.isalpha, map(chr, range(0x800))))
    )
    if not letters:
        return encode_delimited
    word_pattern = re.compile(f"[ \n][{letters}]{{1,64}}")

    def encode_batch(words: Sequence[bytes]) -> list[Sequence[int]]:
        ids = encode([b"".join(words)])[0]
        ends = find_word_ends(ids)
        # A tokenizer may split a word, e.g. at the boundary between two scripts.
        if len(ends) != len(words):
            return encode_delimited(list(words))
        return [ids[start:end] for start, end in pairwise([0, *ends])]

    return _dispatching_encoder(
        lambda segments: map(word_pattern.fullmatch, _decode_segments(segments)),
        encode_batch,
        encode_delimited,
    )


def _batch_encoder(encode: Encode) -> Encode:
    """Wrap ``encode`` to batch words into one text, with a single-token delimiter after each.

    The library's per-text overhead is about the same as the cost of encoding one word.
    """
    delimiter_ids = encode([_DELIMITER])[0]

    def encode_batch(words: Sequence[bytes]) -> list[Sequence[int]]:
        ids = encode([_DELIMITER.join(words) + _DELIMITER])[0]
        ends = np.flatnonzero(np.array(ids, np.int32) == delimiter_ids[0]).tolist()
        # Normalization may turn a word into the delimiter.
        if len(ends) != len(words):
            return encode(list(words))
        return [ids[prev_end + 1 : end] for prev_end, end in zip([-1, *ends], ends)]

    encode_delimited = _dispatching_encoder(
        lambda segments: map(_WORD.fullmatch, segments), encode_batch, encode
    )
    return encode_delimited if len(delimiter_ids) == 1 else encode


def _dispatching_encoder(
    match: Callable[[list[bytes]], Iterable], encode_batch: Encode, fallback: Encode
) -> Encode:
    """Route batches of segments that ``match`` to ``encode_batch``, and others to ``fallback``."""

    def encode_segments(segments: list[bytes]) -> list[Sequence[int]]:
        word_mask = list(map(bool, match(segments)))
        batches = batched(compress(segments, word_mask), _WORDS_PER_BATCH)
        word_ids = chain.from_iterable(map(encode_batch, batches))
        fallback_ids = iter(
            fallback(
                [
                    segment
                    for segment, is_word in zip(segments, word_mask)
                    if not is_word
                ]
            )
        )
        return [next(word_ids if is_word else fallback_ids) for is_word in word_mask]

    return encode_segments


def _chunked_encoder(encode: Encode) -> Encode:
    """Wrap ``encode`` to process long segments in chunks, if that is safe for this tokenizer."""

    def encode_in_chunks(text: str, chunk_size: int) -> array:
        ids = array("i")
        for chunk in pieces(text, chunk_size):
            ids.extend(encode([chunk.encode()])[0])
        return ids

    def encode_segments(segments: list[bytes]) -> list[Sequence[int]]:
        if max(map(len, segments), default=0) <= _CHUNK_CHARACTERS:
            return encode(segments)
        short_segment_ids = iter(
            encode(
                [segment for segment in segments if len(segment) <= _CHUNK_CHARACTERS]
            )
        )
        return [
            (
                next(short_segment_ids)
                if len(segment) <= _CHUNK_CHARACTERS
                else encode_in_chunks(
                    segment.decode(errors="replace"), _CHUNK_CHARACTERS
                )
            )
            for segment in segments
        ]

    is_safe = (
        encode_in_chunks(_WORD_END_PROBE, 1).tolist()
        == encode([_WORD_END_PROBE.encode()])[0]
    )
    return encode_segments if is_safe else encode


def _detect_split_strategy(encode: Encode) -> tuple[bytes, bool]:
    """Return the finest safe split strategy, or disable splitting if tokens span words."""
    expected_ids = encode([_PROBE])[0]
    for strategy in _SPLIT_STRATEGIES:
        if (
            SegmentEncoder(encode, *strategy)(pa.array([_PROBE]))[0].tolist()
            == expected_ids
        ):
            return strategy
    return b"", True


def _safe_punctuation(
    encode: Encode, strategy: tuple[bytes, bool], punctuation: bytes
) -> bytes:
    """Return ``punctuation`` if splitting it from the preceding word preserves the token ids."""
    ids, _ = SegmentEncoder(encode, *strategy, punctuation)(
        pa.array([_PUNCTUATION_PROBE])
    )
    return punctuation if ids.tolist() == encode([_PUNCTUATION_PROBE])[0] else b""


def _load_tokenizer(content: bytes) -> Encode:
    # A task has one core; the library would otherwise start a thread for every core on the host.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(segments: list[bytes]) -> list[list[int]]:
        encoded = tokenizer.encode_batch_fast(
            _decode_segments(segments), add_special_tokens=False
        )
        return [encoding.ids for encoding in encoded]

    return encode


def _load_sentencepiece(content: bytes) -> Encode:
    processor = SentencePieceProcessor(model_proto=content)
    return lambda segments: processor.encode(_decode_segments(segments), num_threads=1)


def _decode_segments(segments: list[bytes]) -> list[str]:
    return [segment.decode(errors="replace") for segment in segments]
