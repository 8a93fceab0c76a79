"""Vectorized extraction and hashing of words and shingles for batches of texts."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from auditlake.llm.arrays import RaggedArray, lengths_to_offsets, ranges, mix64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_NOT_ASCII_SEPARATOR = bytes(
    byte > 127 or bytes([byte]).isalnum() for byte in range(256)
)
_LETTERS_AND_DIGITS = re.compile(r"[^\W_]+")


class WordSpans(NamedTuple):
    """Byte spans of the words in ``content``, grouped into texts by ``offsets``."""

    content: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each word, grouped by text."""
        return span_hashes(self.content, self.starts, self.lengths), self.offsets

    def single_spaced(self) -> WordSpans:
        """Return the words with one space after each, so consecutive words form a single span."""
        data = np.frombuffer(bytearray(self.content + b" "), np.uint8)
        ends = self.starts + self.lengths
        data[ends] = ord(" ")
        is_boundary = np.zeros(len(data), bool)
        is_boundary[self.starts] = is_boundary[ends] = True
        keep_mask = np.logical_xor.accumulate(is_boundary) | is_boundary
        return self._replace(
            content=data[keep_mask].tobytes(),
            starts=lengths_to_offsets(self.lengths + 1)[:-1],
        )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert non-null binary or string values to bytes, many times faster than ``to_pylist``."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def split_on_whitespace(texts: Sequence[bytes]) -> WordSpans:
    """Split texts on ASCII whitespace, lowercasing A-Z."""
    content = b" ".join(texts).lower()
    return _find_word_spans(
        texts, content, np.frombuffer(content.translate(_NOT_SPACE), bool)
    )


def split_on_ascii_separators(texts: Sequence[bytes]) -> WordSpans:
    """Split texts on non-alphanumeric ASCII characters, lowercasing A-Z."""
    content = b" ".join(texts).lower()
    return _find_word_spans(
        texts, content, np.frombuffer(content.translate(_NOT_ASCII_SEPARATOR), bool)
    )


def normalized_words(texts: Sequence[bytes]) -> WordSpans:
    """Extract case-folded alphanumeric words, so that matching ignores punctuation and case."""
    casefolded = [text.decode(errors="replace").casefold().encode() for text in texts]
    content = b" ".join(casefolded)
    in_word = np.frombuffer(content.translate(_NOT_ASCII_SEPARATOR), bool).copy()
    data = np.frombuffer(content, np.uint8)
    non_ascii_indices = np.flatnonzero(data > 127)
    code_points = np.frombuffer(
        data[non_ascii_indices].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct_code_points = np.flatnonzero(np.bincount(code_points)).tolist()
    if separators := [code for code in distinct_code_points if not chr(code).isalnum()]:
        byte_to_char_index = np.cumsum(data[non_ascii_indices] >= 0xC0) - 1
        in_word[non_ascii_indices] = ~np.isin(code_points, separators)[
            byte_to_char_index
        ]
    return _find_word_spans(casefolded, content, in_word)


def normalized_word_list(text: bytes) -> list[str]:
    """Return the ``normalized_words`` of a single text as strings."""
    return _LETTERS_AND_DIGITS.findall(text.decode(errors="replace").casefold())


def uint64_windows(content: bytes) -> np.ndarray:
    """Return the 8-byte window at each byte offset as a uint64, zero-padded past the end."""
    return np.ndarray(len(content) + 9, "<u8", content + bytes(16), strides=(1,))


def span_hashes(content: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, in 8-byte blocks."""
    windows = uint64_windows(content)
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    if len(long_spans := np.flatnonzero(lengths > 8)):
        n_extra_blocks = (lengths[long_spans] - 1) // 8
        block_offsets = 8 * ranges(np.ones_like(n_extra_blocks), n_extra_blocks)
        span_ids = np.repeat(long_spans, n_extra_blocks)
        blocks = (
            windows[starts[span_ids] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - block_offsets, 8)]
        )
        blocks = mix64(blocks + block_offsets.view(np.uint64) * _HASH_MULTIPLIER)
        hashes[long_spans] += np.add.reduceat(
            blocks, lengths_to_offsets(n_extra_blocks)[:-1]
        )
    return mix64(hashes + lengths.view(np.uint64) * _HASH_MULTIPLIER)


def shingle_hashes(words: WordSpans, width: int, keep_short: bool) -> RaggedArray:
    """Return a signed 64-bit hash of each ``width``-word shingle, in order, including duplicates.

    A shorter text yields no shingles. With ``keep_short``, it yields one unless it has no words.
    """
    word_hashes, offsets = words.hashes()
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, int(keep_short)))
    padded = np.concatenate((word_hashes, np.zeros(width, np.uint64)))
    hashes = np.zeros(len(word_hashes), np.uint64)
    for step in range(width):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[step : step + len(word_hashes)]
    short_texts = np.flatnonzero((n_words < width) & (n_shingles > 0))
    starts = offsets[short_texts]
    hashes[starts] = 0
    for step in range(width):
        hashes[starts] = hashes[starts] * _HASH_MULTIPLIER + padded[starts + step] * (
            step < n_words[short_texts]
        )
    return mix64(hashes[ranges(offsets[:-1], n_shingles)]).view(
        np.int64
    ), lengths_to_offsets(n_shingles)


def _find_word_spans(
    texts: Sequence[bytes], content: bytes, in_word: np.ndarray
) -> WordSpans:
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    starts = boundaries[::2].copy()
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    return WordSpans(
        content, starts, boundaries[1::2] - starts, np.searchsorted(starts, text_starts)
    )
