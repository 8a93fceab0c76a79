"""Split texts at guaranteed token boundaries and encode each distinct segment only once."""

from __future__ import annotations

import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa

from auditlake.llm.arrays import RaggedArray, from_binary, lengths_to_offsets, ranges
from auditlake.llm.words import span_hashes

SPACE_AND_NEWLINE = b" \n"
# Whitespace and punctuation from several scripts, none of which occurs in special tokens.
WORD_ENDS = ' \t\r\n,.;:!?"、。，．！？；：「」।،'

_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_WORD_END = re.compile(rf"(?<=[^\W_])[{re.escape(WORD_ENDS)}]")
_MEMO_SLOTS = 1 << 21
_MEMO_VALUES = 1 << 23
_SEGMENTS_PER_CALL = 8192


def find_split_points(
    data: np.ndarray, offsets: np.ndarray, separators: bytes
) -> np.ndarray:
    """Return the positions of ``separators`` that follow a non-whitespace character.

    Non-ASCII UTF-8 whitespace starts with byte C2 (two bytes) or E1 to E3 (three bytes). All
    characters with these lead bytes are treated as whitespace, since skipping a split is always
    safe. The first and last bytes of a text are never split points.
    """
    is_split = np.zeros(len(data), bool)
    for separator in separators:
        is_split |= data == separator
    is_nonempty = np.diff(offsets) > 0
    is_split[offsets[:-1][is_nonempty]] = False
    is_split[offsets[1:][is_nonempty] - 1] = False
    splits = np.flatnonzero(is_split)
    is_safe = data[splits - 1] > 0x20
    is_safe &= data.take(splits - 2, mode="clip") != 0xC2
    is_safe &= (data.take(splits - 3, mode="clip") - np.uint8(0xE1)) > 2
    return splits[is_safe]


def add_punctuation_splits(
    punctuation: bytes, data: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    """Add a split before each ``punctuation`` byte between an ASCII alphanumeric and a split."""
    is_punctuation = np.zeros(256, bool)
    is_punctuation[list(punctuation)] = True
    indices = np.flatnonzero(is_punctuation.take(data.take(splits - 1)))
    indices = indices[_IS_ALPHANUMERIC[data.take(splits[indices] - 2, mode="clip")]]
    return np.insert(splits, indices, splits[indices] - 1)


def pieces(text: str, size: int) -> Iterator[str]:
    """Split a text, even one without spaces, at the first word end after every ``size`` characters.

    Tokenizers that split on character classes separate a letter or digit from ``WORD_ENDS``.
    """
    start, position = 0, size
    while match := _WORD_END.search(text, position):
        split, position = match.span()
        if _is_stable_alphanumeric(text[split - 1]):
            yield text[start:split]
            start, position = split, split + size
    yield text[start:]


def _is_stable_alphanumeric(character: str) -> bool:
    """Check for a letter or digit in Unicode 3.2, both before and after NFC and lowercasing."""
    normalized = unicodedata.normalize("NFC", character).lower()
    return all(
        unicodedata.ucd_3_2_0.category(char)[0] in "LN"
        for char in character + normalized
    )


class SegmentEncoder:
    """Encodes texts as rows of 32-bit integers, processing each segment independently.

    ``encode_fn`` takes distinct segments and returns the integers for each. Results are cached
    across batches in a fixed-size table keyed by a 64-bit segment hash. With ``keep_separator``,
    a segment includes its leading separator, and ``punctuation`` after a word becomes its own
    segment, so the word has the same cache entry with or without it.
    """

    def __init__(
        self,
        encode_fn: Callable[[list[bytes]], Iterable[Sequence[int]]],
        separators: bytes = SPACE_AND_NEWLINE,
        keep_separator: bool = True,
        punctuation: bytes = b"",
    ) -> None:
        self._convert = encode_fn
        self._separators = separators
        self._keep_separator = keep_separator
        self._punctuation = punctuation if keep_separator else b""
        self._slots = np.zeros(
            _MEMO_SLOTS, [("hash", "u8"), ("start", "i4"), ("size", "i4")]
        )
        self._values = np.empty(_MEMO_VALUES, np.int32)
        self._n_values = 0

    def __call__(self, texts: pa.Array) -> RaggedArray:
        data, offsets = from_binary(texts)
        splits = find_split_points(data, offsets, self._separators)
        if self._punctuation:
            splits = add_punctuation_splits(self._punctuation, data, splits)
        split_offsets = np.searchsorted(splits, offsets)
        ends = np.insert(splits, split_offsets, offsets)[1:]
        starts = np.insert(splits + (not self._keep_separator), split_offsets, offsets)[
            :-1
        ]
        entries = self._look_up(data.tobytes(), starts, ends)
        values = self._values[ranges(entries["start"], entries["size"])]
        return (
            values,
            lengths_to_offsets(entries["size"])[
                split_offsets + np.arange(len(offsets))
            ],
        )

    def _look_up(
        self, content: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the cache entry that locates each segment's values, encoding any misses first."""
        if self._n_values > _MEMO_VALUES * 3 // 4:
            self._slots.fill(0)
            self._values, self._n_values = np.empty(_MEMO_VALUES, np.int32), 0
        # Set the lowest bit to distinguish every hash from an empty slot.
        hashes = span_hashes(content, starts, ends - starts) | 1
        slot_indices = ((hashes >> 1) % _MEMO_SLOTS).view(np.int64)
        entries = self._slots.take(slot_indices)
        misses = np.flatnonzero(entries["hash"] != hashes)
        unique_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        first_indices = misses[first_indices]

        values, sizes = array("i"), []
        new_spans = zip(starts[first_indices].tolist(), ends[first_indices].tolist())
        for spans in batched(new_spans, _SEGMENTS_PER_CALL):
            for encoded in self._convert([content[start:end] for start, end in spans]):
                values.extend(encoded)
                sizes.append(len(encoded))
        new_entries = np.empty(len(unique_hashes), self._slots.dtype)
        new_entries["hash"], new_entries["size"] = unique_hashes, sizes
        new_entries["start"] = (
            self._keep(np.frombuffer(values, np.int32)) + lengths_to_offsets(sizes)[:-1]
        )
        entries[misses], self._slots[slot_indices[first_indices]] = (
            new_entries[inverse],
            new_entries,
        )
        return entries

    def _keep(self, values: np.ndarray) -> int:
        start, self._n_values = self._n_values, self._n_values + len(values)
        if self._n_values > len(self._values):
            self._values = np.resize(self._values, self._n_values)
        self._values[start : self._n_values] = values
        return start
