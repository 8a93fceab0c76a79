"""Vectorized CRC-32 of many overlapping spans of one buffer, using a per-position lookup table.

CRC-32 is affine: the checksum of a message is the XOR of a length-dependent constant and one
contribution per byte, which depends only on the byte and its distance from the end. There is no
sequential dependency between bytes, so a batch of spans takes one lookup and one ``reduceat``.
"""

from __future__ import annotations

import zlib

import numpy as np

from auditlake.llm.arrays import balanced_slices, lengths_to_offsets, ranges

BLOCK_SIZE = 64

# The reflected generator polynomial of CRC-32, as in zlib.
_POLYNOMIAL = np.uint32(0xEDB88320)
_BYTES_PER_LOOKUP = 1 << 16


def _build_position_table() -> np.ndarray:
    """Tabulate the CRC contribution of each byte value at each distance from the end of a block."""
    table = np.empty((BLOCK_SIZE, 256), np.uint32)
    table[0] = np.arange(256)
    for _ in range(8):
        table[0] = (table[0] >> 1) ^ (table[0] & 1) * _POLYNOMIAL
    for distance in range(1, BLOCK_SIZE):
        table[distance] = (table[distance - 1] >> 8) ^ table[
            0, table[distance - 1] & 255
        ]
    return table


_CRC_BY_DISTANCE = _build_position_table()
_ZERO_CRC_BY_LENGTH = np.array(
    [zlib.crc32(bytes(length)) for length in range(BLOCK_SIZE + 1)], np.uint32
)


def compute_span_crcs(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the unsigned CRC-32 of each ``data[start:end]``. Spans must be non-empty.

    A span longer than ``BLOCK_SIZE`` is split into blocks starting from its end, and the block
    checksums are combined.
    """
    crcs = _compute_block_crcs(data, np.maximum(starts, ends - BLOCK_SIZE), ends)
    if len(long_spans := np.flatnonzero(ends - starts > BLOCK_SIZE)):
        n_leading_blocks = (ends[long_spans] - starts[long_spans] - 1) // BLOCK_SIZE
        blocks_after = ranges(np.ones_like(n_leading_blocks), n_leading_blocks)
        span_indices = np.repeat(long_spans, n_leading_blocks)
        block_ends = ends[span_indices] - BLOCK_SIZE * blocks_after
        leading_crcs = _compute_block_crcs(
            data, np.maximum(starts[span_indices], block_ends - BLOCK_SIZE), block_ends
        )
        shifted_crcs = _shift_crcs(leading_crcs, blocks_after)
        crcs[long_spans] ^= np.bitwise_xor.reduceat(
            shifted_crcs, lengths_to_offsets(n_leading_blocks)[:-1]
        )
    return crcs


def _compute_block_crcs(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    lengths = ends - starts
    crcs = _ZERO_CRC_BY_LENGTH[lengths]
    for batch in balanced_slices(lengths, _BYTES_PER_LOOKUP):
        offsets = lengths_to_offsets(lengths[batch])
        distances = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths[batch])
        values = data.take(np.repeat(ends[batch] - 1, lengths[batch]) - distances)
        contributions = _CRC_BY_DISTANCE.take(distances << 8 | values)
        crcs[batch] ^= np.bitwise_xor.reduceat(contributions, offsets[:-1])
    return crcs


def _shift_crcs(crcs: np.ndarray, n_blocks: np.ndarray) -> np.ndarray:
    """Return each checksum's contribution when ``n_blocks`` blocks follow, by repeated squaring.

    A checksum affects the next block as if its four bytes were the first four of that block.
    """

    def apply_shift(table: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bitwise_xor.reduce(
            [table[byte][values >> 8 * byte & 255] for byte in range(4)]
        )

    shift_table = _CRC_BY_DISTANCE[:-5:-1]
    for bit in range(int(n_blocks.max()).bit_length()):
        crcs = np.where(n_blocks >> bit & 1, apply_shift(shift_table, crcs), crcs)
        shift_table = apply_shift(shift_table, shift_table)
    return crcs
