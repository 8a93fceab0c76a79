"""Patched frame-of-reference coding (Zukowski et al., ICDE 2006) of unsigned 32-bit integers.

Values are split into blocks of 128. Each block stores its minimum and bit-packs each value's delta
from it, at the bit width needed for a chosen percentile of the deltas. The high bits of larger
deltas go to an exception list. An index of block offsets allows random access to any range.

Layout, little-endian:

    header      values, bit planes, exceptions, bytes per exception       4 x uint32
    index       per block: minimum, first bit plane, first exception      3 x uint32
    planes      bit b of all 128 deltas of a block, for each b            16 bytes
    slots       per exception: its position in its block                  uint8
    high bits   per exception: the delta without its packed bits          1, 2 or 4 bytes
"""

from __future__ import annotations

import math
import struct

import numpy as np

from auditlake.llm.arrays import lengths_to_offsets, offsets_to_row_indices

BLOCK_SIZE = 128

_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_FORMAT = "<4I"


def pack(values: np.ndarray, percentile: float = 95) -> bytes:
    """Encode ``values``. At most ``100 - percentile`` percent of a block become exceptions."""
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must be above 0 and at most 100.")
    padding = np.repeat(values[-1:], -len(values) % BLOCK_SIZE)
    blocks = np.concatenate((values, padding)).astype(np.uint32).reshape(-1, BLOCK_SIZE)
    minimums = blocks.min(axis=1)
    deltas = blocks - minimums[:, None]
    kth = math.ceil(BLOCK_SIZE * percentile / 100) - 1
    widths = np.frexp(np.partition(deltas, kth, axis=1)[:, kth])[1].astype(np.uint32)

    bits = np.arange(widths.max(initial=0), dtype=np.uint32)
    planes = np.empty((len(blocks), len(bits), _PLANE_BYTES), np.uint8)
    for bit in bits:
        planes[:, bit] = np.packbits(
            (deltas & (1 << bit)) != 0, axis=1, bitorder="little"
        )
    planes = planes[bits < widths[:, None]]

    high_bits = deltas >> widths[:, None]
    block_ids, slots = np.nonzero(high_bits)
    patches = high_bits[block_ids, slots]
    patches = patches.astype(
        np.min_scalar_type(patches.max(initial=0)).newbyteorder("<")
    )
    patch_offsets = np.searchsorted(block_ids, np.arange(len(blocks)))
    index = np.column_stack(
        (minimums, lengths_to_offsets(widths)[:-1], patch_offsets)
    ).astype("<u4")

    header = struct.pack(
        _HEADER_FORMAT, len(values), len(planes), len(patches), patches.itemsize
    )
    sections = (index, planes, slots.astype(np.uint8), patches)
    return b"".join([header, *(section.tobytes() for section in sections)])


def unpack(
    packed: bytes | memoryview, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode ``values[start:stop]``, reading only the blocks that contain them."""
    n_values, n_planes, n_patches, patch_bytes = struct.unpack_from(
        _HEADER_FORMAT, packed
    )
    start, stop, _ = slice(start, stop).indices(n_values)
    if start >= stop:
        return np.empty(0, np.uint32)
    sizes = [12 * math.ceil(n_values / BLOCK_SIZE), _PLANE_BYTES * n_planes, n_patches]
    body = np.frombuffer(packed, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    body = body[: sum(sizes) + patch_bytes * n_patches]
    index, planes, slots, patches = np.split(body, np.cumsum(sizes))
    index = np.vstack((index.view("<u4").reshape(-1, 3), [0, n_planes, n_patches]))
    minimums, plane_offsets, patch_offsets = index[
        start // BLOCK_SIZE : math.ceil(stop / BLOCK_SIZE) + 1
    ].T

    widths = np.diff(plane_offsets)
    bits = np.arange(widths.max(), dtype=np.uint32)
    padded = np.zeros((len(widths), len(bits), _PLANE_BYTES), np.uint8)
    selected_planes = planes.reshape(-1, _PLANE_BYTES)[
        plane_offsets[0] : plane_offsets[-1]
    ]
    padded[bits < widths[:, None]] = selected_planes
    blocks = np.zeros((len(widths), BLOCK_SIZE), np.uint32)
    for bit in bits:
        blocks |= (
            np.unpackbits(padded[:, bit], axis=1, bitorder="little").astype(np.uint32)
            << bit
        )

    patch_slice = slice(patch_offsets[0], patch_offsets[-1])
    block_ids = offsets_to_row_indices(patch_offsets)
    high_bits = patches.view(f"<u{patch_bytes}")[patch_slice].astype(np.uint32)
    blocks[block_ids, slots[patch_slice]] |= high_bits << widths[block_ids].astype(
        np.uint32
    )
    blocks += minimums[:-1, None].astype(np.uint32)
    return blocks.ravel()[start % BLOCK_SIZE :][: stop - start]
