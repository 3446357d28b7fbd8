"""Directly addressable codes (DACs): a variable-length integer encoding with random access.

Based on Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes" (2013). The first level
stores the lowest bits of every value. A continuation bitmap marks the values that have more bits, and the next level
stores the next bits of only those. A value's position in the next level is the number of set bits before its own,
which a rank directory provides in constant time.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_MAX_CHUNK_WIDTH = 16
_RANK_BITS = 512
_RANK_WORDS = _RANK_BITS // 64


class Level(NamedTuple):
    """One DAC level. All buffers are little-endian. The last level has no continuation bitmap or rank directory."""

    width: int
    chunks: bytes
    continues: bytes
    ranks: bytes


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size, including bitmaps and rank directories."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    value_counts = [
        len(values),
        *(np.count_nonzero(values >= 2**offset) for offset in range(1, max_bits)),
    ]
    best = {max_bits: (0.0, [])}
    for offset in reversed(range(max_bits)):
        candidates = []
        for width in range(1, min(_MAX_CHUNK_WIDTH, max_bits - offset) + 1):
            tail_cost, tail_widths = best[offset + width]
            overhead = 1 + 32 / _RANK_BITS if tail_widths else 0
            candidates.append(
                (
                    value_counts[offset] * (width + overhead) + tail_cost,
                    [width, *tail_widths],
                )
            )
        best[offset] = min(candidates)
    return best[0][1]


def encode_levels(values: np.ndarray) -> list[Level]:
    """Encode unsigned 32-bit integers as DAC levels."""
    values = values.astype(np.uint32, copy=False)
    *widths, last_width = find_optimal_widths(values)
    levels = []
    for width in widths:
        high_bits = values >> width
        continues = high_bits > 0
        bitmap = np.packbits(
            np.pad(continues, (0, -len(values) % _RANK_BITS)), bitorder="little"
        )
        popcounts = (
            np.bitwise_count(bitmap.view("<u8")).reshape(-1, _RANK_WORDS).sum(axis=1)
        )
        ranks = (np.cumsum(popcounts) - popcounts).astype("<u4")
        levels.append(
            Level(
                width,
                _pack_chunks(values & (2**width - 1), width),
                bitmap.tobytes(),
                ranks.tobytes(),
            )
        )
        values = high_bits[np.flatnonzero(continues)]
    return [*levels, Level(last_width, _pack_chunks(values, last_width), b"", b"")]


def decode_levels(levels: Sequence[Level], count: int) -> np.ndarray:
    """Decode all ``count`` values."""
    level, *next_levels = levels
    values = _unpack_chunks(level, count)
    if next_levels:
        bits = np.unpackbits(
            np.frombuffer(level.continues, np.uint8), bitorder="little"
        )
        continued = np.flatnonzero(bits.view(bool))
        values[continued] |= decode_levels(next_levels, len(continued)) << level.width
    return values


def decode_at_positions(levels: Sequence[Level], positions: np.ndarray) -> np.ndarray:
    """Decode the values at ``positions``. Each reads a chunk, a rank entry and 64 bitmap bytes per level it spans."""
    level, *next_levels = levels
    bit_offsets = positions * level.width
    values = (_windows(level)[bit_offsets // 8] >> bit_offsets % 8) & (
        2**level.width - 1
    )
    if next_levels:
        bitmap = np.frombuffer(level.continues, np.uint8)
        continued = np.flatnonzero((bitmap[positions // 8] >> positions % 8) & 1)
        values[continued] |= (
            decode_at_positions(next_levels, _rank(level, positions[continued]))
            << level.width
        )
    return values


def _rank(level: Level, positions: np.ndarray) -> np.ndarray:
    blocks, bit_offsets = np.divmod(positions, _RANK_BITS)
    words = np.frombuffer(level.continues, "<u8").reshape(-1, _RANK_WORDS)[blocks]
    mask_widths = np.clip(bit_offsets[:, None] - 64 * np.arange(_RANK_WORDS), 0, 64)
    masks = np.array([2**bits - 1 for bits in range(65)], np.uint64)[mask_widths]
    return np.frombuffer(level.ranks, "<u4")[blocks] + np.bitwise_count(
        words & masks
    ).sum(axis=1, dtype=np.int64)


def _pack_chunks(chunks: np.ndarray, width: int) -> bytes:
    """Bit-pack eight chunks per ``width`` bytes. Three trailing pad bytes let any chunk be read as a 32-bit word."""
    groups = np.pad(chunks, (0, -len(chunks) % 8)).reshape(-1, 8)
    packed = np.zeros((width, len(groups)), np.uint8)
    for i in range(8):
        byte_offset, shift = divmod(i * width, 8)
        shifted = groups[:, i] << shift
        for byte in range(-(-(shift + width) // 8)):
            packed[byte_offset + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.T.tobytes() + bytes(3)


def _windows(level: Level) -> np.ndarray:
    """Return a strided view of the 32-bit word starting at each byte of the chunk buffer."""
    return np.ndarray(len(level.chunks) - 3, "<u4", level.chunks, strides=(1,))


def _unpack_chunks(level: Level, count: int) -> np.ndarray:
    groups = np.empty((-(-count // 8), 8), np.uint32)
    for i in range(8):
        byte_offset, shift = divmod(i * level.width, 8)
        groups[:, i] = _windows(level)[byte_offset :: level.width] >> shift
    return groups.ravel()[:count] & (2**level.width - 1)
