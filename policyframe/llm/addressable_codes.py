"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Each value is split into chunks, least significant bits first. Level 0 holds the first chunk of every value, level 1
the second chunk of those that need one, and so on. A continuation bitmap flags values that have more chunks. A flagged
value's rank (the number of set bits before it) is its index in the next level. A rank directory makes this lookup a
constant number of reads.

Binary layout, in little-endian unsigned 64-bit integers unless noted otherwise:

    number of levels
    for each level: its chunk width in bits, and its number of chunks
    for each level: the chunks, packed starting at each byte's least significant bit
                    the continuation bitmap, padded to whole blocks of 512 bits   (not on the last level)
                    the rank directory: the set bit count before each block       (not on the last level)
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# BPE assigns the lowest IDs to the most frequent tokens, so most IDs fit in 8 or 12 bits.
CHUNK_WIDTHS = (8, 4, 4, 8, 8)

_BLOCK_BITS = 512
_WORD_DTYPE = np.dtype("<u8")


def check_widths(widths: Sequence[int]) -> None:
    """Raise ``ValueError`` unless each chunk width evenly divides a byte and the widths total at least 32 bits."""
    if not set(widths) <= {1, 2, 4, 8} or sum(widths) < 32:
        raise ValueError(
            f"Chunks are 1, 2, 4 or 8 bits wide and must add up to 32 or more, unlike {widths}."
        )


def encode(values: np.ndarray, widths: Sequence[int] = CHUNK_WIDTHS) -> bytes:
    """Encode unsigned 32-bit ``values`` as directly addressable codes, omitting unused levels."""
    check_widths(widths)
    level_headers, sections = [], []
    for width in widths:
        level_headers += [width, len(values)]
        sections.append(_pack_bits(values.astype(np.uint8) & (2**width - 1), width))
        has_next_chunk = values >= 2**width
        if not has_next_chunk.any():
            break
        bitmap = np.packbits(
            np.pad(has_next_chunk, (0, -len(values) % _BLOCK_BITS)), bitorder="little"
        )
        popcounts = (
            np.bitwise_count(bitmap.view(_WORD_DTYPE))
            .reshape(-1, _BLOCK_BITS // 64)
            .sum(axis=1)
        )
        sections += [bitmap, (np.cumsum(popcounts) - popcounts).astype(_WORD_DTYPE)]
        values = values.take(np.flatnonzero(has_next_chunk)) >> width
    return b"".join(
        [np.array([len(level_headers) // 2, *level_headers], _WORD_DTYPE), *sections]
    )


class _Level(NamedTuple):
    width: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class CodeReader:
    """Random-access reader for codes at byte offset ``origin``. Reads on demand via ``read_at(size, offset)``."""

    def __init__(self, read_at: Callable[[int, int], bytes], origin: int = 0) -> None:
        self._read_at = read_at
        (num_levels,) = self._words(origin, 1)
        level_headers = self._words(origin + _WORD_DTYPE.itemsize, 2 * num_levels)
        self._length, self._levels = level_headers[1], []
        offset = origin + _WORD_DTYPE.itemsize * (1 + 2 * num_levels)
        for width, count in zip(level_headers[::2], level_headers[1::2], strict=True):
            num_blocks = _ceil_div(count, _BLOCK_BITS)
            bitmap_offset = offset + _ceil_div(count * width, 8)
            self._levels.append(
                _Level(
                    width,
                    offset,
                    bitmap_offset,
                    bitmap_offset + num_blocks * _BLOCK_BITS // 8,
                )
            )
            offset = self._levels[-1].ranks_at + num_blocks * _WORD_DTYPE.itemsize

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, position: int) -> int:
        return int(self.values(position, position + 1)[0])

    def values(self, start: int, stop: int) -> np.ndarray:
        """Decode only the values in the range ``[start, stop)``."""
        if not 0 <= start <= stop <= self._length:
            raise IndexError(
                f"There are {self._length} values, so none from {start} up to {stop}."
            )
        return self._upper_bits(0, start, stop)

    def _upper_bits(self, depth: int, start: int, stop: int) -> np.ndarray:
        """Decode chunks ``[start, stop)`` of level ``depth``, combined with their higher bits from deeper levels."""
        level = self._levels[depth]
        values = self._fields(level.chunks_at, level.width, start, stop).astype("<u4")
        if depth + 1 < len(self._levels):
            continued = np.flatnonzero(
                self._fields(level.bitmap_at, 1, start, stop).view(bool)
            )
            if len(continued):
                next_start = self._rank(level, start)
                values[continued] |= (
                    self._upper_bits(depth + 1, next_start, next_start + len(continued))
                    << level.width
                )
        return values

    def _rank(self, level: _Level, position: int) -> int:
        block = position // _BLOCK_BITS
        (block_rank,) = self._words(level.ranks_at + block * _WORD_DTYPE.itemsize, 1)
        return block_rank + int(
            self._fields(level.bitmap_at, 1, block * _BLOCK_BITS, position).sum()
        )

    def _fields(self, origin: int, width: int, start: int, stop: int) -> np.ndarray:
        per_byte = 8 // width
        first_byte, field_offset = divmod(start, per_byte)
        packed = np.frombuffer(
            self._read_at(_ceil_div(stop, per_byte) - first_byte, origin + first_byte),
            np.uint8,
        )
        fields = np.stack(
            [packed >> shift & (2**width - 1) for shift in range(0, 8, width)], axis=1
        )
        return fields.ravel()[field_offset : field_offset + stop - start]

    def _words(self, offset: int, count: int) -> list[int]:
        return np.frombuffer(
            self._read_at(count * _WORD_DTYPE.itemsize, offset), _WORD_DTYPE
        ).tolist()


def _pack_bits(fields: np.ndarray, width: int) -> np.ndarray:
    per_byte = 8 // width
    padded = np.pad(fields, (0, -len(fields) % per_byte))
    return np.bitwise_or.reduce(
        [padded[slot::per_byte] << (slot * width) for slot in range(per_byte)]
    )


def _ceil_div(dividend: int, divisor: int) -> int:
    """Divide two integers, rounding up."""
    return (dividend + divisor - 1) // divisor
