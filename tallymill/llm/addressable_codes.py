"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit values.

Level 0 stores the low-order bits of every value. A continuation bitmap flags the values that need
more bits, level 1 stores the next bits of only those values, and so on. A value's index in the next
level is its rank (the number of set bits before it), computed from a rank directory and a popcount
of at most 511 bits. Random access takes three small reads per level, with no sequential decoding.

Layout (little-endian, least significant bit first):

    uint32                          number of levels
    (uint32, uint32) per level      bits per chunk, number of chunks
    for each level:
        chunks                      bit-packed, padded to a multiple of eight chunks
        bitmap                      padded to a multiple of 512 bits; absent in the last level
        uint32 per 512 bits         rank at the start of the block; absent in the last level
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MAX_CHUNK_BITS = 16
RANK_BLOCK_SIZE = 512

_CONTINUATION_BIT_COST = 1 + 32 / RANK_BLOCK_SIZE

RangeReader = Callable[[int, int], bytes]


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize the encoded size, using dynamic programming."""
    n_bits = max(int(values.max(initial=0)).bit_length(), 1)
    n_values_at_bit = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, n_bits)),
    ]
    best = {n_bits: (0.0, [])}
    for start in reversed(range(n_bits)):
        candidates = []
        for end in range(start + 1, min(start + MAX_CHUNK_BITS, n_bits) + 1):
            bits_per_value = (
                end - start + (_CONTINUATION_BIT_COST if end < n_bits else 0)
            )
            cost, widths = best[end]
            candidates.append(
                (n_values_at_bit[start] * bits_per_value + cost, [end - start, *widths])
            )
        best[start] = min(candidates)
    return best[0][1]


def encode(values: np.ndarray) -> bytes:
    """Encode an array of fewer than 2**32 values as directly addressable codes."""
    values = values.astype(np.uint32, copy=False)
    widths = find_optimal_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, start=1):
        header += [width, len(values)]
        sections.append(_pack_bits(values & ((1 << width) - 1), width))
        if level < len(widths):
            has_next = values >= 1 << width
            bitmap = np.packbits(
                np.pad(has_next, (0, -len(has_next) % RANK_BLOCK_SIZE)),
                bitorder="little",
            )
            block_counts = (
                np.bitwise_count(bitmap.view("<u8"))
                .reshape(-1, RANK_BLOCK_SIZE // 64)
                .sum(axis=1)
            )
            ranks = np.cumsum(block_counts) - block_counts
            sections += [bitmap.tobytes(), ranks.astype("<u4").tobytes()]
            values = values[np.flatnonzero(has_next)] >> width
    return b"".join([np.array(header, "<u4").tobytes(), *sections])


def _pack_bits(chunks: np.ndarray, width: int) -> bytes:
    """Bit-pack each group of eight chunks into ``width`` bytes, using two 64-bit words."""
    groups = np.pad(chunks, (0, -len(chunks) % 8)).reshape(-1, 8)
    words = np.zeros((2, len(groups)), "<u8")
    for i in range(8):
        word_index, shift = divmod(i * width, 64)
        column = groups[:, i].astype(np.uint64)
        words[word_index] |= column << shift
        if shift + width > 64:
            words[1] |= column >> (64 - shift)
    return np.ascontiguousarray(words.T).view(np.uint8)[:, :width].tobytes()


def _unpack_bits(packed: bytes, width: int) -> np.ndarray:
    n_groups = len(packed) // width
    padded = packed + bytes(MAX_CHUNK_BITS + 4)
    chunks = np.empty((n_groups, 8), np.uint32)
    for i in range(8):
        byte_offset, shift = divmod(i * width, 8)
        chunks[:, i] = (
            np.ndarray(n_groups, "<u4", padded, byte_offset, (width,)) >> shift
        )
    return chunks.ravel() & ((1 << width) - 1)


@dataclass(frozen=True)
class _Level:
    width: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class AddressableCodeReader:
    """Random-access decoder backed by ``read(offset, length)``, which may read a remote file."""

    def __init__(self, read: RangeReader, offset: int = 0):
        self._read = read
        n_levels = int.from_bytes(read(offset, 4), "little")
        level_headers = (
            np.frombuffer(read(offset + 4, 8 * n_levels), "<u4").reshape(-1, 2).tolist()
        )
        self._length = level_headers[0][1]
        self._levels = []
        offset += 4 + 8 * n_levels
        for width, n_chunks in level_headers:
            n_blocks = -(-n_chunks // RANK_BLOCK_SIZE)
            bitmap_offset = offset + -(-n_chunks // 8) * width
            ranks_offset = bitmap_offset + n_blocks * RANK_BLOCK_SIZE // 8
            self._levels.append(_Level(width, offset, bitmap_offset, ranks_offset))
            offset = ranks_offset + 4 * n_blocks

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> int:
        return int(self.values(index, index + 1)[0])

    def values(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices ``[start, stop)``, reading only the required byte ranges."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(
                f"Places {start} to {stop} are not within {len(self)} values"
            )
        return self._from_level(0, start, stop)

    def _from_level(self, depth: int, start: int, stop: int) -> np.ndarray:
        level = self._levels[depth]
        start_group = start // 8
        stop_group = -(-stop // 8)
        packed = self._read(
            level.chunks_at + start_group * level.width,
            (stop_group - start_group) * level.width,
        )
        values = _unpack_bits(packed, level.width)[
            start - 8 * start_group : stop - 8 * start_group
        ]
        if level is self._levels[-1]:
            return values

        block, bit_offset = divmod(start, RANK_BLOCK_SIZE)
        n_bits = bit_offset + stop - start
        bitmap = self._read(
            level.bitmap_at + block * RANK_BLOCK_SIZE // 8, -(-n_bits // 8)
        )
        has_next = np.unpackbits(
            np.frombuffer(bitmap, np.uint8), count=n_bits, bitorder="little"
        )
        continued_indices = np.flatnonzero(has_next[bit_offset:].view(bool))
        if len(continued_indices):
            rank = int.from_bytes(self._read(level.ranks_at + 4 * block, 4), "little")
            rank += int(np.count_nonzero(has_next[:bit_offset]))
            values[continued_indices] |= (
                self._from_level(depth + 1, rank, rank + len(continued_indices))
                << level.width
            )
        return values
