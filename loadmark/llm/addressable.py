"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Each value is split into chunks, least significant bits first. Level 0 stores the first chunk of
every value, and each later level stores the next chunk of the values that need one. A level's
bitmap marks the values that continue, and its rank directory gives their index in the next level.
This allows random access in a few steps without decoding neighbouring values.

Level layout, in little-endian 64-bit words: chunk width, chunk count, continuation count and packed
chunks. If any value continues, the bitmap and rank directory follow. For each 512-bit block, the
directory stores the number of set bits before the block, then seven 9-bit counts within it.
"""

from dataclasses import dataclass

import numpy as np

from loadmark.llm.arrays import sliding_uint64_view

_WORDS_PER_BLOCK = 8
# Storage cost of a continuation flag: one bit plus the amortised rank directory overhead.
_FLAG_BITS = 1 + 2 / _WORDS_PER_BLOCK
_READ_BATCH_SIZE = 1 << 15


def encode(values: np.ndarray) -> bytes:
    """Encode ``values`` into levels, using the chunk widths that minimise the encoded size."""
    parts = []
    for width in _find_optimal_widths(values):
        high_bits = values >> width
        continues = high_bits != 0
        parts.append(np.array([width, len(values), continues.sum()], "<u8"))
        parts.append(_pack_bits(values, width))
        if continues.any():
            bitmap = _pack_bits(continues.view(np.uint8), 1)
            parts += [bitmap, _build_rank_directory(bitmap)]
        values = high_bits[continues]
    return b"".join(part.tobytes() for part in parts)


def _find_optimal_widths(values: np.ndarray) -> list[int]:
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best: dict[int, tuple[float, list[int]]] = {}
    for low in reversed(range(max_bits)):
        count = np.count_nonzero(values >= 1 << low) if low else len(values)
        candidates = [(count * (max_bits - low), [max_bits - low])]
        for high, (size, widths) in best.items():
            candidates.append(
                (count * (high - low + _FLAG_BITS) + size, [high - low, *widths])
            )
        best[low] = min(candidates)
    return best[0][1]


def _padded_word_count(num_bits: int) -> int:
    """Return the word count in whole blocks, with a spare word so 8-byte reads stay in bounds."""
    return ((num_bits + 64) // (64 * _WORDS_PER_BLOCK) + 1) * _WORDS_PER_BLOCK


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Pack the lowest ``width`` bits of each value contiguously into 64-bit words."""
    bits = np.zeros(64 * _padded_word_count(len(values) * width), np.uint8)
    for bit in range(width):
        bits[bit : len(values) * width : width] = (values >> bit) & 1
    return np.packbits(bits, bitorder="little").view("<u8")


def _build_rank_directory(bitmap: np.ndarray) -> np.ndarray:
    ranks = (
        np.bitwise_count(bitmap)
        .reshape(-1, _WORDS_PER_BLOCK)
        .cumsum(axis=1, dtype=np.int64)
    )
    block_ranks = np.cumsum(ranks[:, -1]) - ranks[:, -1]
    packed_word_ranks = (ranks[:, :-1] << 9 * np.arange(_WORDS_PER_BLOCK - 1)).sum(
        axis=1
    )
    return np.stack([block_ranks, packed_word_ranks], axis=1).astype("<i8")


@dataclass(frozen=True)
class _Level:
    width: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunk(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        window = sliding_uint64_view(self.chunks.view(np.uint8))[bit_offsets >> 3].view(
            np.int64
        )
        return (window >> (bit_offsets & 7)) & ((1 << self.width) - 1)

    def goes_on(self, indices: np.ndarray) -> np.ndarray:
        return (self.bitmap[indices >> 6] >> (indices & 63)) & 1 == 1

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each index, giving its index in the next level."""
        word, entry = indices >> 6, (indices >> 9) * 2
        # For a block's first word the shift is 63, which selects the unused top bit (always zero).
        word_rank = (self.directory[entry + 1] >> 9 * ((word - 1) & 7)) & 511
        preceding_bits = self.bitmap[word] & ~(-1 << (indices & 63))
        return (
            self.directory[entry]
            + word_rank
            + np.bitwise_count(preceding_bits.view(np.uint64))
        )


class AddressableCodes:
    """Zero-copy reader for ``encode`` output. With a memory map, only accessed pages are loaded."""

    def __init__(self, words: np.ndarray):
        """Parse ``words``, the encoded bytes viewed as little-endian signed 64-bit integers."""
        self._size = int(words[1])
        self._levels = []
        num_continuing = True
        while num_continuing:
            width, count, num_continuing = words[:3].tolist()
            flag_words = _padded_word_count(count) if num_continuing else 0
            sizes = [
                3,
                _padded_word_count(count * width),
                flag_words,
                2 * flag_words // _WORDS_PER_BLOCK,
            ]
            _, chunks, bitmap, directory, words = np.split(words, np.cumsum(sizes))
            self._levels.append(_Level(width, chunks, bitmap, directory))

    def __len__(self) -> int:
        return self._size

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at ``indices``, which may be in any order."""
        indices = np.asarray(indices, np.int64)
        if len(indices) and not 0 <= indices.min() <= indices.max() < self._size:
            raise IndexError(f"places must lie between 0 and {self._size - 1}")
        values = self._levels[0].chunk(indices)
        pending, shift = np.arange(len(indices)), 0
        for level, next_level in zip(self._levels, self._levels[1:]):
            continuing = np.flatnonzero(level.goes_on(indices))
            pending = pending[continuing]
            indices = level.rank(indices[continuing])
            shift += level.width
            values[pending] |= next_level.chunk(indices) << shift
        return values.astype("<u4")

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the values from index ``start`` (inclusive) to ``stop`` (exclusive)."""
        values = np.empty(stop - start, "<u4")
        for offset in range(start, stop, _READ_BATCH_SIZE):
            end = min(offset + _READ_BATCH_SIZE, stop)
            values[offset - start : end - start] = self.take(np.arange(offset, end))
        return values
