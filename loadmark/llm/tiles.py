"""Shingle set comparison within a tile: size filter, bitmap filter, then exact intersection.

The bitmap filter follows Sandes, Teodoro and Melo (2020). Each shingle flips one bit of its set's
bitmap, so every bit that differs between two bitmaps implies a shingle found in only one set. The
overlap is therefore at most (sum of the set sizes - Hamming distance) / 2.
"""

from collections.abc import Iterator

import numpy as np

from loadmark.llm.arrays import RaggedArray
from loadmark.llm.words import isin_sorted

# At this bitmap size, the bound misses only about 5% of the differing shingles.
BITS_PER_SHINGLE = 4


def build_bitmaps(sets: RaggedArray, num_words: int) -> np.ndarray:
    """Build a bitmap of ``num_words`` 64-bit words for each set, flipping one bit per shingle."""
    bit = sets.values.view(np.uint64) % np.uint64(64 * num_words)
    bitmaps = np.zeros(len(sets) * num_words, np.uint64)
    np.bitwise_xor.at(
        bitmaps, sets.owners * num_words + (bit >> 6).view(np.int64), 1 << (bit & 63)
    )
    return bitmaps.reshape(len(sets), num_words)


def overlap_upper_bounds(
    bitmap: np.ndarray, other_bitmaps: np.ndarray, size_sums: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the overlap between one set and each of the others."""
    return (
        size_sums - np.bitwise_count(other_bitmaps ^ bitmap).sum(axis=1, dtype=np.int64)
    ) // 2


def find_similar_sets(
    sets: RaggedArray,
    threshold_pct: int,
    is_probe: np.ndarray,
    groups: np.ndarray,
    *,
    spanning: bool
) -> Iterator[tuple[int, int, int]]:
    """Yield both row indices and the overlap of pairs with Jaccard similarity >= ``threshold_pct``.

    Args:
        sets: Sorted shingle hashes, with the rows in ascending order of size.
        is_probe: Mask of probe rows. A pair is compared only if it includes a probe.
        groups: Group id of each row. Rows in the same group are not compared.
        spanning: Merge the groups of each matching pair, yielding a spanning forest that connects
            all similar rows with fewer pairs than rows.
    """
    rows = list(sets)
    sizes = sets.lengths
    groups = groups.copy()
    signatures = build_bitmaps(sets, BITS_PER_SHINGLE * int(sizes[-1]) // 64 + 1)
    starts = np.searchsorted(100 * sizes, threshold_pct * sizes, "left")
    stops = np.searchsorted(threshold_pct * sizes, 100 * sizes, "right")
    for probe in np.flatnonzero(is_probe).tolist():
        candidates = np.arange(starts[probe], stops[probe])
        candidates = candidates[
            (groups[candidates] != groups[probe])
            & ((candidates > probe) | ~is_probe[candidates])
        ]
        size_sums = sizes[probe] + sizes[candidates]
        bounds = overlap_upper_bounds(
            signatures[probe], signatures[candidates], size_sums
        )
        for candidate in candidates[
            _is_similar(bounds, size_sums, threshold_pct)
        ].tolist():
            if groups[candidate] == groups[probe]:
                continue
            overlap = np.count_nonzero(isin_sorted(rows[probe], rows[candidate]))
            if _is_similar(overlap, sizes[probe] + sizes[candidate], threshold_pct):
                yield probe, candidate, overlap
                if spanning:
                    groups[groups == groups[candidate]] = groups[probe]


def _is_similar(
    overlap: np.ndarray | int, size_sum: np.ndarray, threshold_pct: int
) -> np.ndarray:
    return 100 * overlap >= threshold_pct * (size_sum - overlap)
