"""Compact windows (Peng, Wang and Deng, 2023): all passages of a text, grouped by min-hash.

The Cartesian tree of a text's token hashes has the smallest hash at its root, and the tokens to its
left and right as subtrees. Every passage that lies within a node's span and contains the node's
token has that token's hash as its min-hash. Only nodes spanning at least one full passage are
needed. For n tokens and passage width w there are about 2n / (w + 1) such nodes, and together they
cover every passage exactly once.
"""

from typing import NamedTuple

import numpy as np

from loadmark.llm.arrays import RaggedArray, splitmix64

_LOW_BITS = (1 << 32) - 1
# An odd multiplier permutes the integers modulo 2^32, and its modular inverse reverses that.
_PERMUTE_MULTIPLIER = 0x2C1B3C6D
_PERMUTE_INVERSE = pow(_PERMUTE_MULTIPLIER, -1, 1 << 32)


class CompactWindows(NamedTuple):
    """Windows in which all passages of text ``row`` starting in ``[start, stop)`` share ``min_hash``."""

    row: np.ndarray
    min_hash: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def token_ranks(tokens: np.ndarray, function: int) -> np.ndarray:
    """Hash the tokens with the independent hash function selected by ``function``."""
    return splitmix64(tokens ^ splitmix64(np.array([function + 1])))


def compact_windows(tokens: RaggedArray, width: int, function: int) -> CompactWindows:
    """Compute the windows for passages of ``width`` tokens, traversing all trees level by level."""
    hashes = token_ranks(tokens.values, function)
    # Store the position in each key's low bits so the minimum also gives the argmin. Permuted
    # positions break ties between equal tokens, which keeps the tree shallow for repetitive text.
    keys = np.append(
        hashes & ~_LOW_BITS | np.arange(len(hashes)) * _PERMUTE_MULTIPLIER & _LOW_BITS,
        0,
    )

    spans = np.stack([tokens.bounds[:-1], tokens.bounds[1:]], axis=1)
    nodes = [np.zeros((3, 0), np.int64)]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= width]):
        left, right = spans.T
        root = (
            np.minimum.reduceat(keys, spans.ravel())[::2] * _PERMUTE_INVERSE
        ) & _LOW_BITS
        nodes.append(np.stack([left, root, right]))
        spans = np.stack([left, root, root + 1, right], axis=1).reshape(-1, 2)

    left, root, right = np.hstack(nodes)
    row = np.searchsorted(tokens.bounds, root, "right") - 1
    start = np.maximum(left, root - width + 1)
    stop = np.minimum(root, right - width) + 1
    return CompactWindows(
        row, hashes[root], start - tokens.bounds[row], stop - tokens.bounds[row]
    )
