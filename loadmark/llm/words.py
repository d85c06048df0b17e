"""64-bit hashing of words and word shingles for batches of text.

A word is a run of characters other than ASCII whitespace. Two distinct words or shingles collide
with a probability of about 2^-64, which the operators treat as negligible.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadmark.llm.arrays import (
    RaggedArray,
    sliding_uint64_view,
    concat_ranges,
    splitmix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5

# Byte-to-class lookup tables. A token is a run of bytes of one class; class 0 marks delimiters.
WORD_BYTE_CLASSES = bytes(chr(byte) not in string.whitespace for byte in range(256))
WORD_PUNCT_BYTE_CLASSES = bytes(
    WORD_BYTE_CLASSES[byte] + (chr(byte) in string.punctuation) for byte in range(256)
)

_SHINGLE_FACTOR = np.int64(0x2545F4914F6CDD1D)


def token_spans(
    texts: RaggedArray, class_table: bytes = WORD_BYTE_CLASSES
) -> tuple[RaggedArray, RaggedArray]:
    """Return the start and stop offsets of each text's tokens in ``texts.values``."""
    byte_classes = np.frombuffer(
        texts.values.tobytes().translate(class_table), np.uint8
    )
    is_boundary = np.zeros(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[texts.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
    starts = boundaries[token_indices]
    row_offsets = np.searchsorted(starts, texts.bounds)
    return RaggedArray(starts, row_offsets), RaggedArray(
        boundaries[token_indices + 1], row_offsets
    )


def token_hashes(
    texts: pa.Array, class_table: bytes = WORD_BYTE_CLASSES
) -> RaggedArray:
    """Hash each token in each text by summing the hashes of its 8-byte chunks."""
    text_bytes = RaggedArray.of_texts(texts)
    starts, stops = token_spans(text_bytes, class_table)
    chunk_counts = (stops.values - starts.values + 7) >> 3
    offsets = np.repeat(starts.values, chunk_counts) + 8 * concat_ranges(
        0, chunk_counts
    )
    bytes_left = np.repeat(stops.values, chunk_counts) - offsets
    chunks = sliding_uint64_view(np.pad(text_bytes.values, (0, 8)))[offsets].view(
        np.int64
    )
    chunks <<= 8 * np.maximum(8 - bytes_left, 0)
    hashes = RaggedArray.of_lengths(
        splitmix64(chunks ^ splitmix64(bytes_left)), chunk_counts
    ).sums()
    return RaggedArray(hashes, starts.bounds)


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Hash each word in each text after lowercasing ASCII letters."""
    return token_hashes(pc.ascii_lower(texts))


def shingle_hashes(texts: pa.Array, width: int = SHINGLE_WORDS) -> RaggedArray:
    """Hash each shingle of ``width`` consecutive words, in order.

    A text with fewer words produces one shingle, or none if it has no words.
    """
    words = word_hashes(texts)
    padded = words.followed_by(0, width - 1)
    num_windows = max(len(padded.values) - width + 1, 0)
    hashes = np.zeros(num_windows, np.int64)
    for offset in range(width):
        hashes = hashes * _SHINGLE_FACTOR + padded.values[offset : offset + num_windows]
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    return RaggedArray.of_lengths(
        splitmix64(hashes[concat_ranges(padded.bounds[:-1], counts)]), counts
    )


def sorted_set(hashes: np.ndarray) -> np.ndarray:
    """Return the distinct hashes in ascending order."""
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def isin_sorted(hashes: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes found in ``sorted_values``, which must be non-empty."""
    return (
        sorted_values.take(np.searchsorted(sorted_values, hashes), mode="clip")
        == hashes
    )
