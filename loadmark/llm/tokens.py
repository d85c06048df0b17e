"""Text tokenization using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from loadmark.llm.arrays import RaggedArray

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Bytes of text to encode per batch, and the number of distinct words each worker caches.
ENCODE_BYTES = 1 << 21
REMEMBERED_WORDS = 1 << 20
_WORDS_PER_CALL = 1024


@dataclass(frozen=True)
class Vocabulary:
    """Configuration for encoding text as token ids.

    Attributes:
        file: The tokenizer's JSON file, which only the driver needs to read. A relative path is
            resolved against the ``TOKENIZER_DIR`` environment variable, if set.
        end_id: Token id appended to each text. The tokenizer adds no special tokens of its own.
        by_word: Encode each distinct word once, which is several times faster. The ids are
            identical if the tokenizer splits wherever whitespace, a comma or a period follows a
            word and adds nothing to its input, as with byte-level and word-level BPE.
    """

    file: str
    end_id: int
    by_word: bool = True

    def encoder(self, spark: SparkSession) -> Callable[[pa.Array], RaggedArray]:
        """Return a task-side function that encodes texts as uint32 ids, treating null as empty."""
        path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), self.file)
        definition = spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))

        def encode(texts: pa.Array) -> RaggedArray:
            worker_encoder = _get_encoder(definition.value)
            ids = (
                worker_encoder.by_word(texts)
                if self.by_word
                else worker_encoder.whole(texts)
            )
            # Arrow's memory pool would otherwise retain every old copy of the growing word cache.
            pa.default_memory_pool().release_unused()
            return ids.followed_by(self.end_id)

        return encode


class _Encoder:
    """A tokenizer wrapper that caches token ids by word."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def whole(self, texts: pa.Array) -> RaggedArray:
        encode = self._tokenizer.encode
        ids = (
            encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return RaggedArray.of_rows([np.array(row, "<u4") for row in ids])

    def by_word(self, texts: pa.Array) -> RaggedArray:
        text_bytes = RaggedArray.of_texts(texts)
        boundaries = _word_boundaries(text_bytes)
        words = (
            RaggedArray(text_bytes.values, boundaries)
            .as_binary()
            .view(pa.large_string())
        )
        dict_encoded = words.dictionary_encode()
        per_word = RaggedArray.of_lists(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return RaggedArray(
            per_word.values,
            per_word.bounds[np.searchsorted(boundaries, text_bytes.bounds)],
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        """Return the token ids of each word, calling the tokenizer only for cache misses."""
        if len(self._words) > REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so evict the most recently added entries.
            num_retained = REMEMBERED_WORDS // 2
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        input_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null()] = np.flatnonzero(
            input_indices.is_valid()
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        batch_starts = range(0, len(new_words), _WORDS_PER_CALL)
        new_ids = (
            self._encode_words(new_words[start : start + _WORDS_PER_CALL])
            for start in batch_starts
        )
        ids = pa.concat_arrays([self._ids, *new_ids])
        self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoded = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )
        return RaggedArray.of_lengths(np.array(encoded.ids, "<u4"), lengths).as_lists()


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


def _word_boundaries(texts: RaggedArray) -> np.ndarray:
    """Return offsets of text boundaries and of any space, newline, comma or period after a word."""
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    # Never split a whitespace run. These UTF-8 lead bytes cover all non-ASCII whitespace.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    punct_offsets = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    prev_char = data[punct_offsets - 1] | 0x20
    is_boundary[punct_offsets[(prev_char >= ord("a")) & (prev_char <= ord("z"))]] = True
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)
