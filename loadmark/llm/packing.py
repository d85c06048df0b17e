"""Pack documents into training sequences using bounded-space best fit (Csirik and Johnson, 2001).

``chunk_documents`` tokenizes, ``pack_chunks`` assigns each chunk a sequence and an offset, and
``assemble_sequences`` concatenates the token ids. Only documents longer than a sequence are split.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from loadmark.llm.arrays import RaggedArray, concat_ranges
from loadmark.llm.tasks import map_texts, ship_library
from loadmark.llm.tokens import ENCODE_BYTES, Vocabulary

SEQUENCE_TOKENS = 1024
OPEN_BINS = 8192


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document into chunks of ``capacity`` tokens; the first may be shorter.

    Every row is treated as a document, including duplicates and rows with a null id, because a mix
    repeats documents on purpose. A null or empty text yields only the end-of-document token. Other
    columns are ignored.

    Returns:
        One row per chunk: ``doc_id``, the zero-based index ``piece``, the ``start`` offset in the
        document, ``length``, and the token ``ids`` as little-endian unsigned 32-bit integers.
    """
    encode = vocabulary.encoder(docs.sparkSession)

    def chunk_batch(batch: pa.RecordBatch) -> list:
        token_ids = encode(batch["text"])
        n_chunks = -(-token_ids.lengths // capacity)
        doc_index = np.repeat(np.arange(len(token_ids)), n_chunks)
        chunk_index = concat_ranges(0, n_chunks)
        stop = (
            token_ids.lengths[doc_index]
            - (n_chunks[doc_index] - 1 - chunk_index) * capacity
        )
        length = np.minimum(stop, capacity)
        token_bytes = RaggedArray.of_lengths(token_ids.values, length).as_binary()
        return [
            batch["doc_id"].take(doc_index),
            chunk_index,
            stop - length,
            length,
            token_bytes,
        ]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(docs.select("doc_id", "text"), chunk_batch, schema, ENCODE_BYTES)


class OpenBins:
    """A best-fit bin packer with at most ``limit`` open sequences, indexed by free space."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._with_space: defaultdict[int, list[int]] = defaultdict(list)
        # Bit n is set while an open bin has exactly n free token slots.
        self._spaces = 0
        self._open = self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk in the fullest bin that fits it, and return the bin id and offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} ids fits no sequence of {self._capacity}"
            )
        if self._spaces >> length:
            bin_id, free_space = self._take_fullest(length)
        else:
            if self._open == self._limit and length < self._capacity:
                self._take_fullest(1)
            bin_id, free_space = self._opened, self._capacity
            self._opened += 1
        if free_space > length:
            self._with_space[free_space - length].append(bin_id)
            self._spaces |= 1 << (free_space - length)
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take_fullest(self, min_space: int) -> tuple[int, int]:
        candidate_mask = self._spaces >> min_space
        free_space = min_space + (candidate_mask & -candidate_mask).bit_length() - 1
        bin_id = self._with_space[free_space].pop()
        if not self._with_space[free_space]:
            self._spaces ^= 1 << free_space
        self._open -= 1
        return bin_id, free_space


def pack_chunks(
    chunks: DataFrame,
    n_docs: int,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = OPEN_BINS,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, leaving no gaps between chunks.

    Chunks are hash-partitioned into shards (``lane``) to avoid skew from any one source or long
    document. Each shard streams through its own open bins, longest chunk first with ties broken by
    id, so placement is deterministic across task retries. Other columns pass through, but existing
    ``sequence_id`` and ``offset`` columns are replaced. Empty input produces an empty result.

    Args:
        chunks: Output of ``chunk_documents``. Drop ``ids`` first if only the layout is needed.
        n_docs: Approximate document count, which determines the number of shards.
    """
    ship_library(chunks.sparkSession)
    chunks = chunks.drop("sequence_id", "offset")
    # Each document has at most one partial chunk, and about half of those open a new bin.
    n_shards = max(math.ceil(n_docs / (2 * open_bins)), 1)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = None
        bins = OpenBins(capacity, open_bins)
        for batch in batches:
            rows = pa.RecordBatch.from_struct_array(batch["row"])
            sequence_ids, offsets = [], []
            for shard, length in zip(
                batch["lane"].to_pylist(), rows["length"].to_pylist()
            ):
                if shard != current_shard:
                    current_shard = shard
                    bins = OpenBins(capacity, open_bins)
                bin_id, offset = bins.place(length)
                sequence_ids.append(bin_id * n_shards + shard)
                offsets.append(offset)
            rows = rows.append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
            yield rows.append_column("offset", pa.array(offsets, pa.int64()))

    shard = pmod(xxhash64("doc_id", "piece"), lit(n_shards))
    schema = (
        StructType(list(chunks.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return (
        chunks.select(shard.alias("lane"), struct("*").alias("row"))
        .repartition("lane")
        .sortWithinPartitions("lane", desc("row.length"), "row")
        .mapInArrow(pack_partition, schema)
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
