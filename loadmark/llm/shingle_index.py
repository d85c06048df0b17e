"""Inverted index of the shingles that occur in more than one document.

A corpus has about as many shingles as words, too many to store one per row. Postings are instead
shuffled in compressed blocks, and each task sorts one bucket at a time. A shingle's key combines
its bucket with 32 bits of its hash. Key collisions can overestimate a shingle's document frequency,
but never underestimate it.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from loadmark.llm.arrays import RaggedArray, concat_ranges, splitmix64
from loadmark.llm.corpus import broadcast_if_small
from loadmark.llm.tasks import SLICE_BYTES, map_texts
from loadmark.sources.storage import WorkFolder

# ``room`` is the number of shingles from offset ``at`` to the end of the text, capped at the
# passage width. ``turn`` is the document's zero-based rank by id within a key, which equals the
# number of earlier documents containing that key.
POSTING_DTYPE = np.dtype(
    [("key", "<i8"), ("doc_id", "<i8"), ("at", "<i4"), ("room", "<i4"), ("turn", "<i8")]
)
# Sentinel for a hot key's count of earlier documents, which no single task can compute.
UNBOUNDED_COUNT = 1 << 48


@dataclass(frozen=True)
class ShingleIndex:
    """Postings of the shingles shared between documents.

    Attributes:
        width: Number of shingles per passage.
        busy: Hot keys that would skew a bucket. Their postings are spread across all buckets, so
            their document ranks only approximate id order.
    """

    parcels: DataFrame
    width: int
    buckets: int
    busy: np.ndarray

    @classmethod
    def of(
        cls,
        texts: DataFrame,
        shingle_fn: Callable[[pa.Array], RaggedArray],
        width: int,
        bucket_bytes: int,
        work_folder: WorkFolder,
    ) -> Self:
        """Build an index over ``texts``, using one bucket per ``bucket_bytes`` of text."""
        total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0]
        num_buckets = math.ceil((total_bytes or 1) / bucket_bytes)

        def build_postings(batch: pa.RecordBatch) -> np.ndarray:
            shingles = shingle_fn(batch["text"])
            postings = np.zeros(len(shingles.values), POSTING_DTYPE)
            lengths = shingles.lengths
            postings["key"] = shingles.values % (num_buckets << 32)
            postings["doc_id"] = np.repeat(batch["doc_id"].to_numpy(), lengths)
            postings["at"] = concat_ranges(0, lengths)
            postings["room"] = np.minimum(
                np.repeat(lengths, lengths) - postings["at"], width
            )
            return postings

        # Detect hot keys from a sample the size of one bucket. This only affects partitioning.
        sample = texts.filter(pmod(xxhash64("doc_id"), lit(num_buckets)) == 0)
        keys = map_texts(
            sample, lambda batch: [build_postings(batch)["key"]], "key long"
        )
        frequent = (
            keys.groupBy("key")
            .count()
            .filter(col("count") > 3 + bucket_bytes / num_buckets / 16)
        )
        hot_keys = np.array(
            [row.key for row in frequent.collect()] if num_buckets > 1 else [], np.int64
        )

        def partition_by_key(batch: pa.RecordBatch) -> list:
            postings = build_postings(batch)
            bucket_ids = postings["key"] >> 32
            is_hot = np.isin(postings["key"], hot_keys)
            bucket_ids[is_hot] = splitmix64(postings["doc_id"][is_hot]) % num_buckets
            return _partition_postings(postings, bucket_ids)

        def index_bucket(blocks: pa.Table) -> pa.Table:
            postings = _filter_shared_postings(
                _concat_postings(blocks["places"]), hot_keys
            )
            is_hot = np.isin(postings["key"], hot_keys)
            bucket_id = blocks["bucket"][0].as_py()
            postings["turn"][is_hot] = (
                postings["turn"][is_hot] * num_buckets + bucket_id + 1
            )
            return pa.table(
                {
                    "places": [serialize_postings(postings)],
                    "last": [postings["turn"].max(initial=0)],
                }
            )

        partitioned = map_texts(
            texts, partition_by_key, "bucket long, places binary", 4 * SLICE_BYTES
        )
        blocks = partitioned.groupBy("bucket").applyInArrow(
            index_bucket, "places binary, last long"
        )
        return cls(work_folder.keep(blocks), width, num_buckets, hot_keys)

    def turns(self) -> int:
        """Return the number of ranks needed to cover all documents of every key."""
        return (self.parcels.agg(F.max("last")).first()[0] or 0) + 1

    def holders(self, keys: DataFrame, rank_limit: int) -> DataFrame:
        """Return the ``source_id`` of each key's documents with a rank less than ``rank_limit``."""

        def extract_source_ids(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for postings in _opened(batches):
                is_first = _changes(postings["key"]) | _changes(postings["doc_id"])
                postings = postings[is_first & (postings["turn"] < rank_limit)]
                yield pa.record_batch(
                    [postings["key"], postings["doc_id"]], ["key", "source_id"]
                )

        sources = self.parcels.mapInArrow(
            extract_source_ids, "key long, source_id long"
        )
        return sources.join(
            broadcast_if_small(keys.select("key").distinct()), "key", "left_semi"
        )

    def suspects(self, min_overlap: int) -> DataFrame:
        """Find candidate passages with at least ``min_overlap`` shingles seen in earlier documents.

        The overlap is counted against all earlier documents combined.

        Returns:
            One row per ``doc_id``, with the candidates' offsets in ``starts`` and, in ``places``,
            the serialized postings whose keys occur in earlier documents.
        """
        width = self.width
        num_buckets = self.buckets
        hot_keys = self.busy

        def partition_by_document(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for postings in _opened(batches):
                postings = postings[postings["turn"] > 0]
                postings["turn"][np.isin(postings["key"], hot_keys)] = UNBOUNDED_COUNT
                partitioned = _partition_postings(
                    postings, splitmix64(postings["doc_id"]) % num_buckets
                )
                yield pa.record_batch(partitioned, ["bucket", "places"])

        def find_candidates(blocks: pa.Table) -> pa.Table:
            postings = _concat_postings(blocks["places"])
            rows = []
            postings = postings.take(np.lexsort([postings["at"], postings["doc_id"]]))
            _, offsets, counts = np.unique(
                postings["doc_id"], return_index=True, return_counts=True
            )
            for offset, count in zip(
                offsets[counts >= min_overlap], counts[counts >= min_overlap]
            ):
                doc_postings = postings[offset : offset + count]
                size = doc_postings["at"][-1] + doc_postings["room"][-1]
                prefix_sums = np.cumsum(
                    np.bincount(doc_postings["at"] + 1, minlength=size + 1)
                )
                if len(
                    starts := np.flatnonzero(
                        prefix_sums[width:] - prefix_sums[:-width] >= min_overlap
                    )
                ):
                    doc_id = doc_postings["doc_id"][0]
                    rows.append(
                        {
                            "doc_id": doc_id,
                            "starts": starts,
                            "places": serialize_postings(doc_postings),
                        }
                    )
            columns = {
                "doc_id": pa.int64(),
                "starts": pa.list_(pa.int64()),
                "places": pa.binary(),
            }
            return pa.Table.from_pylist(rows, pa.schema(columns))

        return (
            self.parcels.mapInArrow(partition_by_document, "bucket long, places binary")
            .groupBy("bucket")
            .applyInArrow(
                find_candidates, "doc_id long, starts array<long>, places binary"
            )
        )


def serialize_postings(postings: np.ndarray) -> bytes:
    """Serialize postings to a zstd block, transposed into byte planes for better compression."""
    planes = postings.view(np.uint8).reshape(-1, POSTING_DTYPE.itemsize).T.tobytes()
    return len(planes).to_bytes(8) + pa.compress(planes, "zstd", asbytes=True)


def deserialize_postings(block: bytes) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(block[8:], int.from_bytes(block[:8]), "zstd"), np.uint8
    )
    return planes.reshape(POSTING_DTYPE.itemsize, -1).T.flatten().view(POSTING_DTYPE)


def _opened(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        deserialize_postings(block.as_py())
        for batch in batches
        for block in batch["places"]
    )


def _concat_postings(blocks: pa.ChunkedArray) -> np.ndarray:
    buffer = bytearray()
    for block in blocks:
        buffer += deserialize_postings(block.as_py()).view(np.uint8).data
    return np.frombuffer(buffer, POSTING_DTYPE)


def _partition_postings(postings: np.ndarray, bucket_ids: np.ndarray) -> list:
    """Return the ids of the non-empty buckets and a serialized block of postings for each."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    offsets = np.flatnonzero(_changes(bucket_ids[order]))
    blocks = [
        serialize_postings(part) for part in np.split(postings.take(order), offsets)[1:]
    ]
    return [bucket_ids[order[offsets]], pa.array(blocks, pa.binary())]


def _filter_shared_postings(postings: np.ndarray, hot_keys: np.ndarray) -> np.ndarray:
    """Return sorted, ranked postings for keys that are hot or occur in multiple documents."""
    order = np.argsort(postings["key"])
    keys = postings["key"][order]
    is_new_key = _changes(keys)
    # Most keys occur only once, so drop those before sorting by document.
    postings = postings.take(
        order[~(is_new_key & np.roll(is_new_key, -1)) | np.isin(keys, hot_keys)]
    )
    postings = postings.take(np.lexsort([postings["doc_id"], postings["key"]]))
    is_new_key = _changes(postings["key"])
    global_rank = np.cumsum(is_new_key | _changes(postings["doc_id"]))
    key_index = np.cumsum(is_new_key) - 1
    postings["turn"] = global_rank - global_rank[is_new_key][key_index]
    max_rank = postings["turn"][np.roll(is_new_key, -1)][key_index]
    return postings[(max_rank > 0) | np.isin(postings["key"], hot_keys)]


def _changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
