"""A quality classifier over random-indexing word vectors (Kanerva et al., 2000; Sahlgren, 2005).

Each word has a fixed, sparse index vector with a few +1 and -1 entries. Its word vector is the sum
of its neighbours' index vectors across the corpus, so words in similar contexts get similar vectors.
A small network is trained on the mean and standard deviation of each document's word vectors.

Case is preserved and punctuation runs count as words, since both are strong quality signals. Words
are hashed into a fixed number of slots, so model size is independent of the corpus.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from loadmark.llm.arrays import RaggedArray, splitmix64
from loadmark.llm.corpus import select_document_texts
from loadmark.llm.network import Network, fit_network
from loadmark.llm.tasks import SLICE_BYTES, map_texts, ship_library, slice_text_batches
from loadmark.llm.words import WORD_PUNCT_BYTE_CLASSES, token_hashes

SLOTS = 1 << 15
DIMENSIONS = 64
INDEX_SIGNS = (1, -1, 1, -1)
# Mean and standard deviation per dimension, plus the norm of the mean, the log token count, the
# distinct token ratio, and the fraction of tokens that repeat one of the previous two.
NUM_FEATURES = 2 * DIMENSIONS + 4
MAX_TRAINING_ROWS = 50_000


@dataclass(frozen=True)
class QualityModel:
    """Word vectors (8 MB for any corpus) and a network that classifies their pooled features."""

    word_vectors: np.ndarray
    network: Network

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1 based only on the text.

        Every row is scored, including duplicates and rows with a null id. Null text is treated as
        empty, and long texts are not truncated. Other columns are ignored.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(batch: pa.RecordBatch) -> list:
            return [batch["doc_id"], broadcast_model.value.probabilities(batch["text"])]

        return map_texts(
            docs.select("doc_id", "text"), score_batch, "doc_id long, score double"
        )

    def keep_good(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return rows scoring at least ``min_score``, with all columns and without a shuffle."""
        ship_library(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def filter_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches, SLICE_BYTES):
                yield batch.filter(
                    broadcast_model.value.probabilities(batch["text"]) >= min_score
                )

        return docs.mapInArrow(filter_batches, docs.schema)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        # Round because a matrix product's low-order bits depend on the other rows in the batch.
        return self.network.probabilities(
            pool_word_vectors(texts, self.word_vectors)
        ).round(9)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, seed: int = 0
) -> QualityModel:
    """Learn word vectors from all texts and train the network on a bounded labelled sample.

    Labels that are null, not 0 or 1, or conflicting within a document are ignored. Duplicate rows
    count once. If either class is missing, every text gets the smoothed positive rate.

    Args:
        labels: DataFrame with ``doc_id`` and ``label`` columns.
        max_rows: Maximum number of labelled documents to train on, sampled by id hash. Their
            features, about 500 bytes each, are collected to the driver.
    """
    vectors = learn_word_vectors(docs)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

    def build_examples(batch: pa.RecordBatch) -> list:
        features = pool_word_vectors(batch["text"], broadcast_vectors.value)
        return [batch["draw"], batch["label"], RaggedArray.of_rows(features).as_lists()]

    labelled = select_document_texts(docs).join(
        broadcast(_sample_labels(docs, labels, max_rows, seed)), "doc_id"
    )
    examples = map_texts(
        labelled, build_examples, "draw long, label int, features array<float>"
    )
    table = examples.toArrow().sort_by("draw")
    features = RaggedArray.of_lists(table["features"]).values.reshape(-1, NUM_FEATURES)
    return QualityModel(vectors, fit_network(features, table["label"].to_numpy(), seed))


def _sample_labels(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` valid labels, taking those with the smallest id hashes."""
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample_hash = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 1)
    hashed_labels = valid_labels.select(
        "doc_id", col("label").cast("int"), sample_hash.alias("draw")
    )
    # Prefilter by hash so that the final sort sees about twice the sample size for any input size.
    below_cutoff = col("draw") <= 2.0**63 * (2 * max_rows + 100) / max(
        valid_labels.count(), 1
    )
    return hashed_labels.filter(below_cutoff).orderBy("draw").limit(max_rows)


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Learn a unit vector for each hash slot from its words' neighbours across the corpus."""
    ship_library(docs.sparkSession)
    partial_sums = docs.select("text").mapInArrow(
        _sum_context_vectors, "slot long, sums array<long>"
    )
    totals = [F.sum(col("sums")[dimension]) for dimension in range(DIMENSIONS)]
    table = partial_sums.groupBy("slot").agg(array(*totals).alias("sums")).toArrow()
    sums = np.zeros((SLOTS, DIMENSIONS), np.float32)
    sums[table["slot"].to_numpy()] = RaggedArray.of_lists(table["sums"]).values.reshape(
        -1, DIMENSIONS
    )
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)


def _hash_to_slots(texts: pa.Array) -> RaggedArray:
    hashes = token_hashes(texts, WORD_PUNCT_BYTE_CLASSES)
    return RaggedArray(hashes.values & (SLOTS - 1), hashes.bounds)


@cache
def _index_dimensions() -> np.ndarray:
    """Return the index-vector dimension for each context side (left or right), sign and slot."""
    shape = (2, len(INDEX_SIGNS), SLOTS)
    return (
        (splitmix64(np.arange(np.prod(shape))) % DIMENSIONS)
        .astype(np.uint8)
        .reshape(shape)
    )


def _sum_context_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((SLOTS, DIMENSIONS), np.int64)
    for batch in slice_text_batches(batches, SLICE_BYTES):
        slots = _hash_to_slots(batch["text"])
        adjacent = np.flatnonzero(np.diff(slots.owners) == 0)
        left = slots.values[adjacent]
        right = slots.values[adjacent + 1]
        for words, neighbours, side_dimensions in zip(
            (right, left), (left, right), _index_dimensions()
        ):
            for sign, dimensions in zip(INDEX_SIGNS, side_dimensions):
                np.add.at(
                    sums.ravel(), words * DIMENSIONS + dimensions[neighbours], sign
                )
    nonzero_slots = np.flatnonzero(sums.any(axis=1))
    if len(nonzero_slots):
        yield pa.record_batch(
            [nonzero_slots, RaggedArray.of_rows(sums[nonzero_slots]).as_lists()],
            ["slot", "sums"],
        )


def pool_word_vectors(texts: pa.Array, word_vectors: np.ndarray) -> np.ndarray:
    """Return a row of ``NUM_FEATURES`` features per text, all zeros for a text without words."""
    features = np.zeros((len(texts), NUM_FEATURES), np.float32)
    for row, slots in zip(features, _hash_to_slots(texts)):
        if len(slots):
            unique_slots, counts = np.unique(slots, return_counts=True)
            frequencies = (counts / len(slots)).astype(np.float32)
            vectors = word_vectors[unique_slots]
            mean = frequencies @ vectors
            std = np.sqrt(np.maximum(frequencies @ vectors**2 - mean**2, 0))
            num_repeats = np.count_nonzero(
                (slots[2:] == slots[1:-1]) | (slots[2:] == slots[:-2])
            )
            token_ratios = len(unique_slots) / len(slots), num_repeats / len(slots)
            row[:] = np.hstack(
                [mean, std, np.sqrt(mean @ mean), np.log1p(len(slots)), token_ratios]
            )
    return features
