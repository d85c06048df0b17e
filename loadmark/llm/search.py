"""Exact top-k inner product search with term-at-a-time scoring.

Each vector dimension is a term. Each candidate block is indexed as one posting list per term. For
each query, the postings of its non-zero terms are multiplied by the query weights and accumulated
into a dense score array. A partial sort selects each block's top k, and Spark merges the results.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
)

from loadmark.llm.arrays import RaggedArray, concat_ranges
from loadmark.llm.corpus import deduplicate_by_id
from loadmark.llm.tasks import ship_library

Postings = tuple[np.ndarray | slice, np.ndarray]


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    scale: int = 1024,
    block_components: int = 1 << 20,
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product per query, excluding itself.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component x is
    quantized to the integer floor(scale * x), so scores are exact. Ties go to the smaller id. Rows
    with a null id, a null vector, or a null or non-finite component are dropped. For duplicate ids,
    the greatest vector is used. Shorter vectors are zero-padded. If either input is empty, the
    result is empty.

    Args:
        block_components: Approximate number of components per input that a task holds in memory.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Raises:
        OverflowError: In a task, if vector norms are so large that a score might exceed 64 bits.
    """
    ship_library(queries.sparkSession)
    queries = _quantize(queries, scale)
    candidates = _quantize(candidates, scale)
    num_query_blocks = _count_blocks(queries, block_components)
    num_candidate_blocks = _count_blocks(candidates, block_components)
    query_blocks = queries.withColumns(
        {
            "asks": _assign_block(num_query_blocks),
            "holds": _explode_blocks(num_candidate_blocks),
        }
    )
    candidate_blocks = candidates.withColumns(
        {
            "asks": _explode_blocks(num_query_blocks),
            "holds": _assign_block(num_candidate_blocks),
        }
    )
    block_top_k = (
        query_blocks.groupBy("asks", "holds")
        .cogroup(candidate_blocks.groupBy("asks", "holds"))
        .applyInArrow(_block_search(k), "query_id long, vec_id long, score long")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return block_top_k.select("query_id", rank, "vec_id", "score").filter(
        col("rank") <= k
    )


def _quantize(vectors: DataFrame, scale: int) -> DataFrame:
    vectors = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    valid_vectors = vectors.filter(forall("embedding", lambda x: F.abs(x) < math.inf))
    weights = transform("embedding", lambda x: floor(x * scale))
    return deduplicate_by_id(valid_vectors, "vec_id", ["embedding"]).select(
        "vec_id", weights.alias("weights")
    )


def _count_blocks(vectors: DataFrame, block_components: int) -> int:
    num_components = vectors.agg(F.sum(F.size("weights") + 1)).first()[0] or 1
    return math.ceil(num_components / block_components)


def _assign_block(num_blocks: int) -> Column:
    return pmod(F.hash("vec_id"), lit(num_blocks))


def _explode_blocks(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _block_search(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        results = [np.zeros((3, 0), np.int64)]
        if len(queries) and len(block):
            block = block.sort_by("vec_id")
            ids = block["vec_id"].to_numpy()
            vectors = RaggedArray.of_lists(block["weights"])
            query_vectors = RaggedArray.of_lists(queries["weights"])
            if _max_norm(query_vectors) * _max_norm(vectors) >= 2.0**63:
                raise OverflowError(
                    "scores may not fit in 64 bits; choose a smaller scale"
                )
            compute_scores = partial(
                _accumulate_scores, _build_postings(vectors), len(ids)
            )
            for query_id, weights in zip(queries["vec_id"].to_pylist(), query_vectors):
                scores = compute_scores(weights)
                top_indices = _top_k_indices(scores, k + 1)
                top_indices = top_indices[ids[top_indices] != query_id][:k]
                results.append(
                    np.stack(
                        [
                            np.full(len(top_indices), query_id),
                            ids[top_indices],
                            scores[top_indices],
                        ]
                    )
                )
        return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])

    return search


def _max_norm(vectors: RaggedArray) -> float:
    return math.sqrt(
        RaggedArray(vectors.values.astype(float) ** 2, vectors.bounds).sums().max()
    )


def _build_postings(vectors: RaggedArray) -> list[Postings]:
    """Build a posting list of non-zero rows and their weights for each term."""
    nonzero_indices = np.flatnonzero(vectors.values)
    terms = concat_ranges(0, vectors.lengths)[nonzero_indices]
    row_indices = vectors.owners
    postings = []
    for indices in RaggedArray.of_lengths(
        nonzero_indices[np.argsort(terms, kind="stable")], np.bincount(terms)
    ):
        rows = row_indices[indices]
        weights = vectors.values[indices]
        if 2 * len(rows) > len(vectors):
            # When most rows have the term, adding a dense array is faster than fancy indexing.
            dense_weights = np.zeros(len(vectors), np.int64)
            dense_weights[rows] = weights
            rows, weights = slice(None), dense_weights
        postings.append((rows, weights))
    return postings


def _accumulate_scores(
    postings: list[Postings], size: int, query: np.ndarray
) -> np.ndarray:
    scores = np.zeros(size, np.int64)
    for term in np.flatnonzero(query[: len(postings)]):
        rows, weights = postings[term]
        scores[rows] += query[term] * weights
    return scores


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores, highest first, breaking ties by lower index."""
    kth = max(len(scores) - k, 0)
    indices = np.flatnonzero(scores >= np.partition(scores, kth)[kth])
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]
