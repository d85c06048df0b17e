"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over bytes.

Each byte is decomposed into eight binary decisions. Each decision, identified by the byte's earlier
bits, has its own tree over the preceding bytes. A node counts zeros and ones and predicts with the
Krichevsky-Trofimov (KT) estimator. Its weighted probability is the mean of its own estimate and the
product of its children's weighted probabilities, so a prediction mixes all depths according to how
well each fits the training text.

The model depends only on the counts of *grams* (a byte with its context), not on their order. The
trees are therefore built from a table of counts, and the code length of each gram is computed once.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

from loadmark.llm.arrays import RaggedArray
from loadmark.session import shuffle_partitions

# This byte never occurs in UTF-8. It terminates each text and pads the initial context.
END_BYTE = 0xFF
# Subtrees rooted at this depth are built on the executors. Above it there are at most 257 * 255
# nodes regardless of corpus size, which are collected and broadcast.
SUBTREE_DEPTH = 2
MAX_DEPTH = 6


def grams(texts: pa.Array, depth: int) -> RaggedArray:
    """Return a gram for each byte and terminator, with ``depth`` context bytes in the high bits.

    ASCII letters are lowercased.
    """
    text_bytes = RaggedArray.of_texts(pc.ascii_lower(texts))
    padded = text_bytes.followed_by(END_BYTE, depth)
    data = np.pad(padded.values, (7, 0), constant_values=END_BYTE)
    windows = np.ndarray(len(padded.values), ">i8", data, strides=1)
    is_coded = np.ones(len(padded.values), bool)
    is_coded[padded.bounds[1:, None] - np.arange(1, depth)] = False
    return RaggedArray.of_lengths(
        _truncate_context(windows, depth)[is_coded], text_bytes.lengths + 1
    )


def compute_code_lengths(counts: DataFrame, depth: int) -> DataFrame:
    """Return each gram's ``key``, ``seen`` and ``bits``, its byte's code length given the context.

    Args:
        counts: DataFrame with ``key``, ``seen`` and ``trained`` columns. ``trained`` is 0 for
            grams that are only scored.
    """
    spark = counts.sparkSession
    subtree_key = shiftright("key", 8).bitwiseAND((1 << 8 * SUBTREE_DEPTH) - 1)
    bucket_id = pmod(xxhash64(subtree_key), lit(4 * shuffle_partitions(spark)))
    buckets = counts.withColumn("forest", bucket_id).groupBy("forest")

    def sum_by_parent(table: pa.Table) -> pa.Table:
        parents = [
            _build_subtree_levels(table, depth, bit)[-1].parents() for bit in range(8)
        ]
        return pa.concat_tables(
            pa.table(list(columns), _NODE_COLUMNS) for columns, _ in parents
        )

    partial = buckets.applyInArrow(
        sum_by_parent, "key long, zeros double, ones double, split double"
    )
    totals = partial.groupBy("key").sum(*_NODE_COLUMNS[1:]).toArrow().sort_by("key")
    level_one = _Level(1, *(column.to_numpy() for column in totals.columns))
    upper_mixture = _Mixture.start().through(level_one.up_to(0))
    upper_broadcast = spark.sparkContext.broadcast((level_one.keys, upper_mixture))

    def score_grams(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy()
        code_lengths = np.zeros(len(table))
        upper_keys, upper_mixture = upper_broadcast.value
        for bit in range(8):
            levels = _build_subtree_levels(table, depth, bit)
            parent_idx = np.searchsorted(
                upper_keys, _truncate_context(levels[-1].keys, SUBTREE_DEPTH - 1)
            )
            leaf_mixture = upper_mixture.take(parent_idx).through(levels)
            leaf_idx = np.searchsorted(levels[0].keys, _to_decision_keys(keys, bit))
            code_lengths -= np.log2(
                leaf_mixture.probabilities[(keys >> bit) & 1, leaf_idx]
            )
        return pa.table([keys, table["seen"], code_lengths], ["key", "seen", "bits"])

    return buckets.applyInArrow(score_grams, "key long, seen long, bits double")


_NODE_COLUMNS = ["key", "zeros", "ones", "split"]


@dataclass
class _Level:
    """The nodes at one depth. A key's low byte identifies the decision; the rest is the context.

    Attributes:
        split: The log of the product of the children's weighted probabilities; None for leaves.
        parent: The index of each node's parent, set when the parent level is built.
    """

    depth: int
    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    split: np.ndarray | None
    parent: np.ndarray | None = None

    def __post_init__(self) -> None:
        log_estimate = _log_kt(self.zeros, self.ones)
        if self.split is None:
            self.weighted, self.own_share = log_estimate, np.ones(len(log_estimate))
        else:
            log_sum = np.logaddexp(log_estimate, self.split)
            self.weighted, self.own_share = log_sum - math.log(2), np.exp(
                log_estimate - log_sum
            )

    def parents(self) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
        """Return the parent level's keys, zeros, ones and splits, and each node's parent index."""
        keys, parent_idx = np.unique(
            _truncate_context(self.keys, self.depth - 1), return_inverse=True
        )
        sums = (
            np.bincount(parent_idx, values)
            for values in (self.zeros, self.ones, self.weighted)
        )
        return (keys, *sums), parent_idx

    def up_to(self, depth: int) -> list["_Level"]:
        """Return this level followed by its ancestor levels up to ``depth``."""
        if self.depth == depth:
            return [self]
        columns, self.parent = self.parents()
        return [self, *_Level(self.depth - 1, *columns).up_to(depth)]


@dataclass(frozen=True)
class _Mixture:
    """Per-node probabilities of 0 and 1 accumulated from the root, and the remaining weight."""

    probabilities: np.ndarray
    unspent: np.ndarray

    @staticmethod
    def start() -> "_Mixture":
        return _Mixture(np.zeros((2, 1)), np.ones(1))

    def take(self, indices: np.ndarray) -> "_Mixture":
        return _Mixture(self.probabilities[:, indices], self.unspent[indices])

    def through(self, levels: list[_Level]) -> "_Mixture":
        """Propagate the mixture from the last (shallowest) level to the first (deepest)."""
        mixture = self
        for level in reversed(levels):
            if level.parent is not None:
                mixture = mixture.take(level.parent)
            estimate = (np.stack([level.zeros, level.ones]) + 0.5) / (
                level.zeros + level.ones + 1
            )
            weight = mixture.unspent * level.own_share
            mixture = _Mixture(
                mixture.probabilities + weight * estimate, mixture.unspent - weight
            )
        return mixture


def _truncate_context(keys: np.ndarray, depth: int) -> np.ndarray:
    """Keep the lowest byte and the ``depth`` most recent bytes of context."""
    return keys & ((1 << 8 * (depth + 1)) - 1)


def _to_decision_keys(keys: np.ndarray, bit: int) -> np.ndarray:
    """Replace each gram's low byte with a leading 1 followed by that byte's bits above ``bit``."""
    return keys & ~0xFF | (keys & 0xFF | 0x100) >> (bit + 1)


def _build_subtree_levels(table: pa.Table, depth: int, bit: int) -> list[_Level]:
    """Build the levels that predict one bit position, from the leaves up to ``SUBTREE_DEPTH``."""
    keys = table["key"].to_numpy()
    counts = table["trained"].to_numpy()
    leaf_keys, leaf_idx = np.unique(_to_decision_keys(keys, bit), return_inverse=True)
    ones = np.bincount(leaf_idx, counts * ((keys >> bit) & 1))
    return _Level(
        depth, leaf_keys, np.bincount(leaf_idx, counts) - ones, ones, None
    ).up_to(SUBTREE_DEPTH)


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with these counts."""
    terms = _log_gamma(np.stack([zeros + 0.5, ones + 0.5, zeros + ones + 1]))
    return terms[0] + terms[1] - terms[2] - math.log(math.pi)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct.tolist()], float)[inverse]
