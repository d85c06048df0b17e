"""Count keys extracted from a corpus and sum their associated values per document.

A key is a 64-bit integer, such as a word hash or a few packed bytes. Key tables grow with the
corpus, so they stay distributed across the executors.
"""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from loadmark.llm.arrays import RaggedArray
from loadmark.llm.tasks import map_texts
from loadmark.sources.storage import WorkFolder

KeyExtractor = Callable[[pa.Array], RaggedArray]

MAX_FREQUENT_KEYS = 1 << 22
_COUNT_BYTES = 1 << 21


def count_keys(texts: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Count each ``key`` across all texts (``seen``) and across training texts (``trained``).

    Args:
        texts: DataFrame with ``text`` and a ``held_out`` flag that excludes it from training.
    """

    def count_batch(batch: pa.RecordBatch) -> list:
        parts = []
        for held_out in (False, True):
            subset = batch["text"].filter(pc.equal(batch["held_out"], held_out))
            keys, counts = map(
                np.asarray, pc.value_counts(extract_keys(subset).values).flatten()
            )
            parts.append((keys, counts, counts * (not held_out)))
        return list(map(np.concatenate, zip(*parts)))

    schema = "key long, seen long, trained long"
    counts = map_texts(
        texts.select("text", "held_out"), count_batch, schema, _COUNT_BYTES
    )
    return counts.groupBy("key").agg(
        F.sum("seen").alias("seen"), F.sum("trained").alias("trained")
    )


class _KeyLookup:
    """Key-value lookup table with a hash index that is built once per worker."""

    def __init__(self, table: pa.Table):
        self._keys = table["key"].to_numpy()
        # Missing keys get index -1, which selects the appended 0.
        self.values = [
            np.append(column.to_numpy(), 0) for column in table.drop("key").columns
        ]

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self._keys)

    def places(self, keys: np.ndarray) -> np.ndarray:
        return self._index.get_indexer(keys)


def sum_over_keys(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    table: DataFrame,
    work_folder: WorkFolder,
    max_frequent_keys: int = MAX_FREQUENT_KEYS,
) -> DataFrame:
    """Return the key count, ``n_keys``, and the sum of each value column per ``doc_id``.

    A key is frequent if it accounts for more than ``1 / max_frequent_keys`` of all occurrences.
    There are fewer than ``max_frequent_keys`` such keys regardless of corpus size, so they are
    broadcast. The remaining keys are joined, and are too rare to cause skew.

    Args:
        table: DataFrame with every ``key`` in the texts, its ``seen`` count and numeric values.
    """
    values_df = table.drop("key", "seen")
    total_count = table.agg(F.sum("seen")).first()[0] or 0
    is_frequent = col("seen") > total_count // max_frequent_keys
    frequent_table = table.where(is_frequent).drop("seen").toArrow()
    lookup = texts.sparkSession.sparkContext.broadcast(_KeyLookup(frequent_table))

    def sum_batch(batch: pa.RecordBatch) -> list:
        keys = extract_keys(batch["text"])
        indices = lookup.value.places(keys.values)
        sums = [
            RaggedArray(column[indices], keys.bounds).sums()
            for column in lookup.value.values
        ]
        missing = np.flatnonzero(indices < 0)
        rare_keys = RaggedArray(
            keys.values[missing], np.searchsorted(missing, keys.bounds)
        )
        return [batch["doc_id"], keys.lengths, rare_keys.as_lists(), *sums]

    schema = f"doc_id long, n_keys long, rare array<long>, {values_df.schema.toDDL()}"
    partial_sums = work_folder.keep(
        map_texts(texts.select("doc_id", "text"), sum_batch, schema)
    )
    rare_keys = partial_sums.select("doc_id", explode("rare").alias("key"))
    rare_values = rare_keys.join(table.where(~is_frequent), "key").withColumn(
        "n_keys", lit(0)
    )
    sum_cols = ["n_keys", *values_df.columns]
    parts = partial_sums.select("doc_id", *sum_cols).union(
        rare_values.select("doc_id", *sum_cols)
    )
    return parts.groupBy("doc_id").agg(*(F.sum(name).alias(name) for name in sum_cols))
