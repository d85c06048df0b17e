"""Score document likelihood under a context-tree model and a unigram baseline."""

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10

from loadmark.errors import SettingsError
from loadmark.llm.arrays import RaggedArray
from loadmark.llm.context_tree import (
    MAX_DEPTH,
    SUBTREE_DEPTH,
    compute_code_lengths,
    grams,
)
from loadmark.llm.corpus import deduplicate_by_id
from loadmark.llm.counts import MAX_FREQUENT_KEYS, count_keys, sum_over_keys
from loadmark.llm.words import word_hashes
from loadmark.session import materialize
from loadmark.sources.storage import WorkFolder

CONTEXT_BYTES = 4
_END_TOKEN = 0


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    depth: int = CONTEXT_BYTES,
    max_broadcast_keys: int = MAX_FREQUENT_KEYS,
) -> DataFrame:
    """Train on all texts that are not held out, then score every text with the fitted model.

    Texts are used in full, with ASCII letters lowercased and an end marker appended. Null text
    yields only the end marker. Without training data, every byte costs eight bits. Rows with a null
    id are dropped; for duplicate ids, the greatest text is used. Other columns are ignored unless
    ``held_out`` references them. Empty input produces an empty result.

    Args:
        held_out: Predicate for rows to score but exclude from training. Null is treated as false,
            and no rows are held out by default.
        depth: Context length in bytes.
        max_broadcast_keys: Maximum words or n-grams to broadcast. Does not affect the result.

    Returns:
        One row per document with ``doc_id``, ``held_out`` and the following metrics. ``n_tokens``
        counts the words plus the end marker, of which ``n_known`` occur among the ``train_tokens``
        training tokens. ``base_score`` is their unigram log10 probability with add-one smoothing.
        ``score`` is the text's log10 probability under context-tree weighting, and
        ``bits_per_byte`` is its code length divided by ``n_bytes``, which includes the end marker.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise SettingsError(
            f"depth must be from {SUBTREE_DEPTH} to {MAX_DEPTH}, not {depth}"
        )
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = deduplicate_by_id(
        docs.select("doc_id", "text", is_held_out.alias("held_out"))
    )
    extract_ngrams = partial(grams, depth=depth)

    with WorkFolder(docs.sparkSession, "scoring") as work_dir:
        word_counts = work_dir.keep(count_keys(texts, _tokenize))
        num_train_tokens, vocab_size = word_counts.agg(
            F.sum("trained"), count_if(col("trained") > 0)
        ).first()
        num_train_tokens = num_train_tokens or 0
        unigram_model = word_counts.select(
            "key",
            "seen",
            (col("trained") > 0).cast("long").alias("n_known"),
            log10((col("trained") + 1) / (num_train_tokens + vocab_size + 1)).alias(
                "base_score"
            ),
        )
        word_scores = sum_over_keys(
            texts, _tokenize, unigram_model, work_dir, max_broadcast_keys
        )

        code_lengths = work_dir.keep(
            compute_code_lengths(
                work_dir.keep(count_keys(texts, extract_ngrams)), depth
            )
        )
        byte_scores = sum_over_keys(
            texts, extract_ngrams, code_lengths, work_dir, max_broadcast_keys
        )
        scores = (
            texts.select("doc_id", "held_out")
            .join(word_scores.withColumnRenamed("n_keys", "n_tokens"), "doc_id")
            .join(byte_scores.withColumnRenamed("n_keys", "n_bytes"), "doc_id")
            .select(
                "doc_id",
                "held_out",
                "n_tokens",
                "n_known",
                lit(num_train_tokens).cast("long").alias("train_tokens"),
                "base_score",
                (-math.log10(2) * col("bits")).alias("score"),
                "n_bytes",
                (col("bits") / col("n_bytes")).alias("bits_per_byte"),
            )
        )
        return materialize(scores)


def _tokenize(texts: pa.Array) -> RaggedArray:
    return word_hashes(texts).followed_by(_END_TOKEN)
