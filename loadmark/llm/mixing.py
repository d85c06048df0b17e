"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source with a target of 1.4 times its word count contributes one guaranteed copy of every
document. For the remaining 0.4, each document gets an inclusion probability and a random number,
and is ranked by the odds of that number divided by its inclusion odds. The sample is a prefix of
this ranking. Its word count is fixed in advance, so a source misses its target by at most half a
document.

Everything is a DataFrame expression, and no text is shuffled if the sources can be broadcast.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from loadmark.llm.corpus import deduplicate_by_id
from loadmark.llm.words import WORD_PATTERN
from loadmark.operators.skew import lookup_join
from loadmark.session import materialize

# Word count at which the default preference is 0.5. The default favors full articles to fragments.
HALFWAY_WORDS = 256


@dataclass(frozen=True)
class MixResult:
    """The result of ``mix_sources``.

    Attributes:
        allocation: One row per document: ``doc_id``, ``size`` in words, its source's
            ``source_size`` and ``target``, the number of words ``taken``, ``source``, the
            ``inclusion`` probability of one extra copy, and the number of ``copies``.
        documents: The input rows with all their columns, repeated once per allocated copy.
    """

    allocation: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> MixResult:
    """Resample documents so that each source's word count is proportional to its weight.

    The result depends on the rows and the seed, not on partitioning. A null source is treated like
    any other. Documents without words, including null texts, get no copies, and rank ties are
    broken by id. Rows with a null id are dropped and the rest are deduplicated by id. Empty input
    produces an empty mix, and other columns pass through regardless of their names.

    Args:
        docs: Documents with ``doc_id``, ``source`` and ``text`` columns.
        weights: One row per ``source`` with its ``weight``. Unlisted sources are not sampled.
        share: Size of the mix as a multiple of the total word count.
        max_copies: Cap on each source's contribution, as a multiple of its word count. Any
            shortfall is redistributed among the other sources by weight.
        preference: A value from 0 to 1, such as a quality score; null is treated as 0.5. It raises
            or lowers a document's inclusion probability within its source. By default it
            increases with document size.
    """
    sized_docs = _with_size_and_preference(
        deduplicate_by_id(docs, by=("text", "source")), preference
    )
    sizes = materialize(sized_docs.drop("row"))
    targets = _compute_source_targets(sizes, weights, share, max_copies)
    sources = materialize(
        _join_on_source(
            targets, _find_sampling_cutoffs(_with_pareto_rank(sizes, targets, seed))
        )
    )

    allocation = _with_copies(_with_pareto_rank(sizes, sources, seed)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "source",
        "inclusion",
        "copies",
    )
    exploded_copies = explode(array_repeat(lit(0), col("copies")))
    repeated = _with_copies(_with_pareto_rank(sized_docs, sources, seed)).select(
        "row", exploded_copies
    )
    return MixResult(allocation, repeated.select("row.*"))


def _with_size_and_preference(docs: DataFrame, preference: Column | None) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    explicit_score = lit(None) if preference is None else coalesce(preference, lit(0.5))
    sized_docs = docs.select(
        "doc_id",
        "source",
        word_count.alias("size"),
        explicit_score.cast("double").alias("preference"),
        struct("*").alias("row"),
    )
    score = coalesce("preference", col("size") / (col("size") + HALFWAY_WORDS))
    return sized_docs.withColumn(
        "preference", greatest(lit(0.0), least(lit(1.0), score))
    )


def _join_on_source(df: DataFrame, source_lookup: DataFrame) -> DataFrame:
    return lookup_join(df, source_lookup, ["source"], null_is_key=True)


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's totals and target: its weight times a shared scale, up to its cap."""
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        ceil(sqrt(count("*"))).alias("buckets"),
        # Decimal sums are order-independent, which keeps the ranks deterministic.
        F.sum((col("preference") * col("size")).cast("decimal(28,9)")).alias(
            "preferred"
        ),
    )
    weight = greatest(col("weight").cast("double"), lit(0.0))
    sources = materialize(_join_on_source(totals, weights.select("source", "weight")))
    cap = col("source_size") * float(max_copies)

    scale = 0.0
    while True:
        is_capped = cap < weight * scale
        remaining_words = F.sum("source_size") * share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        scale_expr = try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        next_scale = sources.agg(scale_expr).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(cap, weight * scale))
        scale = next_scale


def _odds(probability: Column) -> Column:
    return try_divide(probability, 1 - probability)


def _with_pareto_rank(df: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Add the guaranteed copy count, and an extra copy's inclusion probability and Pareto rank."""
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    fraction = rate - floor(rate)
    # The size-weighted deviations sum to 0, and none can push a probability outside [0, 1].
    deviation = col("preference") - try_divide(
        col("preferred").cast("double"), "source_size"
    )
    inclusion = fraction + fraction * (1 - fraction) * coalesce(deviation, lit(0.0))
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / 2.0**52
    return (
        _join_on_source(df, sources)
        .withColumns({"certain": floor(rate), "inclusion": inclusion})
        .withColumn("rank", try_divide(_odds(uniform), _odds(col("inclusion"))))
    )


def _find_sampling_cutoffs(ranked: DataFrame) -> DataFrame:
    """Find the document at which each source's ranking exhausts its remaining word budget.

    To avoid a full sort, a source's n ranks are split into about sqrt(n) buckets. The bucket totals
    identify which one contains the cutoff, and only that bucket is sorted.
    """
    remaining_words = col("target") - col("certain") * col("source_size")
    bucket = floor(col("buckets") * (1 - 1 / (1 + col("rank"))))
    candidates = ranked.filter(col("rank").isNotNull()).select(
        "source",
        "doc_id",
        "size",
        "rank",
        bucket.alias("bucket"),
        remaining_words.alias("wanted"),
    )
    buckets = candidates.groupBy("source", "wanted", "bucket").agg(
        F.sum("size").alias("size")
    )
    cutoff_buckets = materialize(
        _find_threshold_rows(buckets, "bucket").select("source", "bucket", "wanted")
    )
    bucket_docs = lookup_join(
        candidates.drop("wanted"),
        cutoff_buckets,
        ["source", "bucket"],
        "inner",
        null_is_key=True,
    )
    return _find_threshold_rows(bucket_docs, "rank", "doc_id").select(
        "source",
        struct("rank", "doc_id").alias("last"),
        (2 * col("wanted") >= col("size")).alias("last_is_drawn"),
    )


def _find_threshold_rows(df: DataFrame, *order_by: str) -> DataFrame:
    """Return the first row per source at which the cumulative size exceeds ``wanted``.

    In the result, ``wanted`` is the amount still needed from that row.
    """
    cumulative_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(*order_by)
    )
    df = df.withColumn("wanted", col("wanted") - (cumulative_size - col("size")))
    return df.filter((col("wanted") >= 0) & (col("wanted") < col("size")))


def _with_copies(ranked: DataFrame) -> DataFrame:
    sort_key = struct("rank", "doc_id")
    cutoff = col("last")
    within_cutoff = when(col("last_is_drawn"), sort_key <= cutoff).otherwise(
        sort_key < cutoff
    )
    extra_copy = when(col("rank").isNotNull() & within_cutoff, 1).otherwise(0)
    copies = when(col("size") > 0, col("certain") + extra_copy).otherwise(0)
    return ranked.withColumn("copies", copies.cast("int"))
