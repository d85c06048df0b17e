"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kołcz et al., 2004).

The lexicon contains the terms whose inverse document frequency (IDF) falls within a range, which
excludes both very common words and rare ones such as typos and names. A text's distinct lexicon
terms are sorted and hashed, once for the full lexicon and once for each random subset. Changing a
few terms leaves most subset hashes unchanged. The subsets get progressively smaller, so even
partially overlapping texts match on a few, and the fraction of matching hashes measures similarity.

All steps use DataFrame expressions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    first,
    lit,
    log,
    lower,
    pmod,
    posexplode_outer,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from loadmark.errors import SettingsError
from loadmark.llm.corpus import broadcast_if_small
from loadmark.session import materialize

# A term is a lowercased sequence of Unicode letters, marks and digits.
TERM_DELIMITER_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
SEPARATOR = ":"
MAX_SUBSETS = 24


@dataclass(frozen=True)
class IMatch:
    """I-Match settings. Fingerprints are comparable only when built from the same lexicon.

    Attributes:
        min_idf: Minimum IDF of a lexicon term, defined as ln(documents / documents with the term).
        max_idf: Maximum IDF. Regardless of corpus size, this also bounds the lexicon size to
            ``exp(max_idf)`` times the mean number of distinct terms per document.
        subsets: Number of hashes per fingerprint. The first covers the full lexicon.
        thinning: Sampling decay rate. Subset n includes a term with probability ``thinning ** n``.
        min_terms: Texts with fewer lexicon terms fall back to using all their terms, to avoid
            collisions between unrelated texts. Those terms are assigned to subsets the same way.
    """

    min_idf: float = math.log(5)
    max_idf: float = math.log(5000)
    subsets: int = 20
    thinning: float = 0.78
    min_terms: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.subsets <= MAX_SUBSETS:
            raise SettingsError(
                f"subsets must be from 1 to {MAX_SUBSETS}, not {self.subsets}"
            )

    def lexicon(self, docs: DataFrame) -> DataFrame:
        """Return the ``term`` hash and ``code`` of each term whose IDF over all rows is in range.

        A code is the term hash shifted left, with one membership flag per subset in the low bits.
        """
        doc_freqs = (
            docs.select(explode(_hash_terms()).alias("term")).groupBy("term").count()
        )
        idf = log(docs.count() / col("count"))
        lexicon_terms = doc_freqs.filter(idf.between(self.min_idf, self.max_idf))
        return materialize(
            lexicon_terms.select("term", self._code(col("term")).alias("code"))
        )

    def fingerprint(
        self, docs: DataFrame, lexicon: DataFrame, keys: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Replace ``text`` with ``fingerprint``: one hash per subset, empty if it has no terms.

        The fingerprint depends only on the full text's set of terms, so identical texts get
        identical fingerprints. Null text is treated as empty. Rows with the same ``keys``, which
        may be null, and the same terms are deduplicated. Other columns pass through, except an
        existing ``fingerprint``.
        """
        payload = struct("*").dropFields("text", "fingerprint")
        rows = docs.select(
            *keys, payload.alias("row"), sort_array(_hash_terms()).alias("terms")
        )
        terms = rows.withColumn("all_terms", xxhash64("terms")).select(
            *keys, "all_terms", "row", posexplode_outer("terms").alias("place", "term")
        )
        # Keep the pass-through columns only on each document's first exploded row.
        is_first = coalesce("place", lit(0)) == 0
        unmatched_term = when(col("code").isNull(), col("term"))
        aggregated = (
            terms.withColumn("row", when(is_first, col("row")))
            .join(broadcast_if_small(lexicon), "term", "left")
            .groupBy(*keys, "all_terms")
            .agg(
                first("row", ignorenulls=True).alias("row"),
                array_distinct(collect_list("code")).alias("codes"),
                array_distinct(collect_list(unmatched_term)).alias("unlisted"),
            )
        )
        all_codes = concat("codes", transform("unlisted", self._code))
        codes = when(size("codes") >= self.min_terms, col("codes")).otherwise(all_codes)
        aggregated = aggregated.withColumn("codes", sort_array(codes))
        hashes = transform(
            array(*map(_members, range(self.subsets))), _hash_unless_empty
        )
        # Always emit the first hash so that texts with no terms match each other.
        first_hash = F.hex(xxhash64("codes"))
        other_hashes = F.slice(hashes, 2, self.subsets - 1)
        fingerprint = concat_ws(SEPARATOR, first_hash, other_hashes)
        # Select the grouping keys directly so that Spark preserves the output partitioning.
        names = docs.drop("text", "fingerprint").columns
        columns = [
            name if name in keys else col("row")[name].alias(name) for name in names
        ]
        return aggregated.select(*columns, fingerprint.alias("fingerprint"))

    def _code(self, term: Column) -> Column:
        code = shiftleft(term, self.subsets)
        for subset in range(self.subsets):
            sample_hash = pmod(
                xxhash64(term, lit(subset), lit(self.seed)), lit(1 << 30)
            )
            is_member = sample_hash < self.thinning**subset * (1 << 30)
            code += shiftleft(is_member.cast("long"), subset)
        return code


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching hashes, ignoring subsets empty in both fingerprints."""
    matches = zip_with(
        split(left, SEPARATOR),
        split(right, SEPARATOR),
        lambda a, b: when((a != "") | (b != ""), a == b),
    )
    comparisons = array_compact(matches)
    return size(array_remove(comparisons, False)) / size(comparisons)


def _hash_terms() -> Column:
    """Tokenise the ``text`` column and return its distinct term hashes."""
    words = array_remove(
        split(lower(coalesce("text", lit(""))), TERM_DELIMITER_PATTERN), ""
    )
    return array_distinct(transform(words, lambda word: xxhash64(word)))


def _members(subset: int) -> Column:
    return F.filter("codes", lambda code: code.bitwiseAND(1 << subset) != 0)


def _hash_unless_empty(codes: Column) -> Column:
    return when(size(codes) > 0, F.hex(xxhash64(codes))).otherwise("")
