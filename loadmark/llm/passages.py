"""Remove passages that are exact or near duplicates of text in an earlier document.

Texts are tokenized into word shingles. For each of several hash functions, compact windows group
all passages by min-hash (``windows``), and each min-hash is assigned to the lowest-id document that
contains it. Where the windows of enough functions overlap and point to the same earlier document,
their passages become candidates and are verified against that document's shingles.

This voting stage finds most duplicates in linear time, however many documents share a passage. It
can miss some: the earliest document may contain only part of a passage, and min-hashes may fall on
edited words. An exact search handles the rest. An inverted index of shared shingles
(``shingle_index``) identifies passages that could have a source, and a prefix filter selects a few
shingles of which any source must contain one. Documents in their posting lists are verified until
the passage is removed or the lists are exhausted. The removed words are therefore the same as if
every passage had been compared with every earlier document.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lead,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadmark.errors import SettingsError
from loadmark.llm.arrays import RaggedArray, concat_ranges
from loadmark.llm.corpus import (
    broadcast_if_small,
    deduplicate_by_id,
    filter_by_ids,
    select_document_texts,
    exclude_ids,
)
from loadmark.llm.shingle_index import (
    ShingleIndex,
    serialize_postings,
    deserialize_postings,
)
from loadmark.llm.tasks import map_texts
from loadmark.llm.windows import compact_windows
from loadmark.llm.words import SHINGLE_WORDS, isin_sorted, shingle_hashes, token_spans
from loadmark.session import materialize
from loadmark.sources.storage import WorkFolder

PROBE_SCHEMA = "struct<key: long, start: int, stop: int>"
# Initial limit on postings per shingle in the exact search, and its growth factor per pass.
FIRST_TURNS, TURN_GROWTH = 8, 32
PASSAGE_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class PassageDedup:
    """Passage-level deduplication and its settings.

    Word comparison ignores ASCII case and differences in whitespace. A passage is retained in the
    document with the lowest id, and repetition within a document is not removed. Null, empty and
    short texts have no passages, and long texts are not truncated. Rows with a null id are dropped;
    for duplicate ids, the greatest text is used. Empty input produces an empty result.

    Attributes:
        words: Passage length in words. Longer duplicates are runs of such passages.
        similarity: Jaccard threshold. An earlier document must contain enough of a passage's
            shingles to reach this similarity with a passage of the same length.
        functions: Number of hash functions.
        votes: Minimum number of hash functions that must point to the same document.
        lot_shingles: Approximate maximum number of candidate shingles per verification shard of
            one source. Does not affect the result.
        bucket_bytes: Approximate bytes of text whose shingles a task sorts at once. Like
            ``functions`` and ``votes``, it does not affect which words are removed.
    """

    words: int = 50
    similarity: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    functions: int = 4
    votes: int = 2
    lot_shingles: int = 1 << 20
    bucket_bytes: int = 1 << 23

    def __post_init__(self) -> None:
        if not (0 < self.votes <= self.functions and self.shingle_words < self.words):
            raise SettingsError(
                "votes must be 1 to functions, and a passage exceed a shingle"
            )

    def repeats(self, docs: DataFrame) -> DataFrame:
        """Return one row per document that contains duplicate passages.

        Returns:
            ``doc_id``, the sorted ``spans`` of duplicate words as [``start``, ``stop``) ranges,
            their total length as ``removed_words``, and the ``source_ids`` of earlier documents
            that cover all spans. Other documents may also contain the same passages.
        """
        texts = select_document_texts(docs)
        with WorkFolder(docs.sparkSession, "passages") as work_dir:
            windows = work_dir.keep(self._shared_windows(texts, work_dir))
            candidates = work_dir.keep(
                _find_overlaps(windows, ["doc_id", "source_id"], self.votes)
            )
            matches = work_dir.keep(self._matches(candidates, texts, work_dir))
            return materialize(
                _aggregate_by_document(self._completed(matches, texts, work_dir))
            )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate passages from ``text``, preserving the other columns.

        Adds ``removed_words``, ``spans`` and ``source_ids`` as in ``repeats``, replacing existing
        columns with those names. Only the spans and their trailing whitespace are removed. A fully
        duplicated document is returned with empty text.
        """
        duplicates = self.repeats(docs)
        added_columns = duplicates.columns[1:]
        docs = deduplicate_by_id(docs).drop(*added_columns)
        num_entries = duplicates.agg(
            F.sum(F.size("spans") + F.size("source_ids"))
        ).first()[0]
        affected_docs = filter_by_ids(docs, duplicates).join(
            broadcast_if_small(duplicates, num_entries), "doc_id"
        )
        cleaned_docs = map_texts(
            affected_docs, _remove_spans, affected_docs.schema.toDDL()
        )
        defaults = {"removed_words": lit(0), "spans": array(), "source_ids": array()}
        return (
            exclude_ids(docs, duplicates)
            .withColumns(defaults)
            .unionByName(cleaned_docs)
        )

    @property
    def _width(self) -> int:
        """Number of shingles per passage."""
        return self.words - self.shingle_words + 1

    @property
    def _needed(self) -> int:
        """Minimum number of a passage's shingles that a source must contain."""
        return math.ceil(
            2 * self._width * self.similarity / (1 + self.similarity) - 1e-9
        )

    def _shingles(self, texts: pa.Array) -> RaggedArray:
        return shingle_hashes(texts, self.shingle_words)

    def _shared_windows(self, texts: DataFrame, work_dir: WorkFolder) -> DataFrame:
        """Return windows whose min-hash first occurs in an earlier document, ``source_id``."""

        def compute_windows(batch: pa.RecordBatch) -> list:
            shingles = self._shingles(batch["text"])
            per_function = [
                compact_windows(shingles, self._width, n) for n in range(self.functions)
            ]
            row, *window_columns = map(np.concatenate, zip(*per_function))
            return [batch["doc_id"].take(row), *window_columns]

        windows = map_texts(
            texts, compute_windows, "doc_id long, min_hash long, start int, stop int"
        )
        id_ranges = windows.groupBy("min_hash").agg(
            F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
        )
        shared_hashes = work_dir.keep(
            id_ranges.where("source_id < last_id").drop("last_id")
        )
        joined = windows.join(shared_hashes, "min_hash").where("source_id < doc_id")
        return joined.select("doc_id", "source_id", "start", "stop")

    def _excerpts(self, intervals: DataFrame, texts: DataFrame) -> DataFrame:
        """Add the ``shingles`` of the passages that start in each interval."""
        interval_struct = struct(*intervals.drop("doc_id").columns)
        intervals_by_doc = intervals.groupBy("doc_id").agg(
            collect_list(interval_struct).alias("entries")
        )
        joined = texts.join(
            broadcast_if_small(intervals_by_doc, intervals.count()), "doc_id"
        )

        def extract_excerpts(batch: pa.RecordBatch) -> list:
            shingles = self._shingles(batch["text"])
            entries = batch["entries"].flatten()
            row = np.repeat(np.arange(len(batch)), batch["entries"].value_lengths())
            start = entries.field("start").to_numpy()
            stop = entries.field("stop").to_numpy()
            lengths = stop - start + self._width - 1
            values = shingles.values[
                concat_ranges(shingles.bounds[row] + start, lengths)
            ]
            excerpts = RaggedArray.of_lengths(values, lengths).as_lists()
            return [batch["doc_id"].take(row), *entries.flatten(), excerpts]

        return map_texts(
            joined,
            extract_excerpts,
            f"{intervals.schema.toDDL()}, shingles array<long>",
        )

    def _in_lots(
        self, candidates: DataFrame, texts: DataFrame, work_dir: WorkFolder
    ) -> DataFrame:
        """Shard candidate excerpts, starting each shard with a header row of its source ``text``.

        Salting with ``lot`` spreads a frequently matched source across tasks. Its text, which may
        be long, is shuffled once per shard rather than once per candidate.
        """
        num_shingles = F.sum(col("stop") - col("start") + self._width - 1)
        required_shards = ceil(num_shingles / self.lot_shingles).alias("lots")
        sources = work_dir.keep(candidates.groupBy("source_id").agg(required_shards))
        skewed_sources = broadcast_if_small(sources.where("lots > 1"))
        num_shards = coalesce("lots", lit(1))
        salt = pmod(xxhash64("doc_id", "start"), num_shards).alias("lot")
        salted = candidates.join(skewed_sources, "source_id", "left").select(
            *candidates.columns, salt
        )
        headers = (
            filter_by_ids(texts, sources.select(col("source_id").alias("doc_id")))
            .withColumns(
                {"source_id": col("doc_id"), "start": lit(0), "shingles": array()}
            )
            .join(skewed_sources, "source_id", "left")
            .withColumn("lot", explode(sequence(lit(0), num_shards - 1)))
            .drop("lots")
        )
        rows = self._excerpts(salted, texts).unionByName(
            headers, allowMissingColumns=True
        )
        # A source has a lower id than its candidates, so its header row sorts first.
        partition_keys = ["source_id", "lot"]
        return rows.repartition(*partition_keys).sortWithinPartitions(
            *partition_keys, "doc_id"
        )

    def _verified(self, shards: DataFrame) -> DataFrame:
        """Return the [``start``, ``stop``) word spans of passages that match their source."""
        source_shingles = None

        def verify(batch: pa.RecordBatch) -> list:
            nonlocal source_shingles
            headers, excerpts = self._shingles(batch["text"]), RaggedArray.of_lists(
                batch["shingles"]
            )
            matches = []
            for row, (header, excerpt) in enumerate(zip(headers, excerpts)):
                if len(header):
                    source_shingles = np.sort(header)
                else:
                    runs = _find_match_runs(
                        isin_sorted(excerpt, source_shingles), self._width, self._needed
                    )
                    matches += [(row, *run) for run in runs]
            row, *offsets = np.array(matches, np.int64).reshape(-1, 3).T
            first, last = offsets + batch["start"].to_numpy()[row]
            ids = batch["doc_id"].take(row), batch["source_id"].take(row)
            return [*ids, first, last + self.shingle_words]

        return map_texts(
            shards, verify, "doc_id long, source_id long, start int, stop int"
        )

    def _matches(
        self, candidates: DataFrame, texts: DataFrame, work_dir: WorkFolder
    ) -> DataFrame:
        """Verify ``candidates`` and return each distinct matched span with its lowest source id."""
        ids = candidates.select(explode(array("doc_id", "source_id")).alias("doc_id"))
        referenced_texts = work_dir.keep(filter_by_ids(texts, ids.distinct()))
        verified = self._verified(self._in_lots(candidates, referenced_texts, work_dir))
        min_source_id = F.min("source_id").alias("source_id")
        return verified.groupBy("doc_id", "start", "stop").agg(min_source_id)

    def _completed(
        self, matches: DataFrame, texts: DataFrame, work_dir: WorkFolder
    ) -> DataFrame:
        """Extend ``matches`` by exact search until no earlier document can match more words.

        The earliest postings are checked first, so copies of a passage stop at one of its first
        sources, avoiding an all-pairs comparison.
        """
        index = ShingleIndex.of(
            texts, self._shingles, self._width, self.bucket_bytes, work_dir
        )
        # Materialize first so that no task needs memory for two Python workers at once.
        pending = work_dir.keep(index.suspects(self._needed))
        posting_limit = FIRST_TURNS
        max_postings = index.turns()
        while True:
            probe_plan = work_dir.keep(self._planned(pending, matches, posting_limit))
            probes = probe_plan.select("doc_id", inline("probes"))
            if probes.isEmpty():
                return matches
            postings = work_dir.keep(index.holders(probes, posting_limit))
            hits = probes.join(postings, "key").where("source_id < doc_id")
            candidates = work_dir.keep(_find_overlaps(hits, ["doc_id", "source_id"], 1))
            matches = matches.union(
                work_dir.keep(self._matches(candidates, texts, work_dir))
            )
            pending = probe_plan.drop("probes").where(F.size("starts") > 0)
            if posting_limit >= max_postings or pending.isEmpty():
                return matches
            posting_limit *= TURN_GROWTH

    def _planned(
        self, pending: DataFrame, matches: DataFrame, posting_limit: int
    ) -> DataFrame:
        """Return each document's ``probes`` and the passages that may need a higher posting limit.

        Documents containing a probe's ``key`` are candidates for passages starting in its interval.
        """
        schema = StructType.fromDDL(
            f"{pending.schema.toDDL()}, probes array<{PROBE_SCHEMA}>"
        )
        arrow_schema = to_arrow_schema(schema)

        def plan_document(
            starts: np.ndarray, postings: np.ndarray, spans: list[dict]
        ) -> dict:
            size = max(starts[-1] + self.words, postings["at"][-1] + 1)
            keys, prior_doc_counts = np.zeros((2, size), np.int64)
            keys[postings["at"]], prior_doc_counts[postings["at"]] = (
                postings["key"],
                postings["turn"],
            )
            is_removed = np.zeros(size, bool)
            for span in spans:
                is_removed[span["start"] : span["stop"]] = True
            probes, pending_starts = [], []
            for start, positions in self._probes(starts, prior_doc_counts, is_removed):
                pending_starts += np.unique(
                    start[prior_doc_counts[positions] > posting_limit]
                ).tolist()
                probes += [
                    (keys[position], *run)
                    for position, *run in _find_consecutive_ranges(positions, start)
                ]
            return {
                "starts": pending_starts,
                "places": serialize_postings(postings) if pending_starts else None,
                "probes": probes,
            }

        def plan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = batch.drop_columns("starts").to_pylist()
                for row, starts in zip(rows, RaggedArray.of_lists(batch["starts"])):
                    row |= plan_document(
                        starts, deserialize_postings(row["places"]), row["spans"] or []
                    )
                rows = [row for row in rows if row["probes"]]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        spans_by_doc = matches.groupBy("doc_id").agg(
            collect_list(struct("start", "stop")).alias("spans")
        )
        with_spans = pending.join(
            broadcast_if_small(spans_by_doc, matches.count()), "doc_id", "left"
        )
        return with_spans.mapInArrow(plan_batches, schema)

    def _probes(
        self, starts: np.ndarray, prior_doc_counts: np.ndarray, is_removed: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield paired arrays of passage starts and shingle positions to probe.

        Any source that matches additional words must contain one of the probed shingles. Two sets
        guarantee this, and the one with the lower total of ``prior_doc_counts`` is used. The prefix
        set has the rarest shingles, one more than a source may lack. The boundary set has those
        that extend at least as far from the passage's midpoint as a word not yet removed.
        """
        word_indices = np.arange(len(is_removed))
        prev_retained = np.maximum.accumulate(np.where(is_removed, -1, word_indices))
        next_retained = np.minimum.accumulate(
            np.where(is_removed, len(word_indices), word_indices)[::-1]
        )[::-1]
        starts = starts[next_retained[starts] < starts + self.words]
        for offset in range(0, len(starts), PASSAGE_BATCH_SIZE):
            start = starts[offset : offset + PASSAGE_BATCH_SIZE, None]
            positions = start + np.arange(self._width)
            midpoint = start + self.words // 2
            counts = prior_doc_counts[positions]
            prefix_mask = np.zeros(positions.shape, bool)
            prefix = np.argsort(counts, kind="stable")[
                :, : self._width - self._needed + 1
            ]
            np.put_along_axis(prefix_mask, prefix, True, axis=1)
            boundary_mask = (positions <= prev_retained[midpoint]) | (
                positions + self.shingle_words > next_retained[midpoint]
            )
            use_boundary = (counts * boundary_mask).sum(axis=1) <= (
                counts * prefix_mask
            ).sum(axis=1)
            row, column = np.nonzero(
                np.where(use_boundary[:, None], boundary_mask, prefix_mask)
                & (counts > 0)
            )
            if len(row):
                yield start[row, 0], positions[row, column]


def _find_overlaps(
    intervals: DataFrame, keys: Sequence[str], min_coverage: int
) -> DataFrame:
    """Return the maximal ranges covered by at least ``min_coverage`` intervals, per key.

    Uses a single sweep ordered by start, so no step has more rows than the input. Clipping each
    interval to its overlap with earlier ones reduces the coverage of every position by one.
    """
    start, stop = col("start"), col("stop")
    window_spec = Window.partitionBy(*keys).orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = intervals.select(*keys, "start", "stop").repartition("doc_id")
    for _ in range(min_coverage - 1):
        rows = rows.withColumn("stop", least(stop, coalesce(prev_max_stop, start)))
    # A merged range ends at the maximum stop seen before the next range starts.
    merged_stop = coalesce(lead("reached").over(window_spec), "end")
    return (
        rows.where(start < stop)
        .withColumns(
            {
                "reached": prev_max_stop,
                "end": F.max("stop").over(Window.partitionBy(*keys)),
            }
        )
        .where("reached IS NULL OR reached < start")
        .select(*keys, "start", merged_stop.alias("stop"))
    )


def _find_consecutive_ranges(
    positions: np.ndarray, starts: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Group each shingle position's passage starts into consecutive ranges."""
    order = np.lexsort([starts, positions])
    positions = positions[order]
    starts = starts[order]
    is_first = np.append(True, (np.diff(positions) != 0) | (np.diff(starts) != 1))
    return zip(positions[is_first], starts[is_first], starts[np.roll(is_first, -1)] + 1)


def _find_match_runs(
    matches: np.ndarray, width: int, min_matches: int
) -> Iterator[tuple[int, int]]:
    """Yield the first and last match position of each run of passages reaching ``min_matches``."""
    prefix_sums = np.concatenate([[0], np.cumsum(matches)])
    meets_threshold = prefix_sums[width:] - prefix_sums[:-width] >= min_matches
    for start, stop in np.flatnonzero(
        np.diff(meets_threshold, prepend=False, append=False)
    ).reshape(-1, 2):
        positions = start + np.flatnonzero(matches[start : stop + width - 1])
        yield positions[0], positions[-1]


def _aggregate_by_document(matches: DataFrame) -> DataFrame:
    merged = _find_overlaps(matches, ["doc_id"], 1)
    spans = merged.groupBy("doc_id").agg(
        F.sum(col("stop") - col("start")).alias("removed_words"),
        sort_array(collect_list(struct("start", "stop"))).alias("spans"),
    )
    sources = matches.groupBy("doc_id").agg(sort_array(collect_set("source_id")))
    return spans.join(sources.toDF("doc_id", "source_ids"), "doc_id")


def _remove_spans(batch: pa.RecordBatch) -> list:
    text_bytes = RaggedArray.of_texts(batch["text"])
    spans = batch["spans"].flatten()
    word_starts, _ = token_spans(text_bytes)
    # Append each text's end offset so that a span including the last word has a stop boundary.
    boundaries = np.insert(
        word_starts.values, word_starts.bounds[1:], text_bytes.bounds[1:]
    )
    row = np.repeat(np.arange(len(batch)), batch["spans"].value_lengths())
    first_boundary = word_starts.bounds[row] + row
    start, stop = (
        boundaries[first_boundary + endpoint.to_numpy()] for endpoint in spans.flatten()
    )

    keep_mask = np.ones(len(text_bytes.values), bool)
    keep_mask[concat_ranges(start, stop - start)] = False
    lengths = text_bytes.lengths - np.bincount(row, stop - start, len(batch)).astype(
        np.int64
    )
    texts = RaggedArray.of_lengths(text_bytes.values[keep_mask], lengths).as_binary()
    return [texts if name == "text" else batch[name] for name in batch.schema.names]
