"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Sets are compared in size-banded tiles, by bitmap bounds and then exact intersection (``tiles``).
Tiling a whole size band against itself would take quadratic time, so a prefix filter decides which
sets share a tile. No step introduces false negatives:

1. A prefilter checks a quarter of each set and prunes documents with too many unique shingles
   there to match any other document. This eliminates most documents.
2. Remaining documents with identical sets are deduplicated to one representative.
3. Two similar sets share one of their rarest fifth of shingles. Each such shingle assigns a set to
   the tile keyed by the shingle's minimum ``doc_id``, in each size band where the set can match.
4. Two sets overlap at most in their rarest shared shingle and the more frequent ones, which bounds
   the size of a match. A set that can be the smaller of a pair is an anchor of its tile. Sets that
   can match no anchor are pruned, so pages that only share a long template are never compared.
5. Tiles with identical members are deduplicated. Tiles too large for a task are split into chunks.

A shingle set holds the distinct n-grams of ``width`` words, with A to Z lowercased. A shorter text
is one shingle; a null or empty text has none and matches nothing. Texts are not truncated. Rows
with a null id are dropped, and for duplicate ids the greatest text is kept. Only ``doc_id`` and
``text`` are read, and empty input produces an empty result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from loadmark.errors import SettingsError
from loadmark.llm.arrays import RaggedArray, concat_ranges
from loadmark.llm.components import connected_components
from loadmark.llm.corpus import (
    deduplicate_by_id,
    filter_by_ids,
    select_document_texts,
    exclude_ids,
)
from loadmark.llm.tasks import map_texts
from loadmark.llm.tiles import find_similar_sets
from loadmark.llm.words import SHINGLE_WORDS, shingle_hashes, sorted_set
from loadmark.session import materialize
from loadmark.sources.storage import WorkFolder

TILE_KEY = ["holder", "band"]
# The prefilter checks an extra 1/SCREEN_MARGIN of each set beyond what exactness requires. Without
# this margin, a single boilerplate phrase would be enough for a document to pass.
SCREEN_MARGIN = 16


@dataclass(frozen=True)
class JaccardJoin:
    """A configurable Jaccard similarity self-join.

    Attributes:
        percent: Similarity threshold. Two sets match if 100 * intersection >= percent * union.
        width: Number of words per shingle.
        chunk_sets: Approximate maximum number of sets per tile chunk.
        chunk_shingles: Approximate maximum number of shingles per chunk, unless two sets exceed it.
    """

    percent: int = 80
    width: int = SHINGLE_WORDS
    chunk_sets: int = 512
    chunk_shingles: int = 1 << 20

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise SettingsError(f"percent must be from 1 to 100, not {self.percent}")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

        ``component_id`` is the minimum id in the connected component. Pairs already known to be
        connected are skipped, so the cost for a group of near-duplicates is linear, not quadratic.
        """
        with WorkFolder(docs.sparkSession, "jaccard") as work:
            classes, sets, members = self._tiled(docs, work)
            parents = connected_components(
                self._compare(_build_intra_chunk_cells(members), sets), work
            )
            cross_cells = work.keep(
                _build_cross_chunk_cells(_with_probe_flag(members, parents, work), work)
            )
            if cross_cells.count():
                cross_edges = self._compare(cross_cells, sets).select("node", "parent")
                parents = connected_components(parents.unionByName(cross_edges), work)
            component = coalesce("parent", "class_id").alias("component_id")
            joined = classes.join(
                parents.withColumnRenamed("node", "class_id"), "class_id", "left"
            )
            return materialize(joined.select("doc_id", "n_shingles", component))

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct sets and the document-to-set mapping.

        Returns:
            Two DataFrames. The first has one row per pair: ``class_id``, the smaller
            ``other_class_id`` and ``overlap``. The second has one row per document: ``doc_id``,
            ``n_shingles`` and ``class_id``, the minimum id among documents with the same set.
        """
        with WorkFolder(docs.sparkSession, "jaccard") as work:
            classes, sets, members = self._tiled(docs, work)
            cells = _build_cross_chunk_cells(_as_singleton_groups(members), work)
            edges = self._compare(cells, sets, spanning=False)
            distinct_pairs = edges.toDF(
                "class_id", "other_class_id", "overlap"
            ).distinct()
            return materialize(distinct_pairs), materialize(classes)

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the minimum id in each component, preserving all columns."""
        duplicates = self.components(docs).filter("doc_id != component_id")
        return exclude_ids(deduplicate_by_id(docs), duplicates)

    def _least_overlap(self, size: np.ndarray) -> np.ndarray:
        return -(-self.percent * size // 100)

    def _sets(self, batch: pa.RecordBatch) -> RaggedArray:
        return RaggedArray.of_rows(
            list(map(sorted_set, shingle_hashes(batch["text"], self.width)))
        )

    def _tiled(
        self, docs: DataFrame, work: WorkFolder
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return each document's class, the distinct prefiltered sets, and the tile members."""
        texts = select_document_texts(docs)
        pruned_docs = work.keep(self._loners(texts))
        candidate_ids = work.keep(
            texts.select("doc_id").join(pruned_docs, "doc_id", "left_anti")
        )

        def build_sets(batch: pa.RecordBatch) -> list:
            sets = self._sets(batch)
            digests = [
                xxhash.xxh3_128_digest(row) if len(row) else None for row in sets
            ]
            return [batch["doc_id"], sets.lengths, digests, sets.as_lists()]

        schema = "doc_id long, n_shingles long, digest binary, shingles array<long>"
        sets = work.keep(
            map_texts(filter_by_ids(texts, candidate_ids), build_sets, schema)
        )
        non_empty = sets.filter("n_shingles > 0")
        doc_columns = ["doc_id", "n_shingles"]
        class_ids = work.keep(
            non_empty.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
        )
        singletons = pruned_docs.unionByName(
            sets.filter("n_shingles = 0").select(*doc_columns)
        )
        classes = singletons.withColumn("class_id", col("doc_id")).unionByName(
            non_empty.join(class_ids, "digest").select(*doc_columns, "class_id")
        )
        distinct_sets = filter_by_ids(
            sets, class_ids.select(col("class_id").alias("doc_id"))
        )
        return (
            classes,
            distinct_sets,
            self._members(work.keep(self._entries(distinct_sets, work)), work),
        )

    def _loners(self, texts: DataFrame) -> DataFrame:
        """Find documents that provably have no match, using the smallest hashes of each set.

        Let k be the most shingles of a set that a matching set can lack. The set's prefix holds k
        shingles plus a margin that never decreases with set size, so at most k of its prefix
        shingles are absent from a matching set's prefix.
        """

        def extract_prefixes(batch: pa.RecordBatch) -> list:
            sets = self._sets(batch)
            min_overlap = self._least_overlap(sets.lengths)
            prefix_lengths = (
                sets.lengths
                - min_overlap
                + np.minimum(min_overlap, 1 + sets.lengths // SCREEN_MARGIN)
            )
            shingles = sets.values[concat_ranges(sets.bounds[:-1], prefix_lengths)]
            return [
                batch["doc_id"],
                sets.lengths,
                RaggedArray.of_lengths(shingles, prefix_lengths).as_lists(),
            ]

        prefixes = map_texts(
            texts, extract_prefixes, "doc_id long, n_shingles long, head array<long>"
        )
        unique_shingles = (
            prefixes.select(
                "doc_id", "n_shingles", explode_outer("head").alias("shingle")
            )
            .groupBy("shingle")
            .agg(F.min("doc_id"), F.min("n_shingles"), count("shingle"))
            .toDF("shingle", "doc_id", "n_shingles", "holders")
            .filter("holders = 1")
        )
        counts = unique_shingles.groupBy("doc_id", "n_shingles").count()
        below_threshold = (
            100 * (counts["n_shingles"] - counts["count"])
            < self.percent * counts["n_shingles"]
        )
        return counts.filter(below_threshold).drop("count")

    def _entries(self, sets: DataFrame, work: WorkFolder) -> DataFrame:
        """Assign sets to tiles by prefix, with ``room``, the maximum size of a match there."""
        postings = sets.select(
            "doc_id", "n_shingles", explode("shingles").alias("shingle")
        )
        doc_frequencies = postings.groupBy("shingle").agg(
            count("*").alias("holders"), F.min("doc_id").alias("holder")
        )
        shared_shingles = work.keep(doc_frequencies.filter("holders > 1"))

        # A shingle is in the prefix if it and the more frequent ones can still meet the threshold.
        frequency_window = Window.partitionBy("doc_id").orderBy(
            desc("holders"), desc("holder")
        )
        size = col("n_shingles")
        max_match_size = (
            floor(F.max("reach") * (100 + self.percent) / self.percent) - size
        )
        bands = sequence(_size_band(ceil(size * self.percent / 100)), _size_band(size))
        return (
            postings.join(shared_shingles, "shingle")
            .groupBy("doc_id", "n_shingles", "holders", "holder")
            .count()
            .withColumn("reach", F.sum("count").over(frequency_window))
            .filter(100 * col("reach") >= self.percent * size)
            .groupBy("doc_id", "n_shingles", "holder")
            .agg(max_match_size.alias("room"))
            .withColumn("band", explode(bands))
            .withColumn(
                "anchor", (col("band") == _size_band(size)) & (size <= col("room"))
            )
        )

    def _members(self, entries: DataFrame, work: WorkFolder) -> DataFrame:
        """Keep entries that can match an anchor, adding chunk ``capacity`` and tile ``chunks``."""
        anchors = entries.filter("anchor").groupBy(*TILE_KEY)
        size_bounds = anchors.agg(
            F.min("n_shingles").alias("least"), F.max("room").alias("most")
        )
        members = (
            entries.join(work.keep(size_bounds), TILE_KEY)
            .filter("least <= room AND n_shingles <= most")
            .select(*TILE_KEY, "doc_id", "anchor")
        )
        members = work.keep(members)
        sets_in_budget = floor(self.chunk_shingles / F.pow(2.0, col("band")))
        capacity = greatest(lit(2), least(lit(self.chunk_sets), sets_in_budget))
        tiles = _deduplicate_tiles(members).select(
            *TILE_KEY,
            capacity.alias("capacity"),
            ceil(col("count") / capacity).alias("chunks"),
        )
        return members.join(work.keep(tiles), TILE_KEY)

    def _compare(
        self, cells: DataFrame, sets: DataFrame, *, spanning: bool = True
    ) -> DataFrame:
        """Find matches within each tile cell as ``node``, a smaller ``parent`` and ``overlap``."""

        def find_edges(cell: pa.Table) -> pa.Table:
            cell = cell.sort_by([("n_shingles", "ascending"), ("doc_id", "ascending")])
            shingles = RaggedArray.of_lists(cell["shingles"])
            probes = cell["probe"].to_numpy()
            groups = cell["group"].to_numpy()
            matches = find_similar_sets(
                shingles, self.percent, probes, groups, spanning=spanning
            )
            matches = np.array(list(matches), np.int64).reshape(-1, 3)
            ids = cell["doc_id"].to_numpy()[matches[:, :2]]
            return pa.table(
                [ids.max(1), ids.min(1), matches[:, 2]], ["node", "parent", "overlap"]
            )

        return (
            cells.select(*TILE_KEY, "cell", "doc_id", "group", "probe")
            .join(sets.drop("digest"), "doc_id")
            .groupBy(*TILE_KEY, "cell")
            .applyInArrow(find_edges, "node long, parent long, overlap long")
        )


def _size_band(size: Column) -> Column:
    """Bucket sizes by bit length. A pair is compared in the band of its smaller set."""
    return length(F.bin(size))


def _deduplicate_tiles(members: DataFrame) -> DataFrame:
    """Return tiles with more than one set and their ``count``, deduplicated by membership.

    Otherwise, near-duplicates of an anthology would be compared once for each text they quote.
    """
    digest_parts = (
        bit_xor(xxhash64(lit(salt), "doc_id", "anchor")) for salt in range(2)
    )
    return (
        members.groupBy(*TILE_KEY)
        .agg(count("*").alias("count"), struct(*digest_parts).alias("digest"))
        .filter("count > 1")
        .groupBy("band", "count", "digest")
        .agg(F.min("holder").alias("holder"))
    )


def _assign_chunk(salt: int, n_chunks: Column) -> Column:
    return pmod(xxhash64("doc_id", "holder", lit(salt)), n_chunks)


def _as_singleton_groups(members: DataFrame) -> DataFrame:
    """Put each member in its own group. Only anchors probe, since every match includes one."""
    return members.withColumns({"group": col("doc_id"), "probe": col("anchor")})


def _build_intra_chunk_cells(members: DataFrame) -> DataFrame:
    """Build one cell per chunk.

    Large tiles are hash-partitioned twice, so that chunks overlap and their components can merge.
    """
    n_chunks = col("chunks")
    cells = when(
        n_chunks > 1,
        array(_assign_chunk(0, n_chunks), n_chunks + _assign_chunk(1, n_chunks)),
    )
    return _as_singleton_groups(members).withColumn(
        "cell", explode(cells.otherwise(array(lit(0))))
    )


def _with_probe_flag(
    members: DataFrame, parents: DataFrame, work: WorkFolder
) -> DataFrame:
    """Return members of multi-chunk tiles, flagging those that must ``probe`` all the others.

    Any missing edge involves both an anchor and a member outside the tile's largest group.
    Probing either category finds the edge, so each tile uses whichever has fewer members.
    """
    large_tiles = members.filter("chunks > 1").join(
        parents.toDF("doc_id", "parent"), "doc_id", "left"
    )
    large_tiles = work.keep(
        large_tiles.withColumn("group", coalesce("parent", "doc_id"))
    )
    group_sizes = large_tiles.groupBy(*TILE_KEY, "group").agg(
        count("*").alias("sets"), count_if("anchor").alias("anchors")
    )
    tile_stats = group_sizes.groupBy(*TILE_KEY).agg(
        F.max(struct("sets", "group"))["group"].alias("main"),
        (F.sum("anchors") < F.sum("sets") - F.max("sets")).alias("few_anchors"),
    )
    is_probe = when(col("few_anchors"), col("anchor")).otherwise(
        col("group") != col("main")
    )
    return large_tiles.join(work.keep(tile_stats), TILE_KEY).withColumn(
        "probe", is_probe
    )


def _build_cross_chunk_cells(members: DataFrame, work: WorkFolder) -> DataFrame:
    """Build a grid of cells per tile, pairing each probe chunk with each chunk of all members."""
    n_rows, n_chunks = col("rows"), col("chunks")
    probe_counts = members.filter("probe").groupBy(*TILE_KEY, "capacity").count()
    grids = probe_counts.select(
        *TILE_KEY, ceil(col("count") / col("capacity")).alias("rows")
    )
    column_cells = transform(
        sequence(lit(0), n_rows - 1),
        lambda i: i * n_chunks + _assign_chunk(0, n_chunks),
    )
    row_cells = sequence(
        _assign_chunk(1, n_rows) * n_chunks,
        (_assign_chunk(1, n_rows) + 1) * n_chunks - 1,
    )
    cells = when(col("probe"), array_union(column_cells, row_cells)).otherwise(
        column_cells
    )
    return members.join(work.keep(grids), TILE_KEY).withColumn("cell", explode(cells))
