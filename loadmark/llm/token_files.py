"""Binary storage for a tokenized corpus, with random access to individual tokens.

``<folder>/tokens`` contains one file per range of document ids. ``<folder>/index`` is a Parquet
table with each file's id range and starting token offset. The index is written last, so its
presence marks the corpus as complete.

A file is a sequence of segments, so a task only needs one in memory at a time. Each segment
contains, as little-endian 64-bit words: ``MAGIC``, its size in words, the document count, the
document ids in ascending order, each document's starting token offset plus the end offset, the
token ids as directly addressable codes, and a trailing word that ends in a line feed.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from loadmark.llm import addressable
from loadmark.llm.arrays import RaggedArray
from loadmark.llm.corpus import (
    broadcast_if_small,
    estimate_text_partitions,
    select_document_texts,
    with_prefix_sum,
)
from loadmark.llm.tasks import map_texts, ship_library
from loadmark.llm.tokens import ENCODE_BYTES, Vocabulary

MAGIC = b"LMTOKEN1"
_HEADER_WORDS = 3


class Segment:
    """A contiguous block of documents in a token file.

    Attributes:
        bounds: Offsets into ``tokens``. Document ``i`` spans ``[bounds[i], bounds[i + 1])``.
    """

    def __init__(self, words: np.ndarray):
        if words[:1].tobytes() != MAGIC or words[1] > len(words):
            raise ValueError("this is no whole token file")
        self.size, num_docs = words[1:_HEADER_WORDS].tolist()
        section_offsets = np.cumsum([_HEADER_WORDS, num_docs, num_docs + 1])
        _, self.doc_ids, self.bounds, codes = np.split(words, section_offsets)
        self.tokens = addressable.AddressableCodes(codes)

    @staticmethod
    def encode(doc_ids: np.ndarray, token_ids: RaggedArray) -> bytes:
        """Serialize a segment, excluding the trailing line feed."""
        body = np.concatenate([doc_ids, token_ids.bounds], dtype="<i8").tobytes()
        body += addressable.encode(token_ids.values)
        header = np.array([_HEADER_WORDS + len(body) // 8 + 1, len(doc_ids)], "<i8")
        return MAGIC + header.tobytes() + body + bytes(7)


class TokenFile:
    """A token file backed by bytes or a memory map such as ``numpy.memmap(path, mode="r")``.

    Attributes:
        starts: Each segment's starting token offset in this file, followed by the end offset.
    """

    def __init__(self, content: bytes | np.ndarray | pa.Buffer):
        words = np.frombuffer(content, "<i8")
        self.segments: list[Segment] = []
        while len(words):
            self.segments.append(Segment(words))
            words = words[self.segments[-1].size :]
        self.starts = np.cumsum(
            [0, *(len(segment.tokens) for segment in self.segments)]
        )

    def __len__(self) -> int:
        return int(self.starts[-1])

    def __getitem__(self, position: int) -> int:
        """Return the token id at ``position`` in this file."""
        if not 0 <= position < len(self):
            raise IndexError(position)
        segment_index = np.searchsorted(self.starts, position, "right") - 1
        return int(
            self.segments[segment_index].tokens.take(
                [position - self.starts[segment_index]]
            )[0]
        )

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the given document."""
        for segment in self.segments:
            doc_index = np.searchsorted(segment.doc_ids, doc_id)
            if doc_id in segment.doc_ids[doc_index : doc_index + 1]:
                return segment.tokens.between(
                    *segment.bounds[doc_index : doc_index + 2].tolist()
                )
        raise KeyError(doc_id)


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    text_per_segment: int = ENCODE_BYTES,
) -> None:
    """Tokenize all documents and write them to a new folder, ordered by ``doc_id``.

    Null or empty text is encoded as just the end token, and an oversized text gets its own
    segment. Rows with a null id are dropped, and duplicate ids keep the lexicographically greatest
    text. Other columns are ignored. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    encode = vocabulary.encoder(spark)

    def encode_segment(batch: pa.RecordBatch) -> list:
        return [[Segment.encode(batch["doc_id"].to_numpy(), encode(batch["text"]))]]

    texts = select_document_texts(docs)
    partitioned = texts.repartitionByRange(estimate_text_partitions(docs), "doc_id")
    sorted_texts = partitioned.sortWithinPartitions("doc_id")
    segments = map_texts(
        sorted_texts, encode_segment, "segment binary", text_per_segment
    )
    # The text writer outputs string bytes unchanged. It works with any storage Spark supports,
    # and its commit protocol discards partial output from lost executors.
    segments.select(col("segment").cast("string")).write.text(
        f"{folder}/tokens", "none", "\n"
    )

    schema = "file string, first_doc_id long, last_doc_id long, n_tokens long"
    entries = _files(spark, folder).mapInArrow(_read_index_entries, schema)
    # The distinct() shuffle materializes the entries, so sorting them does not re-read the files.
    index = with_prefix_sum(
        entries.distinct(), "start", col("n_tokens"), col("first_doc_id")
    )
    index.write.parquet(f"{folder}/index")


def read_token_files(
    spark: SparkSession, folder: str, *derived_cols: Column
) -> DataFrame:
    """Read each document's ``doc_id``, corpus-wide ``start`` offset, ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers.

    Args:
        derived_cols: Expressions over ``ids`` to return instead of that column. They are evaluated
            in the task that reads the file, which avoids shuffling the ids.
    """
    ship_library(spark)
    schema = "file string, doc_id long, start long, n_tokens long, ids binary"
    documents = _files(spark, folder).mapInArrow(_read_documents, schema)
    index = spark.read.parquet(f"{folder}/index")
    return (
        documents.select(*documents.columns[:-1], *(derived_cols or ["ids"]))
        .join(
            broadcast_if_small(index.selectExpr("file", "start AS file_start")), "file"
        )
        .withColumn("start", col("file_start") + col("start"))
        .drop("file", "file_start")
    )


def _files(spark: SparkSession, folder: str) -> DataFrame:
    files = (
        spark.read.format("binaryFile").load(f"{folder}/tokens").filter("length > 0")
    )
    return files.select(substring_index("path", "/", -1).alias("file"), "content")


def _opened(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, TokenFile]]:
    for batch in batches:
        for name, content in zip(batch["file"], batch["content"]):
            yield name.as_py(), TokenFile(content.as_buffer())


def _read_index_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for name, file in _opened(batches):
        first_id = file.segments[0].doc_ids[0]
        last_id = file.segments[-1].doc_ids[-1]
        entry = {
            "file": name,
            "first_doc_id": first_id,
            "last_doc_id": last_id,
            "n_tokens": len(file),
        }
        yield pa.RecordBatch.from_pylist([entry])


def _read_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for name, file in _opened(batches):
        for segment, start in zip(file.segments, file.starts):
            token_ids = RaggedArray(
                segment.tokens.between(0, len(segment.tokens)), segment.bounds
            )
            columns = {
                "file": pa.repeat(name, len(token_ids)),
                "doc_id": segment.doc_ids,
                "start": start + token_ids.bounds[:-1],
                "n_tokens": token_ids.lengths,
                "ids": token_ids.as_binary().cast(pa.binary()),
            }
            yield pa.record_batch(columns)
