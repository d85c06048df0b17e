"""Queries that run corpus operators on full input tables, given a session and a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, struct

from loadmark.jobs.inputs import read_input
from loadmark.llm.corpus import with_prefix_sum
from loadmark.llm.jaccard import JaccardJoin
from loadmark.llm.mixing import MixResult, mix_sources
from loadmark.llm.packing import chunk_documents, pack_chunks
from loadmark.llm.passages import PassageDedup
from loadmark.llm.quality import train_quality_model
from loadmark.llm.scoring import score_documents
from loadmark.llm.search import top_k_search
from loadmark.llm.token_files import read_token_files, write_token_files
from loadmark.llm.tokens import Vocabulary
from loadmark.session import scratch_folder

BYTE_BPE = Vocabulary("byte_bpe_50k.json", end_id=2)
WORD_BPE = Vocabulary("word_bpe_49k.json", end_id=1)

# DuckDB SQL equivalent of ``nearest_vectors``.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS weights
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, coalesce(list_sum(
        list_transform(list_zip(query.weights, other.weights), lambda pair: pair[1] * pair[2])
    ), 0)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold, reproducibly across engines."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )


def build_round_robin_mix(docs: DataFrame) -> MixResult:
    """Mix sources with weights 1, 2, 3, 1, ... assigned in code point order, nulls last."""
    sort_key = struct(col("source").isNull(), "source")
    indexed_sources = with_prefix_sum(
        docs.select("source").distinct(), "place", lit(1), sort_key
    )
    return mix_sources(
        docs, indexed_sources.select("source", (col("place") % 3 + 1).alias("weight"))
    )


def pack_document_chunks(docs: DataFrame) -> DataFrame:
    """Return each chunk's ``ids``, their checksum, and its position in 1,024-token sequences."""
    packed = pack_chunks(chunk_documents(docs, BYTE_BPE), docs.count())
    return packed.withColumn("ids_crc32", crc32("ids"))


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Return each chunk's position in 1,024-token sequences, with a checksum instead of its ids."""
    chunks = (
        chunk_documents(docs, BYTE_BPE)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return pack_chunks(chunks, docs.count())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-document word allocation for a mix of the same size as the corpus."""
    return build_round_robin_mix(read_input(spark, data_dir, "documents")).allocation


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with shingle Jaccard similarity of at least 0.8."""
    return JaccardJoin().components(read_input(spark, data_dir, "documents"))


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all texts with a context-tree model, holding out one seventh from training."""
    return score_documents(
        read_input(spark, data_dir, "documents"), held_out=in_fold(2, 7)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th vector, excluding itself."""
    vectors = read_input(spark, data_dir, "embeddings")
    return top_k_search(vectors.filter("vec_id % 100 = 0"), vectors)


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 50 words and return the texts and removed spans."""
    return PassageDedup().remove(
        read_input(spark, data_dir, "documents").select("doc_id", "text")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document chunk in the training sequences."""
    return sequence_layout(read_input(spark, data_dir, "documents"))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files to shared storage, then read them back with checksums."""
    output_dir = scratch_folder(spark, "tokens")
    write_token_files(read_input(spark, data_dir, "documents"), output_dir, WORD_BPE)
    return read_token_files(spark, output_dir, crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all texts with a quality classifier, holding out one third of the labels."""
    docs = read_input(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = train_quality_model(docs, quality_labels(spark, data_dir).filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )
