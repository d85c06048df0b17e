"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the input table
directory. All stages except the last preserve their input columns. Edge cases, such as null
text or duplicate IDs, are handled as documented by the stage's operator in ``loadmark.llm``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from loadmark.jobs.inputs import read_input
from loadmark.llm.jaccard import JaccardJoin
from loadmark.llm.passages import PassageDedup
from loadmark.llm.quality import train_quality_model
from loadmark.llm.queries import (
    build_round_robin_mix,
    pack_document_chunks,
    quality_labels,
)
from loadmark.llm.words import WORD_PATTERN
from loadmark.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table."""
    return train_quality_model(docs, quality_labels(spark, sf_dir)).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return JaccardJoin().drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents, dropping documents that lose all their words."""
    metadata = struct("*").dropFields("text").alias("row")
    deduped_df = PassageDedup().remove(docs.select("doc_id", "text", metadata))
    is_modified = col("removed_words") > 0
    columns = {name: col("row")[name] for name in docs.columns} | {"text": col("text")}
    columns["n_chars"] = when(is_modified, length("text")).otherwise(columns["n_chars"])
    filtered_df = deduped_df.filter(~is_modified | col("text").rlike(WORD_PATTERN))
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights, preserving document IDs."""
    return build_round_robin_mix(docs).documents


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs and sequence position of each chunk of each row, including duplicates.

    ``loadmark.llm.packing.assemble_sequences`` turns the result into one row per sequence.
    """
    return pack_document_chunks(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to the shared directory as Parquet."""
    df = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df
