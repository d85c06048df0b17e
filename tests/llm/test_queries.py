"""Check the queries against reference implementations on the smallest sample dataset."""

import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from loadmark.llm import queries
from tests.conftest import sample_data_dir
from tests.llm.support import (
    collect_by_id,
    encode_text,
    compute_brute_force_jaccard,
    shingles_of,
    split_words,
)
from tests.support import to_multiset, collect_row_multiset


@pytest.fixture(scope="module")
def tables():
    return sample_data_dir("0.001")


@pytest.fixture(scope="module")
def texts(tables):
    documents = pq.read_table(f"{tables}/documents.parquet").to_pydict()
    return dict(sorted(zip(documents["doc_id"], documents["text"])))


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def test_source_mix_size_matches_corpus_size(spark, tables, texts):
    rows = collect_by_id(queries.source_mix(spark, tables)).values()
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(
        sum(len(split_words(t)) for t in texts.values())
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )


def test_jaccard_components(spark, tables, texts):
    sets, _, component_ids = compute_brute_force_jaccard(texts)
    expected = to_multiset(
        *((doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in texts)
    )
    assert collect_row_multiset(queries.jaccard_components(spark, tables)) == expected


def test_held_out_bits_per_byte_exceeds_training_but_stays_low(spark, tables, texts):
    scores = queries.context_tree_scores(spark, tables).toPandas().set_index("doc_id")
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    assert set(scores.index[scores.held_out]) == held_out_ids
    train_median, held_out_median = scores.groupby("held_out").bits_per_byte.median()
    assert train_median < held_out_median < 3


def test_nearest_vectors(spark, tables):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{tables}/embeddings.parquet'"
        )
        expected = connection.sql(queries.NEAREST_VECTORS_SQL).fetchall()
    assert collect_row_multiset(queries.nearest_vectors(spark, tables)) == to_multiset(
        *expected
    )


def test_passage_dedup_removes_passages_seen_in_earlier_documents(spark, tables, texts):
    actual = collect_by_id(queries.passage_dedup(spark, tables))
    seen_passages = set()
    for doc_id, text in texts.items():
        assert seen_passages.isdisjoint(shingles_of(actual[doc_id]["text"], 50))
        seen_passages.update(
            passage for passage in shingles_of(text, 50) if len(passage) == 50
        )
    assert (
        0
        < sum(actual[doc_id]["text"] != text for doc_id, text in texts.items())
        < len(texts) / 3
    )


def test_packed_sequences(spark, tables, texts):
    token_ids = {
        doc_id: encode_text(text, queries.BYTE_BPE) for doc_id, text in texts.items()
    }
    sequence_lengths = Counter()
    for row in queries.packed_sequences(spark, tables).orderBy("offset").collect():
        assert row.ids_crc32 == checksum(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sequence_lengths.total()
        == sum(map(len, token_ids.values()))
        > 0.98 * 1024 * len(sequence_lengths)
    )


def test_token_file_round_trip(spark, tables, texts):
    expected, start = Counter(), 0
    for doc_id, text in texts.items():
        token_ids = encode_text(text, queries.WORD_BPE)
        expected[doc_id, start, len(token_ids), checksum(token_ids)] += 1
        start += len(token_ids)
    assert (
        collect_row_multiset(queries.token_file_round_trip(spark, tables)) == expected
    )
