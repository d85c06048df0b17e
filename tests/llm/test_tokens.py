"""Tests for tokenization, sequence packing and token files."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from loadmark.llm import addressable, tokens
from loadmark.llm.packing import (
    OpenBins,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from loadmark.llm.queries import BYTE_BPE, WORD_BPE
from loadmark.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    Writer,
    collect_by_id,
    encode_text,
)
from tests.support import collect_row_multiset


def unpack_token_ids(buffer):
    return np.frombuffer(buffer, "<u4").tolist()


@pytest.mark.parametrize(
    "vocabulary", [BYTE_BPE, WORD_BPE, replace(BYTE_BPE, by_word=False)]
)
def test_per_word_encoding_matches_full_text_encoding(spark, monkeypatch, vocabulary):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 500)
    rng, encode = Writer(1), vocabulary.encoder(spark)
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    fragments = [
        *whitespace,
        *"   \n\n" * 6,
        *"aZ7.,'sΣİß́​漢\U0001f600",
        "'ll",
        "<|endoftext|>",
    ]
    for _ in range(5):
        texts = EDGE_CASE_TEXTS + [
            "".join(rng.choices(fragments, k=n % 40)) for n in range(300)
        ]
        actual = [row.tolist() for row in encode(pa.array(texts))]
        assert actual == [encode_text(text, vocabulary) for text in texts]
    assert encode(pa.array([None], pa.string())).values.tolist() == [vocabulary.end_id]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 5))
def test_bin_packing_uses_best_fit_and_evicts_fullest_bin(lengths, max_open_bins):
    bins, bin_sizes, open_bin_sizes = OpenBins(12, max_open_bins), Counter(), []
    for length in lengths:
        candidate_sizes = [size for size in open_bin_sizes if size + length <= 12]
        if candidate_sizes:
            open_bin_sizes.remove(max(candidate_sizes))
        elif len(open_bin_sizes) == max_open_bins and length < 12:
            open_bin_sizes.remove(max(open_bin_sizes))
        bin_id, offset = bins.place(length)
        assert offset == bin_sizes[bin_id] == max(candidate_sizes, default=0)
        bin_sizes[bin_id] += length
        open_bin_sizes += [bin_sizes[bin_id]] * (bin_sizes[bin_id] < 12)


def test_packing_preserves_all_tokens_with_high_utilization(frame):
    writer = Writer(2)
    texts = [*EDGE_CASE_TEXTS, writer.text(3000), "a" + " a" * 62, "a" + " a" * 63]
    rows = list(
        enumerate(texts + [writer.text(writer.randrange(30)) for _ in range(400)])
    )
    rows += [rows[7], rows[20], (None, "no id")]
    docs = frame(DOCS_SCHEMA, rows).withColumn("piece", lit("old"))
    chunks_df = chunk_documents(docs, BYTE_BPE, 64).withColumns(
        {"lane": lit("x"), "offset": lit(-1)}
    )
    packed_df = pack_chunks(chunks_df, len(rows), capacity=64, open_bins=100).cache()

    expected = Counter()
    for doc_id, text in rows:
        token_ids = encode_text(text, BYTE_BPE)
        boundaries = [
            0,
            *range(len(token_ids) % 64 or 64, len(token_ids), 64),
            len(token_ids),
        ]
        for chunk_index, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            expected[doc_id, chunk_index, start, "x", tuple(token_ids[start:stop])] += 1
    sequences = collect_by_id(assemble_sequences(packed_df), "sequence_id")
    actual = Counter()
    for row in packed_df.collect():
        token_ids = unpack_token_ids(sequences[row.sequence_id]["ids"])[
            row.offset : row.offset + row.length
        ]
        actual[row.doc_id, row.piece, row.start, row.lane, tuple(token_ids)] += 1
    assert actual == expected
    sizes = [len(unpack_token_ids(row["ids"])) for row in sequences.values()]
    assert max(sizes) == 64 and sum(sizes) > 0.96 * 64 * len(sizes)
    assert collect_row_multiset(
        pack_chunks(chunks_df.repartition(5), len(rows), 64, 100)
    ) == collect_row_multiset(packed_df)
    packed_df.unpersist()


def test_empty_input_returns_no_sequences(frame):
    assert (
        assemble_sequences(
            pack_chunks(chunk_documents(frame(DOCS_SCHEMA, []), BYTE_BPE), 0)
        ).count()
        == 0
    )


@pytest.mark.parametrize("size", [0, 1, 63, 64, 448, 511, 512, 513, 70_000])
def test_addressable_codes_support_random_access(size):
    rng = np.random.default_rng(size)
    values = (rng.integers(2**32, size=size) >> rng.integers(33, size=size)).astype(
        "<u4"
    )
    codes = addressable.AddressableCodes(
        np.frombuffer(addressable.encode(values), "<i8")
    )
    positions = rng.permutation(size)
    assert codes.take(positions).tolist() == values[positions].tolist()
    assert codes.between(0, len(codes)).tolist() == values.tolist()
    with pytest.raises(IndexError):
        codes.take([size])


def test_small_values_are_encoded_compactly():
    values = np.array([3] * 9900 + [50_000] * 100, "<u4")
    assert len(addressable.encode(values)) * 8 < 4 * len(values)


def test_token_files_support_full_scan_and_random_access(spark, frame, tmp_path):
    writer = Writer(3)
    texts = [
        *EDGE_CASE_TEXTS,
        writer.text(5000),
        *(writer.text(writer.randrange(50)) for _ in range(200)),
    ]
    doc_ids = [-(2**63), 2**63 - 1, *writer.sample(range(-999, 999), 206)]
    texts = dict(zip(doc_ids, texts, strict=True))
    docs = frame(DOCS_SCHEMA, [*texts.items()] * 2 + [(None, "no id")]).withColumn(
        "file", lit(1)
    )
    write_token_files(docs, str(tmp_path), WORD_BPE, text_per_segment=4000)

    actual = collect_by_id(read_token_files(spark, str(tmp_path)))
    start = 0
    assert actual.keys() == texts.keys()
    for doc_id in sorted(texts):
        row = actual[doc_id]
        token_ids = encode_text(texts[doc_id], WORD_BPE)
        assert (row["start"], row["n_tokens"], unpack_token_ids(row["ids"])) == (
            start,
            len(token_ids),
            token_ids,
        )
        start += len(token_ids)

    corpus_tokens = [
        token
        for doc_id in sorted(texts)
        for token in encode_text(texts[doc_id], WORD_BPE)
    ]
    index = spark.read.parquet(f"{tmp_path}/index").collect()
    files = [
        TokenFile(np.memmap(tmp_path / "tokens" / entry.file, mode="r"))
        for entry in index
    ]
    assert 1 < len(files) < sum(len(file.segments) for file in files)
    for entry, file in zip(index, files):
        positions, last_doc_id = (
            writer.sample(range(entry.n_tokens), 50),
            entry.last_doc_id,
        )
        assert [file[pos] for pos in positions] == [
            corpus_tokens[entry.start + pos] for pos in positions
        ]
        assert file.document(last_doc_id).tolist() == encode_text(
            texts[last_doc_id], WORD_BPE
        )


def test_empty_corpus_round_trip(spark, frame, tmp_path):
    write_token_files(frame(DOCS_SCHEMA, []), str(tmp_path), WORD_BPE)
    assert read_token_files(spark, str(tmp_path)).count() == 0
