import zlib

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import corpus_pipeline
from loadmark.llm.packing import assemble_sequences
from loadmark.llm.queries import BYTE_BPE
from loadmark.session import materialize
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    Writer,
    collect_by_id,
    encode_text,
)
from tests.support import make_arrow_table, collect_row_multiset, write_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int"


def test_each_stage_produces_expected_output(spark, frame, tmp_path):
    writer = Writer(1)
    texts = {n: writer.text(120, 300) for n in range(100)}
    # Add deliberately corrupted texts, an exact duplicate, a near duplicate and a duplicated passage.
    texts |= {n: writer.text(120, 300).replace(" ", "### ") for n in range(100, 150)}
    unique_text = writer.text(70, 300)
    duplicate_passage = " ".join(texts[3].split()[:55])
    texts |= {
        150: texts[1],
        151: f"{texts[2]} w1",
        152: f"{duplicate_passage} {unique_text}",
    }
    rows = [
        (n, text, None, "rare" if n % 4 else None, len(text))
        for n, text in texts.items()
    ]
    write_rows(
        tmp_path / "labels.parquet",
        LABELS_SCHEMA,
        [(n, int(n < 100)) for n in range(0, 150, 2)],
    )

    results = [
        frame(DOCUMENTS_SCHEMA, rows).withColumns({"spans": lit(1), "row": lit("x")})
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    docs, filtered_df, deduped_df, trimmed_df, mixed_df, packed_df = results

    assert {tuple(result.dtypes) for result in results[:-1]} == {tuple(docs.dtypes)}
    assert collect_by_id(filtered_df).keys() == {*range(100), 150, 151, 152}
    assert collect_by_id(deduped_df).keys() == {*range(100), 152}
    trimmed_row = collect_by_id(deduped_df)[152] | {
        "text": unique_text,
        "n_chars": len(unique_text),
    }
    assert collect_by_id(trimmed_df) == collect_by_id(deduped_df) | {152: trimmed_row}
    source_counts = collect_row_multiset(mixed_df, "source")
    assert abs(source_counts[(None,)] - 2 * source_counts[("rare",)]) <= 3
    assert collect_row_multiset(
        packed_df.filter("piece = 0"), "doc_id"
    ) == collect_row_multiset(mixed_df, "doc_id")


def test_packing_stage_output_reconstructs_sequences(spark, frame, tmp_path):
    writer = Writer(2)
    texts = dict(enumerate([writer.text(900), writer.text(30), writer.text(5), None]))
    docs = frame(DOCS_SCHEMA, [*texts.items(), (1, texts[1])])
    packed_df = materialize(
        corpus_pipeline.pack_into_sequences(spark, docs, str(tmp_path))
    )

    token_ids = {
        doc_id: np.array(encode_text(text, BYTE_BPE), "<u4")
        for doc_id, text in texts.items()
    }
    expected = {}
    for chunk in packed_df.orderBy("offset").collect():
        chunk_bytes = token_ids[chunk.doc_id][
            chunk.start : chunk.start + chunk.length
        ].tobytes()
        assert chunk.ids_crc32 == zlib.crc32(chunk_bytes)
        expected[chunk.sequence_id] = expected.get(chunk.sequence_id, b"") + chunk_bytes
    sequences = collect_by_id(assemble_sequences(packed_df), "sequence_id")
    assert {
        sequence_id: row["ids"] for sequence_id, row in sequences.items()
    } == expected
    assert sum(map(len, expected.values())) == sum(
        token_ids[doc_id].nbytes for doc_id in [*texts, 1]
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    rows = [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    write_rows(
        tmp_path / "documents.parquet",
        DOCUMENTS_SCHEMA,
        [*rows, *rows, (None, "x", "", "", 1)],
    )
    write_rows(tmp_path / "labels.parquet", LABELS_SCHEMA, [(3, None)])
    assert collect_by_id(corpus_pipeline.run(spark, str(tmp_path))).keys() == {
        3,
        4,
        5,
        6,
    }


def test_pipeline_handles_empty_tables(spark, tmp_path):
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, []), tmp_path / "documents.parquet"
    )
    pq.write_table(make_arrow_table(LABELS_SCHEMA, []), tmp_path / "labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
