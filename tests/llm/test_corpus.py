import pytest
from pyspark.sql.functions import spark_partition_id

from loadmark.llm import corpus
from loadmark.llm.corpus import deduplicate_by_id, filter_by_ids, exclude_ids
from tests.llm.support import DOCS_SCHEMA
from tests.support import to_multiset, collect_row_multiset


@pytest.mark.parametrize("most_rows", [0, corpus.MAX_BROADCAST_ROWS])
def test_filter_and_exclude_split_documents_by_id(
    frame, as_if_large, monkeypatch, most_rows
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", most_rows)
    ids = [None, 63, -(2**63), 1 - 2**63, 2**63 - 2, 2**63 - 1, *range(-130, 130)]
    selected_ids = {-(2**63), 2**63 - 1, -65, -64, -1, 0, 31, 32, 63, 64, 1000}
    docs = frame(DOCS_SCHEMA, [(doc_id, "text") for doc_id in ids]).selectExpr(
        "*", "1 block", "2 bits"
    )
    ids_df = frame("doc_id long", [(doc_id,) for doc_id in (None, 0, *selected_ids)])

    rows = [(doc_id, "text", 1, 2) for doc_id in ids]
    assert collect_row_multiset(filter_by_ids(docs, ids_df)) == to_multiset(
        *(row for row in rows if row[0] in selected_ids)
    )
    assert collect_row_multiset(exclude_ids(docs, ids_df)) == to_multiset(
        *(row for row in rows if row[0] not in selected_ids)
    )


@pytest.mark.parametrize(
    ("step", "join"), [(2, "BroadcastHashJoin"), (64, "SortMergeJoin")]
)
def test_broadcasts_id_bitmaps_only_within_row_limit(
    spark, as_if_large, monkeypatch, capsys, step, join
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 100)
    docs, ids_df = (
        spark.range(0, 3000 * step, stride).toDF("doc_id") for stride in (1, step)
    )
    filtered_df = filter_by_ids(docs, ids_df)
    filtered_df.explain()
    assert join in capsys.readouterr().out
    assert filtered_df.count() == 3000


@pytest.mark.parametrize("step", [1, -1])
def test_deduplication_is_independent_of_row_order(frame, step):
    rows = [
        (1, "a", "x"),
        (1, "b", "de"),
        (1, "b", "en"),
        (2, None, "x"),
        (2, "", None),
    ]
    rows += [(3, None, None), (4, "c", "x"), (4, "c", "x"), (None, "d", "x")]
    docs = frame(f"{DOCS_SCHEMA}, count string", rows[::step]).selectExpr(
        "*", "map(1, 2) AS row"
    )
    actual = collect_row_multiset(deduplicate_by_id(docs), "doc_id", "text", "count")
    assert actual == to_multiset(
        (1, "b", "en"), (2, "", None), (3, None, None), (4, "c", "x")
    )


def test_deduplication_does_not_shuffle_rows_with_unique_ids(spark, as_if_large):
    docs = spark.range(0, 900, 1, 3).selectExpr(
        "greatest(id, 1) AS doc_id", "'text' AS text"
    )
    partitions_df = deduplicate_by_id(docs).select(
        "doc_id", spark_partition_id().alias("task")
    )
    assert partitions_df.count() == 899
    assert collect_row_multiset(partitions_df.filter("doc_id > 1")) == to_multiset(
        *((n, n // 300) for n in range(2, 900))
    )
