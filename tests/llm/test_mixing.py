from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit

from loadmark.llm.mixing import mix_sources
from loadmark.llm.queries import build_round_robin_mix
from tests.llm.support import EDGE_CASE_TEXTS, Writer, collect_by_id, split_words
from tests.support import get_query_plan, collect_row_multiset

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_source_allocations_are_within_half_a_document_of_target(frame):
    writer = Writer(1)
    doc_counts = {"B": 300, "a": 60, "b": 2, "é": 60, "\U0001f600": 9, None: 80}
    pairs = [
        (s, writer.text(writer.randrange(1, 40)))
        for s, n in doc_counts.items()
        for _ in range(n)
    ]
    rows = [
        (n, *pair)
        for n, pair in enumerate(pairs + [("a", text) for text in EDGE_CASE_TEXTS])
    ]
    docs = frame(DOCUMENTS_SCHEMA, [*rows, rows[0], (None, "a", "no id")])
    docs = docs.withColumns({"size": lit("big"), "row": lit(0), "copies": lit(-1)})
    mix = build_round_robin_mix(docs)
    allocation = collect_by_id(mix.allocation)

    source_sizes = Counter()
    for _, source, text in rows:
        source_sizes[source] += len(split_words(text))
    # The weights are 1, 2, 3, 1, 2, 3, and the two small sources are capped at three times their size.
    targets = {source: 3 * source_sizes[source] for source in ("b", "\U0001f600")}
    words_per_weight = (source_sizes.total() - sum(targets.values())) / 7
    targets |= {
        "B": words_per_weight,
        "a": 2 * words_per_weight,
        "é": words_per_weight,
        None: 3 * words_per_weight,
    }

    assert {i: row["size"] for i, row in allocation.items()} == {
        i: len(split_words(t)) for i, _, t in rows
    }
    for source, target in targets.items():
        source_rows = [row for row in allocation.values() if row["source"] == source]
        assert {row["source_size"] for row in source_rows} == {source_sizes[source]}
        assert [row["target"] for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= 20
        min_copies = int(target / source_sizes[source])
        assert {row["copies"] for row in source_rows if row["size"]} <= {
            min_copies,
            min(min_copies + 1, 3),
        }

    assert mix.documents.columns == docs.columns
    copies = {(*row, "big", 0, -1): allocation[row[0]]["copies"] for row in rows}
    assert collect_row_multiset(mix.documents) == +Counter(copies)
    assert (
        collect_by_id(build_round_robin_mix(docs.repartition(7)).allocation)
        == allocation
    )
    assert "Python" not in get_query_plan(
        mix.documents
    ) and "Arrow" not in get_query_plan(mix.documents)


def test_sampling_rates_match_inclusion_probabilities(spark, frame):
    docs = spark.range(6000).select(
        col("id").alias("doc_id"),
        lit("web").alias("source"),
        lit("two words").alias("text"),
    )
    preference = (col("doc_id") % 2).cast("double")
    mix = mix_sources(
        docs, frame(WEIGHTS_SCHEMA, [("web", 1.0)]), share=1.4, preference=preference
    )
    sampling_rates = sorted(
        mix.allocation.groupBy("inclusion").agg(avg("copies") - 1).collect()
    )
    assert [row[0] for row in sampling_rates] == pytest.approx([0.28, 0.52])
    assert [row[1] for row in sampling_rates] == pytest.approx([0.28, 0.52], abs=0.02)
    assert mix.documents.count() == 8400


def test_excludes_unweighted_sources_and_caps_upsampling(frame):
    docs = frame(DOCUMENTS_SCHEMA, [(1, "small", "a b"), (2, "other", "x " * 100_000)])
    mix = mix_sources(docs, frame(WEIGHTS_SCHEMA, [("small", 1.0), ("absent", 5.0)]))
    assert dict(collect_row_multiset(mix.allocation, "doc_id", "taken").keys()) == {
        1: 6,
        2: 0,
    }


def test_empty_input_returns_empty_mix(frame):
    mix = build_round_robin_mix(frame(DOCUMENTS_SCHEMA, []))
    assert mix.allocation.count() == mix.documents.count() == 0
