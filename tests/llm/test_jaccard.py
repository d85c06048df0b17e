import numpy as np
import pytest
from pyspark.sql.functions import lit

from loadmark.llm.arrays import RaggedArray
from loadmark.llm.components import connected_components
from loadmark.llm.jaccard import JaccardJoin
from loadmark.llm.tiles import build_bitmaps, overlap_upper_bounds, find_similar_sets
from loadmark.sources.storage import WorkFolder
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    Writer,
    collect_by_id,
    compute_brute_force_jaccard,
)
from tests.support import to_multiset, collect_row_multiset


def build_corpus():
    """Build a corpus with near-threshold clusters, a similarity chain, shared boilerplate, duplicates and edge cases."""
    writer = Writer(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "one two", "ONE\ntwo", "one two three"]
    for size in (9, 20, 64, 70, 130, 260):
        base_text = writer.text(size)
        texts += [
            writer.edited(base_text, writer.randrange(1 + size // 25))
            for _ in range(25)
        ]
    chain_words = writer.words(400)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    boilerplate = writer.text(90)
    texts += [
        f"{boilerplate} {writer.text(suffix_length)}" for suffix_length in range(40)
    ]
    texts += [writer.text(30, vocabulary=2) for _ in range(20)]
    long_text = writer.text(30_000)
    texts += [long_text, writer.edited(long_text, 300), long_text[:120_000]]
    # Boundary cases: 8 of 10 shared shingles exactly meets the threshold, while 7 of 9 is below it.
    for count in (14, 13):
        words = writer.words(count)
        texts += [" ".join(words), " ".join(words[:-2])]
    writer.shuffle(texts)
    return {3 * i - 50: text for i, text in enumerate(texts)}


@pytest.mark.parametrize("chunk_sets", [512, 3])
def test_components_match_brute_force(frame, as_if_large, chunk_sets):
    texts = build_corpus()
    sets, _, component_ids = compute_brute_force_jaccard(texts)
    components_df = JaccardJoin(chunk_sets=chunk_sets).components(
        frame(DOCS_SCHEMA, list(texts.items()))
    )
    assert collect_row_multiset(components_df) == to_multiset(
        *((node, len(sets[node]), component_ids[node]) for node in texts)
    )


def test_pairs_returns_all_edges_between_distinct_sets(frame):
    texts = build_corpus()
    sets, edges, _ = compute_brute_force_jaccard(texts)
    canonical_ids = {
        node: min(other for other in sets if sets[other] == shingles)
        for node, shingles in sets.items()
    }
    pairs_df, classes_df = JaccardJoin(chunk_sets=7).pairs(
        frame(DOCS_SCHEMA, list(texts.items()))
    )
    canonical_edges = [
        (*pair, n)
        for pair, n in edges.items()
        if all(canonical_ids[i] == i for i in pair)
    ]
    assert collect_row_multiset(pairs_df) == to_multiset(*canonical_edges)
    expected = [(node, canonical_ids[node] if sets[node] else node) for node in texts]
    assert collect_row_multiset(classes_df, "doc_id", "class_id") == to_multiset(
        *expected
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of input sets for each comparison pass."""
    original_compare = JaccardJoin._compare
    counts = []

    def compare_spy(join, cells, sets):
        counts.append(cells.count())
        return original_compare(join, cells, sets)

    monkeypatch.setattr(JaccardJoin, "_compare", compare_spy)
    return counts


def test_near_duplicate_concatenated_documents_are_compared_once(frame, compared):
    writer = Writer(4)
    short_texts = [writer.text(40) for _ in range(200)]
    texts = short_texts + [" ".join([*short_texts, writer.text(10)]) for _ in range(3)]
    components_df = JaccardJoin().components(frame(DOCS_SCHEMA, list(enumerate(texts))))
    expected = [(node, min(node, len(short_texts))) for node in range(len(texts))]
    assert collect_row_multiset(components_df, "doc_id", "component_id") == to_multiset(
        *expected
    )
    assert compared == [3]


@pytest.mark.parametrize("has_bare_template", [False, True])
def test_avoids_pairwise_comparison_of_templated_pages(
    frame, compared, has_bare_template
):
    writer = Writer(3)
    # Jaccard similarity is 0.74 between any two pages and 0.85 between a page and the bare template.
    template = writer.text(89)
    pages = [f"{template} {writer.text(15)}" for _ in range(600)] + [
        template
    ] * has_bare_template
    components_df = JaccardJoin(chunk_sets=8).components(
        frame(DOCS_SCHEMA, list(enumerate(pages)))
    )
    expected = [(node, 0 if has_bare_template else node) for node in range(len(pages))]
    assert collect_row_multiset(components_df, "doc_id", "component_id") == to_multiset(
        *expected
    )
    assert sum(compared) <= (4 * len(pages) if has_bare_template else 0)


def test_keeps_one_document_per_component_and_preserves_columns(frame):
    rows = [
        (2, "a b c"),
        (2, "a b c"),
        (1, "A  b c"),
        (None, "x"),
        (3, None),
        (4, None),
        (4, "z"),
    ]
    docs = frame(DOCS_SCHEMA, rows).select(
        lit("kept").alias("component_id"), "*", lit(7).alias("row")
    )
    deduped_df = JaccardJoin().drop_near_duplicates(docs)
    assert collect_row_multiset(deduped_df) == to_multiset(
        ("kept", 1, "A  b c", 7), ("kept", 3, None, 7), ("kept", 4, "z", 7)
    )


def test_empty_input_returns_no_components(frame):
    assert collect_by_id(JaccardJoin().components(frame(DOCS_SCHEMA, []))) == {}


@pytest.mark.parametrize("words", [1, 4, 16])
def test_bitmap_bounds_never_underestimate_overlap(words):
    rng = np.random.default_rng(words)
    pool = rng.integers(-(2**63), 2**63, 300)
    rows = [np.sort(rng.choice(pool, size, replace=False)) for size in range(1, 260, 7)]
    sets = RaggedArray.of_rows(rows)
    signatures = build_bitmaps(sets, words)
    for row, signature in zip(rows, signatures):
        bounds = overlap_upper_bounds(signature, signatures, len(row) + sets.lengths)
        assert all(bounds >= [len(np.intersect1d(row, other)) for other in rows])


def test_near_duplicate_cluster_yields_only_spanning_tree_edges():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 400)
    sets = RaggedArray.of_rows(
        [np.sort(np.append(hashes[:100], unique_hash)) for unique_hash in hashes[100:]]
    )
    edges = find_similar_sets(
        sets, 80, np.ones(300, bool), np.arange(300), spanning=True
    )
    assert len(list(edges)) == 299


def test_long_path_and_star_graph_form_two_components(spark, frame):
    path = list(range(1, 41))
    Writer(2).shuffle(path)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (900, n) for n in (70, 80)
    ]
    with WorkFolder(spark, "graph") as work_dir:
        actual = collect_row_multiset(
            connected_components(frame("node long, parent long", edges), work_dir)
        )
    assert actual == to_multiset(
        *((node, 1) for node in range(2, 41)), (80, 70), (900, 70)
    )
