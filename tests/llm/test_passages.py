import numpy as np
import pytest
from pyspark.sql.functions import col, inline, lit

from loadmark.llm import corpus
from loadmark.llm.arrays import RaggedArray
from loadmark.llm.passages import PassageDedup, _find_overlaps
from loadmark.llm.windows import compact_windows, token_ranks
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    Writer,
    collect_by_id,
    shingles_of,
    split_words,
)
from tests.support import to_multiset, overridden, get_query_plan, collect_row_multiset


@pytest.mark.parametrize("vocabulary", [1, 3, 10_000])
def test_compact_windows_cover_each_passage_once_with_its_min_hash(vocabulary):
    rng = np.random.default_rng(vocabulary)
    rows = [rng.integers(vocabulary, size=size) for size in (0, 7, 8, 9, 0, 600, 30)]
    windows = compact_windows(RaggedArray.of_rows(rows), 8, function=2)
    actual = [
        (row_index, pos, min_hash)
        for row_index, min_hash, start, stop in zip(*windows)
        for pos in range(start, stop)
    ]
    assert sorted(actual) == [
        (row_index, pos, token_ranks(row[pos : pos + 8], 2).min())
        for row_index, row in enumerate(rows)
        for pos in range(len(row) - 7)
    ]
    assert len(windows.row) < 0.3 * len(actual)


def test_keeps_first_occurrence_and_removes_only_duplicate_passages(frame):
    writer = Writer(1)
    passage = writer.text(60)
    short_passage = writer.text(40)
    unique_texts = [writer.text(70) for _ in range(8)]
    near_duplicate = passage.replace(passage.split()[30], "changed")
    texts = {
        -1: f"{unique_texts[0]} {passage} {short_passage}",
        2: f"Ä {unique_texts[1]}\n{passage.upper()}\n\n{unique_texts[2]} ü",
        3: f"{unique_texts[3]} {near_duplicate}",
        4: f"{unique_texts[4]} {short_passage} {unique_texts[5]}",
        5: f"{unique_texts[6]} {unique_texts[6]}",
        6: passage,
        **dict(enumerate(EDGE_CASE_TEXTS * 2, start=10)),
    }
    rows = [*texts.items(), (6, passage), (None, passage)]
    docs = frame(DOCS_SCHEMA, rows).withColumns({"spans": lit("old"), "start": lit(1)})
    actual = collect_by_id(PassageDedup().remove(docs))

    trimmed_texts = {
        2: f"Ä {unique_texts[1]}\n{unique_texts[2]} ü",
        3: f"{unique_texts[3]} ",
        6: "",
    }
    assert {
        doc_id: row["text"] for doc_id, row in actual.items()
    } == texts | trimmed_texts
    removed_words = {
        doc_id: row["removed_words"] for doc_id, row in actual.items() if row["spans"]
    }
    assert removed_words == {2: 60, 3: 60, 6: 60}
    assert actual[2]["spans"] == [{"start": 71, "stop": 131}] and actual[2][
        "source_ids"
    ] == [-1]
    assert {row["start"] for row in actual.values()} == {1}


def test_finds_all_exact_duplicates_without_flagging_dissimilar_text(
    frame, monkeypatch
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 0)
    writer = Writer(2)
    shared_words = writer.words(400)
    # The earliest documents cover every shingle of shared_words, but none contains a full passage of it.
    texts = [
        " ".join(shared_words[start : start + 30] + writer.words(30))
        for start in range(0, 400, 20)
    ]
    for _ in range(40):
        start, size = writer.randrange(330), writer.choice([44, 49, 50, 51, 70])
        texts.append(
            " ".join(
                writer.words(writer.randrange(60)) + shared_words[start : start + size]
            )
        )
    long_text = writer.text(20_000)
    texts += [long_text, writer.edited(long_text, 300), "x " * 3000, "y " + "x " * 50]
    actual = collect_by_id(
        PassageDedup().repeats(frame(DOCS_SCHEMA, list(enumerate(texts))))
    )

    seen_passages = set()
    for doc_id, text in enumerate(texts):
        passages = shingles_of(text, 50) if len(split_words(text)) >= 50 else []
        exact_positions = {
            start + n
            for start, passage in enumerate(passages)
            if passage in seen_passages
            for n in range(50)
        }
        seen_passages.update(passages)
        row = actual.get(doc_id, {"spans": [], "source_ids": []})
        flagged_positions = {
            pos for span in row["spans"] for pos in range(span["start"], span["stop"])
        }
        similar_positions = set()
        for source_id in row["source_ids"]:
            source_shingles = set(shingles_of(texts[source_id]))
            in_source = [shingle in source_shingles for shingle in shingles_of(text)]
            match_counts = np.convolve(in_source, np.ones(46), "valid")
            similar_positions.update(
                start + n
                for start in np.flatnonzero(match_counts >= 41)
                for n in range(50)
            )
            assert source_id < doc_id
        assert exact_positions <= flagged_positions <= similar_positions
    assert len(actual) > 10


def find_duplicate_positions_brute_force(texts):
    """Return the (doc_id, word position) pairs to remove by comparing every passage with every earlier text."""
    positions, sources = set(), []
    for doc_id, shingles in enumerate(map(shingles_of, texts)):
        for source in (
            candidate for candidate in sources if not candidate.isdisjoint(shingles)
        ):
            in_source = np.array([shingle in source for shingle in shingles])
            for start in range(len(in_source) - 45):
                if (
                    len(
                        matches := start + np.flatnonzero(in_source[start : start + 46])
                    )
                    >= 41
                ):
                    positions.update(
                        (doc_id, pos) for pos in range(matches[0], matches[-1] + 5)
                    )
        sources.append(set(shingles))
    return positions


def find_duplicate_positions(dedup, frame, texts):
    duplicates_df = dedup.repeats(frame(DOCS_SCHEMA, list(enumerate(texts))))
    spans = duplicates_df.select("doc_id", inline("spans")).collect()
    return {
        (doc_id, pos) for doc_id, start, stop in spans for pos in range(start, stop)
    }


def test_earlier_fragments_do_not_mask_near_duplicates(frame):
    writer, texts = Writer(4), []
    for _ in range(300):
        words = writer.words(60)
        start = writer.randrange(21)
        variants = (
            words[start : start + 40],
            words,
            [*words[:30], "changed", *words[31:]],
        )
        texts += [
            " ".join(writer.words(30) + variant + writer.words(30))
            for variant in variants
        ]
    positions = find_duplicate_positions(PassageDedup(), frame, texts)
    assert len({doc_id for doc_id, _ in positions}) == 300
    assert positions == find_duplicate_positions_brute_force(texts)


@pytest.mark.parametrize(
    "settings", [{}, {"bucket_bytes": 4000, "functions": 1, "votes": 1}]
)
def test_duplicate_positions_match_brute_force(frame, settings):
    writer = Writer(5)
    shared_words = writer.words(200)
    # Each shingle of shared_words occurs in many documents before any contains a full passage of it.
    texts = [
        " ".join(shared_words[start : start + 40] + writer.words(20))
        for start in range(0, 200, 2)
    ]
    for _ in range(60):
        start, size = writer.randrange(130), writer.choice([44, 45, 47, 50, 55, 70])
        quote = writer.edited(
            " ".join(shared_words[start : start + size]), writer.randrange(3)
        )
        texts.append(
            f"{writer.text(writer.randrange(9), 3)} {quote} {writer.text(size % 7, 3)}"
        )
    # Add sources that are shorter than a passage or contain its shingles in a different order.
    short_words = writer.words(45)
    passage_words = writer.words(50)
    texts += map(
        " ".join,
        [
            short_words,
            short_words + writer.words(5),
            passage_words[21:] + passage_words[:25],
            passage_words,
        ],
    )
    texts += ["x " * 5, "x " * 49, "x " * 80]
    assert find_duplicate_positions(
        PassageDedup(**settings), frame, texts
    ) == find_duplicate_positions_brute_force(texts)


def test_long_frequently_quoted_source_is_shuffled_once_per_batch(
    spark, frame, uncoalesced, monkeypatch
):
    writer = Writer(3)
    original_verified = PassageDedup._verified
    source_row_counts = []

    def verified_spy(dedup, batches_df):
        source_row_counts.append(batches_df.filter(col("text").isNotNull()).count())
        return original_verified(dedup, batches_df)

    monkeypatch.setattr(PassageDedup, "_verified", verified_spy)
    quote = writer.text(80)
    texts = [f"{writer.text(20_000)} {quote}"] + [
        f"a{n} {quote} b{n}" for n in range(300)
    ]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        duplicates_df = PassageDedup(lot_shingles=5000).repeats(
            frame(DOCS_SCHEMA, list(enumerate(texts)))
        )
    expected = {
        "removed_words": 80,
        "spans": [{"start": 1, "stop": 81}],
        "source_ids": [0],
    }
    assert collect_by_id(duplicates_df) == {
        doc_id: {"doc_id": doc_id, **expected} for doc_id in range(1, 301)
    }
    assert source_row_counts == [5]


@pytest.mark.parametrize("at_least", [1, 2, 3, 4])
def test_finds_exact_overlaps_without_exploding_intervals(frame, at_least):
    rng = np.random.default_rng(at_least)
    depth = np.zeros((30, 50), int)
    rows = []
    for doc_id, start, size in rng.integers([0, 0, 1], [30, 40, 9], (500, 3)).tolist():
        rows.append((doc_id, start, start + size))
        depth[doc_id, start : start + size] += 1
    ids, boundaries = np.nonzero(
        np.diff(depth >= at_least, prepend=False, append=False)
    )
    overlaps_df = _find_overlaps(
        frame("doc_id long, start int, stop int", rows), ["doc_id"], at_least
    )
    assert collect_row_multiset(overlaps_df) == to_multiset(
        *zip(ids[::2], boundaries[::2], boundaries[1::2])
    )
    assert "Generate" not in get_query_plan(overlaps_df)


def test_empty_input_returns_no_rows(frame):
    assert collect_by_id(PassageDedup().remove(frame(DOCS_SCHEMA, []))) == {}
