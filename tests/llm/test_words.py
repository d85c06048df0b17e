import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loadmark.llm.arrays import RaggedArray
from loadmark.llm.tasks import slice_text_batches
from loadmark.llm.words import (
    WORD_PUNCT_BYTE_CLASSES,
    shingle_hashes,
    token_spans,
    word_hashes,
)
from tests.llm.support import shingles_of, split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbé\x00 \n\x0b ", max_size=40), max_size=6
)


def assert_one_to_one_mapping(hashed_rows, raw_rows):
    assert [len(row) for row in hashed_rows] == [len(row) for row in raw_rows]
    pairs = set(
        zip(hashed_rows.values.tolist(), (item for row in raw_rows for item in row))
    )
    assert (
        len(pairs)
        == len({hash_value for hash_value, _ in pairs})
        == len({item for _, item in pairs})
    )


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_hashes_map_one_to_one_to_words_and_shingles(texts):
    column = pa.array(["cut off", *texts], pa.string())[1:]
    assert_one_to_one_mapping(
        word_hashes(column), [split_words(text) for text in texts]
    )
    assert_one_to_one_mapping(
        shingle_hashes(column), [shingles_of(text) for text in texts]
    )


def test_long_word_hashes_depend_on_every_byte_and_block_order():
    words = ["a" * 8 + "b" * 8, "b" * 8 + "a" * 8]
    words += ["x" * n + "y" + "x" * (40 - n) for n in range(41)]
    assert len(set(word_hashes(pa.array(words)).values)) == len(words)


def test_punctuation_runs_can_be_separate_tokens():
    text = "Wait... né!! x"
    starts, stops = token_spans(
        RaggedArray.of_texts(pa.array([text])), WORD_PUNCT_BYTE_CLASSES
    )
    tokens = [
        text.encode()[start:stop].decode()
        for start, stop in zip(starts.values, stops.values)
    ]
    assert tokens == ["Wait", "...", "né", "!!", "x"]


def test_batch_slices_are_size_bounded_without_splitting_texts():
    batch = pa.record_batch([pa.array(["aa", None, "bb", "c" * 9, "d"])], ["text"])
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_text_batches([batch, batch[:0]], 4)
    ]
    assert slices == [["aa", None, "bb"], ["c" * 9], ["d"]]
