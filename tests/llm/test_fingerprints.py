import math
import re
from collections import Counter

from pyspark.sql.functions import col, lit, xxhash64

from loadmark.llm.fingerprints import SEPARATOR, IMatch, fingerprint_similarity
from tests.llm.support import DOCS_SCHEMA, Writer, collect_by_id
from tests.support import to_multiset, get_query_plan, collect_row_multiset


def test_hashes_match_iff_lexicon_terms_match(frame):
    writer = Writer(1)
    texts = [f"The {writer.text(40, 400)}, only{n}." for n in range(60)]
    texts += [
        texts[0].upper(),
        " ".join(reversed(texts[1].split())) + " typo",
        texts[2] * 3000,
    ]
    texts += [f"{text} w{n}" for n, text in enumerate(texts[:20])]
    imatch = IMatch(math.log(2), math.log(30))
    docs = frame(DOCS_SCHEMA, list(enumerate(texts)))
    lexicon = imatch.lexicon(docs)
    actual = collect_by_id(imatch.fingerprint(docs, lexicon))

    term_sets = [frozenset(re.findall(r"\w+", text.lower())) for text in texts]
    doc_freqs = Counter(term for doc_terms in term_sets for term in doc_terms)
    words_df = frame("word string", [(term,) for term in doc_freqs])
    words_df = words_df.withColumn("term", xxhash64("word"))
    codes = dict(
        collect_row_multiset(words_df.join(lexicon, "term"), "word", "code").keys()
    )
    assert codes.keys() == {
        term for term, n in doc_freqs.items() if 2 <= len(texts) / n <= 30
    }
    for subset in range(imatch.subsets):
        subset_terms = {term for term, code in codes.items() if code >> subset & 1}
        expected_size = len(codes) * imatch.thinning**subset
        assert abs(len(subset_terms) - expected_size) <= 4 * math.sqrt(expected_size)
        hashes = [
            actual[n]["fingerprint"].split(SEPARATOR)[subset] for n in range(len(texts))
        ]
        matched_terms = [doc_terms & subset_terms for doc_terms in term_sets]
        assert (
            len(set(zip(hashes, matched_terms)))
            == len(set(hashes))
            == len(set(matched_terms))
        )
        assert [bool(digest) for digest in hashes] == [
            bool(terms) for terms in matched_terms
        ]


def test_distinguishes_texts_with_few_lexicon_terms_and_preserves_columns(frame):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Rare"),
        (4, "Rare"),
        (None, "rare"),
        (5, "other"),
    ]
    extra_columns = {
        "term": lit("t"),
        "row": lit(None).cast("int"),
        "fingerprint": lit("old"),
    }
    docs = frame(DOCS_SCHEMA, rows).withColumns(extra_columns)
    fingerprints_df = IMatch().fingerprint(docs, IMatch().lexicon(docs))
    actual = {
        doc_id: row.pop("fingerprint")
        for doc_id, row in collect_by_id(fingerprints_df).items()
    }
    assert actual[1] == actual[2] == actual[3] and actual[4] == actual[None]
    assert len(set(actual.values())) == 3
    assert collect_row_multiset(fingerprints_df, "term", "row") == {("t", None): 6}
    assert "Python" not in get_query_plan(fingerprints_df)


def test_tolerates_typo_when_duplicates_make_terms_too_frequent_for_lexicon(frame):
    writer = Writer(2)
    base_text = writer.text(80)
    other_text = writer.text(80)
    texts = [
        f"{base_text} typo",
        *[base_text, other_text] * 20,
        *(writer.text(40) for _ in range(20)),
    ]
    docs = frame(DOCS_SCHEMA, list(enumerate(texts)))
    actual = collect_by_id(IMatch().fingerprint(docs, IMatch().lexicon(docs)))
    pairs = [(n, actual[1]["fingerprint"], actual[n]["fingerprint"]) for n in (0, 2, 3)]
    pairs_df = frame("doc_id long, one string, other string", pairs)
    similarity = dict(
        collect_row_multiset(
            pairs_df, "doc_id", fingerprint_similarity(col("one"), col("other"))
        ).keys()
    )
    assert 0.5 < similarity[0] < 1 and similarity[2] == 0 and similarity[3] == 1


def test_similarity_is_fraction_of_non_empty_hashes_that_match(frame):
    pairs = [("A:B::C:", "A:X:::"), ("A:::", "A:::"), ("A:::", "B:::")]
    pairs_df = frame("one string, other string", pairs)
    assert collect_row_multiset(
        pairs_df, fingerprint_similarity(col("one"), col("other"))
    ) == to_multiset((1 / 3,), (1.0,), (0.0,))


def test_empty_input_returns_no_fingerprints(frame):
    docs = frame(DOCS_SCHEMA, [])
    assert IMatch().fingerprint(docs, IMatch().lexicon(docs)).count() == 0
