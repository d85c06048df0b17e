"""Synthetic texts and reference implementations for testing the operators."""

import os
import random
import re
import string
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from loadmark.llm.tokens import TOKENIZER_DIR_ENV_VAR

DOCS_SCHEMA = "doc_id long, text string"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Null, empty and blank texts, whitespace other than spaces, and characters of up to four bytes.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One\x0bTWO\x0c",
    "Ärger ärger x \U0001f600",
    "a\x00b a",
]


def lowercase_ascii(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def shingles_of(text, width=5):
    words = split_words(text)
    return [
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]


def compute_brute_force_jaccard(texts):
    """Return the shingle sets, near-duplicate pair overlaps and connected component IDs."""
    shingles = {doc_id: set(shingles_of(text)) for doc_id, text in texts.items()}
    edges, components = {}, {doc_id: doc_id for doc_id in shingles}
    for low_id, high_id in combinations(sorted(shingles), 2):
        overlap = len(shingles[low_id] & shingles[high_id])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[low_id]) + len(shingles[high_id]) - overlap
        ):
            edges[high_id, low_id] = overlap
            new_root, old_root = sorted([components[low_id], components[high_id]])
            components = {
                node: new_root if root == old_root else root
                for node, root in components.items()
            }
    return shingles, edges, components


@cache
def tokenizer(file):
    return Tokenizer.from_file(os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], file))


def encode_text(text, vocabulary):
    encoded = tokenizer(vocabulary.file).encode(text or "", add_special_tokens=False)
    return [*encoded.ids, vocabulary.end_id]


class Writer(random.Random):
    """A seeded random text generator."""

    def words(self, count, vocabulary=100_000):
        return [f"w{self.randrange(vocabulary)}" for _ in range(count)]

    def text(self, count, vocabulary=100_000):
        return " ".join(self.words(count, vocabulary))

    def edited(self, text, num_edits):
        """Return the text with words randomly replaced, deleted or inserted."""
        words = text.split()
        for _ in range(num_edits):
            index = self.randrange(len(words))
            words[index : index + self.randrange(2)] = self.words(self.randrange(2))
        return " ".join(words)


def collect_by_id(df, key="doc_id"):
    """Collect rows into a dict keyed by ID, asserting that the IDs are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
