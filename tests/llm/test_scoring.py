import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from loadmark.llm.scoring import score_documents
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    Writer,
    collect_by_id,
    lowercase_ascii,
    split_words,
)


class SequentialContextTreeWeighting:
    """Reference implementation of the original context-tree weighting algorithm, updating nodes bit by bit."""

    def __init__(self, depth):
        self.depth = depth
        # Each node stores [zero count, one count, log ratio of its probability to its children's].
        self.nodes = defaultdict(lambda: [0, 0, 0.0])

    def log10_probability(self, text, learn):
        data = b"\xff" * self.depth + lowercase_ascii(text).encode() + b"\xff"
        log_prob = 0.0
        for pos in range(self.depth, len(data)):
            bits = f"{data[pos]:08b}"
            for bit_index in range(8):
                path = [
                    (data[pos - n : pos], bits[:bit_index])
                    for n in range(self.depth, -1, -1)
                ]
                log_prob += math.log10(self._predict(path, int(bits[bit_index]), learn))
        return log_prob

    def _predict(self, path, bit, learn):
        weighted_prob = None
        for node in map(self.nodes.__getitem__, path):
            node_prob = (node[bit] + 0.5) / (node[0] + node[1] + 1)
            child_prob = node_prob if weighted_prob is None else weighted_prob
            weight = 0.5 + 0.5 * math.tanh(node[2] / 2)
            weighted_prob = weight * node_prob + (1 - weight) * child_prob
            if learn:
                node[bit] += 1
                node[2] += math.log(node_prob / child_prob)
        return weighted_prob


@pytest.mark.parametrize(("depth", "max_frequent"), [(4, 1 << 22), (2, 30)])
def test_scores_match_sequential_reference(frame, depth, max_frequent):
    writer = Writer(1)
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS * 2, *(writer.text(n, 12) for n in (5, 9, 30, 40, 400))]
        )
    )
    rows = [*texts.items(), (4, texts[4]), (None, "no id")]
    docs = frame(DOCS_SCHEMA, rows).withColumns(
        {"score": lit(0), "held_out": lit("old")}
    )
    actual = collect_by_id(
        score_documents(docs, col("doc_id") % 3 == 2, depth, max_frequent)
    )

    reference_model = SequentialContextTreeWeighting(depth)
    token_counts = Counter()
    for text in (text for doc_id, text in texts.items() if doc_id % 3 != 2):
        reference_model.log10_probability(text, learn=True)
        token_counts.update([*split_words(text), None])
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        row, tokens = actual[doc_id], [*split_words(text), None]
        base_score = sum(
            math.log10(
                (token_counts[t] + 1) / (token_counts.total() + len(token_counts) + 1)
            )
            for t in tokens
        )
        assert row["score"] == pytest.approx(
            reference_model.log10_probability(text, learn=False), rel=1e-8
        )
        assert row["base_score"] == pytest.approx(base_score, rel=1e-12)
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(t in token_counts for t in tokens),
        )
        assert (row["held_out"], row["train_tokens"]) == (
            doc_id % 3 == 2,
            token_counts.total(),
        )


def test_untrained_model_scores_long_text_at_eight_bits_per_byte(frame):
    text = Writer(2).text(120_000, 50)
    (row,) = collect_by_id(
        score_documents(frame(DOCS_SCHEMA, [(1, text)]), lit(True))
    ).values()
    assert (row["n_bytes"], row["n_known"], row["base_score"]) == (len(text) + 1, 0, 0)
    assert row["bits_per_byte"] == pytest.approx(8)


def test_empty_input_returns_no_scores(frame):
    assert collect_by_id(score_documents(frame(DOCS_SCHEMA, []))) == {}
