import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from loadmark.llm.network import fit_temperature, fit_network
from loadmark.llm.quality import (
    DIMENSIONS,
    learn_word_vectors,
    pool_word_vectors,
    train_quality_model,
)
from loadmark.llm.queries import quality_labels, quality_scores
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, Writer
from tests.support import to_multiset, collect_row_multiset

LABELS_SCHEMA = "doc_id long, label int"


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_dir):
    scores_df = quality_scores(spark, large_dir).where("held_out")
    labeled_pdf = scores_df.join(quality_labels(spark, large_dir), "doc_id").toPandas()
    positives = labeled_pdf[labeled_pdf.label == 1]
    negatives = labeled_pdf[labeled_pdf.label == 0]
    assert positives.predicted.mean() > 0.99 and negatives.predicted.mean() < 0.05
    assert (
        labeled_pdf.score.between(0, 1).all()
        and abs(labeled_pdf.score.mean() - labeled_pdf.label.mean()) < 0.02
    )


def test_words_with_same_context_get_same_vector(frame):
    texts = ["the cat sleeps", "the dog sleeps", "a fast car drives"]
    vectors = learn_word_vectors(frame(DOCS_SCHEMA, list(enumerate(texts))))
    cat, dog, car = pool_word_vectors(pa.array(["cat", "dog", "car"]), vectors)[
        :, :DIMENSIONS
    ]
    assert cat @ dog == pytest.approx(1) and abs(cat @ car) < 0.5


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(1).uniform(-1, 1, (1500, 2))
    labels = (points.prod(axis=1) > 0).astype(int)
    network = fit_network(points[:1000], labels[:1000])
    assert (
        np.mean((network.probabilities(points[1000:]) >= 0.5) == labels[1000:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_trains_on_bounded_label_sample_and_scores_edge_case_rows(frame):
    writer = Writer(3)
    # Every other text is deliberately corrupted.
    rows = [
        (n, writer.text(40, 50).replace(" ", " " if n % 2 else "### "))
        for n in range(300)
    ]
    labels = [(n, n % 2) for n in range(200)] + [
        (0, 1),
        (3, 1),
        (250, None),
        (None, 1),
        (251, 7),
    ]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, start=300),
        (None, writer.text(100_000, 50)),
        rows[1],
    ]
    docs = frame(DOCS_SCHEMA, rows + edge_case_rows).withColumns(
        {"score": lit("old"), "label": lit(0)}
    )
    model = train_quality_model(docs, frame(LABELS_SCHEMA, labels), max_rows=60)

    scores = collect_row_multiset(model.score(docs))
    assert scores.total() == len(rows + edge_case_rows) and all(
        0 <= score <= 1 for _, score in scores
    )
    filtered_df = model.keep_good(docs.where("doc_id BETWEEN 200 AND 299"))
    assert collect_row_multiset(filtered_df) == to_multiset(
        *((*row, "old", 0) for row in rows[201::2])
    )
    retrained_model = train_quality_model(
        docs.repartition(3), frame(LABELS_SCHEMA, labels), max_rows=60
    )
    assert collect_row_multiset(retrained_model.score(docs)) == scores


def test_falls_back_to_smoothed_prior_when_a_class_is_missing(frame):
    docs = frame(DOCS_SCHEMA, [(1, "a b"), (2, None), (3, "c")])
    empty_df = frame(DOCS_SCHEMA, [])
    single_class_model = train_quality_model(
        docs, frame(LABELS_SCHEMA, [(1, 1), (2, 1)])
    )
    assert collect_row_multiset(single_class_model.score(docs), "score") == {(0.75,): 3}
    untrained_model = train_quality_model(empty_df, frame(LABELS_SCHEMA, []))
    assert collect_row_multiset(untrained_model.score(docs), "score") == {(0.5,): 3}
    assert untrained_model.score(empty_df).count() == 0
