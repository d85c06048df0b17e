import math
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from loadmark.llm.search import top_k_search
from tests.support import to_multiset, collect_row_multiset

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("block_components", [1 << 20, 150])
def test_top_k_matches_brute_force(frame, block_components):
    rng = random.Random(1)
    # Use few distinct values to produce many ties. The first two dimensions are dense, the rest sparse.
    values_by_dim = [[-0.5, 0.25, 1.0001]] * 2 + [[0.0] * 6 + [-0.0003, 2.0]] * 6
    valid_vectors = {
        n: [rng.choice(dim_values) for dim_values in values_by_dim]
        for n in range(-20, 100)
    }
    valid_vectors |= {104: [], 108: [1.0], 112: [0.5] * 12, 116: [0.0] * 8}
    invalid_rows = [
        (120, None),
        (124, [9.0, None]),
        (128, [math.nan]),
        (132, [-math.inf]),
    ]
    vectors_df = frame(
        VECTORS_SCHEMA,
        [*valid_vectors.items(), *invalid_rows, (4, valid_vectors[4]), (None, [9.0])],
    )
    vectors_df = vectors_df.withColumns({"score": lit(1), "weights": lit("x")})

    expected = []
    quantized = {
        n: [math.floor(1024 * x) for x in vector] for n, vector in valid_vectors.items()
    }
    for query_id in (n for n in quantized if n % 4 == 0):
        scores = {
            n: sum(a * b for a, b in zip(quantized[query_id], quantized[n]))
            for n in quantized
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda n: (-scores[n], n))[:10]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, start=1)
        ]
    queries_df = vectors_df.filter("vec_id % 4 = 0")
    top_k_df = top_k_search(queries_df, vectors_df, block_components=block_components)
    assert collect_row_multiset(top_k_df) == to_multiset(*expected)


def test_handles_fewer_than_k_candidates_and_empty_inputs(frame):
    vectors_df = frame(VECTORS_SCHEMA, [(1, [1.0]), (2, [-1.0])])
    assert collect_row_multiset(
        top_k_search(vectors_df, vectors_df, scale=2)
    ) == to_multiset((1, 1, 2, -4), (2, 1, 1, -4))
    assert top_k_search(vectors_df, frame(VECTORS_SCHEMA, [])).count() == 0
    assert top_k_search(frame(VECTORS_SCHEMA, []), vectors_df).count() == 0


def test_raises_on_potential_score_overflow(frame):
    vectors_df = frame(VECTORS_SCHEMA, [(1, [1e9]), (2, [1e9])])
    with pytest.raises(PythonException, match="may not fit"):
        top_k_search(vectors_df, vectors_df).collect()
