import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callsift.llm import queries
from callsift.llm.bit_slices import BitSlicedBlock
from callsift.llm.search import build_index, quantize, search
from tests.llm.support import run_definition
from tests.support import assert_same_table, collect_by_key

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_top_k(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        scores = {
            n: sum(a * b for a, b in zip(vectors[query_id], v))
            for n, v in vectors.items()
        }
        top_ids = sorted(vectors.keys() - {query_id}, key=lambda n: (-scores[n], n))[:k]
        results += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]
    return results


@settings(deadline=None)
@given(
    rows=st.integers(1, 140),
    width=st.integers(1, 9),
    reach=st.sampled_from([0, 1, 40, 2**24]),
    k=st.integers(1, 25),
)
def test_block_search_matches_brute_force(rows, width, reach, k):
    rng = np.random.default_rng(rows * width)
    ids = rng.permutation(rows) - 5
    vectors = rng.integers(-reach, reach + 1, (rows, width))
    actual = BitSlicedBlock.of(ids, vectors).search(ids[:4], vectors[:4], k)
    expected = brute_force_top_k(dict(zip(ids, vectors.tolist())), ids[:4], k)
    assert sorted(zip(*actual)) == sorted(
        (query_id, n, score) for query_id, _, n, score in expected
    )


def test_raises_on_score_overflow():
    ids = np.arange(2)
    vectors = np.array([[2**40], [-(2**40)]])
    with pytest.raises(OverflowError):
        BitSlicedBlock.of(ids, vectors).search(ids, vectors, 1)


def test_quantize_drops_invalid_vectors_and_deduplicates_ids(frame):
    rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (1, [0.75]),
        (2, []),
        (3, None),
        (None, [1.0]),
    ]
    rows += [(4, [1.0, None]), (5, [math.nan]), (6, [math.inf]), (7, [-math.inf])]
    embeddings = frame(EMBEDDINGS_SCHEMA, rows).selectExpr(
        "*", "0 AS id", "'clash' AS vector"
    )
    assert collect_by_key(quantize(embeddings), "id", "vector") == {1: [32, -1], 2: []}


def test_search_handles_ties_and_mixed_dimensions_across_blocks(spark, frame, tmp_path):
    rng = np.random.default_rng(0)
    vectors = {
        n: rng.integers(-2, 3, n % 7).tolist() if n % 3 else [2, 2, 2]
        for n in range(200)
    }
    quantized_df = quantize(frame(EMBEDDINGS_SCHEMA, list(vectors.items())), scale=1)
    build_index(quantized_df, block_rows=30).write.parquet(str(tmp_path / "index"))
    result_df = search(
        spark.read.parquet(str(tmp_path / "index")),
        quantized_df.filter("id < 25"),
        7,
        10,
    )
    assert sorted(result_df.collect()) == brute_force_top_k(vectors, range(25), 7)


def test_query_matches_reference_sql(spark, corpus):
    expected = run_definition(corpus, "nearest_vectors")
    assert_same_table(queries.nearest_vectors(spark, corpus), expected)


def test_empty_table(spark, empty_corpus):
    assert queries.nearest_vectors(spark, empty_corpus).collect() == []
