import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callsift.llm import near_duplicates, queries
from callsift.llm.minhash import CirculantMinHash, build_shingle_sets
from callsift.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import random_words, run_definition, brute_force_components
from tests.support import assert_same_table, bag, collect_by_key

DOCS_SCHEMA = "doc_id long, text string"
SMALL_BLOCKS = SimilarityConfig(block_weight=10_000)


def shingles_of(text):
    words = text.encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_duplicate_clusters(texts):
    shingles = dict(enumerate(map(shingles_of, texts)))
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    return brute_force_components(shingles, edges)


@given(st.lists(st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=30), min_size=2, max_size=4))
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed = [set(s.tolist()) for s in build_shingle_sets(pa.array(texts), 5)]
    unhashed = [shingles_of(text) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, unhashed)
    )
    assert actual == expected


def test_signatures_are_minima_under_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash.draw(16, universe=64)
    members = np.array([3, 17, 40, 63], np.uint64)
    ranks = minhash.ranks[:64]
    positions = minhash.scatter[members]
    assert sorted(ranks) == sorted(minhash.scatter) == list(range(64))
    expected = [np.roll(ranks, -shift)[positions].min() for shift in range(16)]
    assert minhash.signatures([members << 58])[0].tolist() == expected


def test_signatures_estimate_jaccard_similarity():
    shingles = np.random.default_rng(0).integers(
        2**64, size=(40, 4000), dtype=np.uint64
    )
    minhash = CirculantMinHash.draw(128)
    first = minhash.signatures(shingles[:, :3500])
    second = minhash.signatures(shingles[:, 500:])
    assert abs((first == second).mean() - 0.75) < 0.02


def test_query_matches_reference_sql(spark, corpus):
    expected = run_definition(corpus, "near_duplicates")
    assert not all(expected["kept"].to_pylist())
    assert_same_table(queries.near_duplicates(spark, corpus), expected)


def test_splitting_skewed_bucket_into_blocks_preserves_edges(frame):
    rng = random.Random(2)
    passage = random_words(200, "passage")
    texts = []
    for n in range(80):
        edited = list(passage)
        for position in rng.sample(range(200), rng.randint(3, 6)):
            edited[position] = f"edit{n}"
        texts += [" ".join(edited), " ".join(edited[:-1])]
    texts += [" ".join(passage + random_words(80, n)) for n in range(20)]
    rng.shuffle(texts)
    expected = brute_force_duplicate_clusters(texts)
    assert 30 < len(set(expected.values())) < 100
    result_df = find_near_duplicates(
        frame(DOCS_SCHEMA, list(enumerate(texts))), SMALL_BLOCKS
    )
    assert collect_by_key(result_df, "doc_id", "component_id") == expected


def test_avoids_all_pairs_comparison_for_near_duplicates_and_shared_passages(
    frame, monkeypatch
):
    original = random_words(200, "original")
    passage = random_words(100, "passage")
    texts = [" ".join([*original, f"copy{n}"]) for n in range(100)]
    texts += [" ".join(passage + random_words(40, n)) for n in range(100)]
    row_counts = []
    original_links = near_duplicates._links

    def links_spy(blocks, *args):
        row_counts.append(blocks.count())
        return original_links(blocks, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    result_df = find_near_duplicates(
        frame(DOCS_SCHEMA, list(enumerate(texts))), SMALL_BLOCKS
    )
    assert collect_by_key(result_df, "doc_id", "component_id") == {
        n: n * (n >= 100) for n in range(200)
    }
    assert row_counts[0] < 200 * 10 and row_counts[1] == 0


def test_edge_cases_and_threshold_boundary(frame):
    words = random_words(104, "edge")
    long_doc = random_words(200_000, "long")
    rows = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \n", 0, 3),
        (4, "Two WORDS", 1, 4),
        (5, " two\twords\n", 1, 4),
        (6, "two words more", 1, 6),
        (7, "É", 1, 7),
        (8, "é", 1, 8),
        (8, "é", 1, 8),
        (None, "two words", 1, None),
        (10, " ".join(words), 100, -9),
        (-9, " ".join(words[:79]), 75, -9),
        (11, " ".join(words[26:]), 74, 11),
        (12, " ".join(long_doc), 199_996, 12),
        (13, " ".join(long_doc[20_000:]), 179_996, 12),
    ]
    docs = frame("doc_id long, text string, node long, component_id long", rows)
    expected = [
        (doc_id, size, component, doc_id == component)
        for doc_id, _, size, component in rows
    ]
    assert bag(find_near_duplicates(docs)) == {
        row: expected.count(row) for row in expected
    }


def test_keeps_one_row_per_cluster_and_preserves_columns(frame):
    rows = [
        ("a b", 2, "x"),
        ("A b", 1, "y"),
        ("A b", 1, "y"),
        ("a b", None, "z"),
        (None, 3, None),
    ]
    deduplicated_df = drop_near_duplicates(
        frame("text string, doc_id long, kept string", rows)
    )
    assert bag(deduplicated_df) == {
        ("A b", 1, "y"): 1,
        ("a b", None, "z"): 1,
        (None, 3, None): 1,
    }


def test_empty_table(spark, empty_corpus):
    assert queries.near_duplicates(spark, empty_corpus).collect() == []


def test_heavily_duplicated_row_is_compared_once(frame):
    words, num_copies = random_words(21, 0), 150_000
    docs = frame(DOCS_SCHEMA, [(1, " ".join(words)), (2, " ".join(words[:-1]))])
    copy_ids = F.sequence(
        F.lit(1), F.when(F.col("doc_id") == 1, num_copies).otherwise(1)
    )
    result_df = find_near_duplicates(docs.withColumn("copy", F.explode(copy_ids)))
    counts_df = result_df.groupBy("doc_id", "component_id").count()
    assert sorted(counts_df.collect()) == [(1, 1, num_copies), (2, 1, 1)]


def test_duplicate_key_with_different_text_preserves_cross_block_edges(frame):
    rows, expected = [], set()
    for base_id in range(0, 36, 3):
        # The longest text is the group's representative, but is too long to match the other two.
        words = random_words(140, base_id)
        rows += [
            (base_id + n, " ".join(words[:size]))
            for n, size in enumerate([140, 100, 101])
        ]
        rows.append((base_id + 1, " ".join(random_words(100, base_id + 1))))
        expected |= {
            (base_id, base_id),
            (base_id + 1, base_id + 1),
            (base_id + 2, base_id + 1),
        }
    few_buckets_config = SimilarityConfig(bands=2, rows=1, block_weight=1000)
    result_df = find_near_duplicates(frame(DOCS_SCHEMA, rows), few_buckets_config)
    assert set(result_df.select("doc_id", "component_id").collect()) == expected
