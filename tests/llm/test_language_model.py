import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from callsift.llm import language_model, queries
from callsift.llm.hmm import HiddenMarkovModel
from callsift.llm.language_model import fit_language_model
from tests.llm.support import random_words

SEQUENCES = [[2], [0, 1, 3, 3, 2], [1, 1], [3, 0, 2, 1, 0]]
SYMBOLS = np.concatenate(SEQUENCES)
SIZES = np.array([len(s) for s in SEQUENCES])


@pytest.fixture
def hmm():
    return HiddenMarkovModel.from_counts(np.random.default_rng(0).random((8, 3)) * 50)


def enumerate_state_paths(hmm, symbols):
    """Yield every hidden state path with its joint probability."""
    for path in product(range(3), repeat=len(symbols)):
        transition_prob = math.prod(
            hmm.transition[state_pair] for state_pair in pairwise(path)
        )
        yield path, hmm.start[path[0]] * transition_prob * hmm.emission[
            symbols, path
        ].prod()


def test_forward_algorithm_matches_brute_force(hmm):
    expected = [
        math.log10(sum(p for _, p in enumerate_state_paths(hmm, symbols)))
        for symbols in SEQUENCES
    ]
    assert hmm.log10_likelihoods(SYMBOLS, SIZES) == pytest.approx(expected)


def test_expected_counts_match_brute_force(hmm):
    expected = np.zeros((8, 3))
    for symbols in SEQUENCES:
        path_probs = dict(enumerate_state_paths(hmm, symbols))
        for path, probability in path_probs.items():
            rows = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(
                expected, (rows, path * 2), probability / sum(path_probs.values())
            )
    assert hmm.expected_counts(SYMBOLS, SIZES) == pytest.approx(expected)


def test_unreachable_state_does_not_affect_counts(hmm):
    transition = np.vstack([np.pad(hmm.transition, [(0, 0), (0, 1)]), np.full(4, 0.25)])
    emission = np.column_stack([hmm.emission, np.full(4, 0.25)])
    padded_hmm = HiddenMarkovModel(
        np.append(hmm.start, 0), transition + 1e-30, emission
    )
    counts = np.delete(padded_hmm.expected_counts(SYMBOLS, SIZES), 4, axis=0)
    assert counts == pytest.approx(
        np.pad(hmm.expected_counts(SYMBOLS, SIZES), [(0, 0), (0, 1)])
    )


@pytest.mark.parametrize("rarity", [1e-3, 1e-40, 1e-250])
def test_long_low_probability_sequences_do_not_underflow(hmm, rarity):
    model = HiddenMarkovModel(
        hmm.start, hmm.transition, np.tile([[rarity], [1 - rarity]], 3)
    )
    sizes = np.array([33, 700, 1, 64])
    symbols = np.zeros(sizes.sum(), int)
    assert model.log10_likelihoods(symbols, sizes) == pytest.approx(
        sizes * math.log10(rarity)
    )
    totals = model.expected_counts(symbols, sizes).sum(axis=1)
    assert [totals[0], totals[1:4].sum(), *totals[4:]] == pytest.approx(
        [4, 794, 798, 0]
    )


def collect_word_counts(*batches):
    count_batches = language_model._count_words(
        pa.record_batch({"text": texts}) for texts in batches
    )
    rows = [row for batch in count_batches for row in batch.to_pylist()]
    return sorted((row["word"] % 2**64, row["ending"], row["count"]) for row in rows)


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("aB.é語😀 \t\r\x08\x0e\xa0") | st.text(), min_size=1, max_size=6)
)
def test_words_and_suffixes_are_keyed_by_xxh3_hash(texts):
    texts = [*texts, " ".join("Abcdefghijklmnopqrst"[:size] for size in range(21))]
    word_counts = Counter(
        word for text in texts for word in [*text.encode().lower().split(), b" "]
    )
    digest = xxhash.xxh3_64_intdigest
    assert collect_word_counts(texts) == sorted(
        (digest(word), digest(word.decode()[-3:].encode()) % 1024, n)
        for word, n in word_counts.items()
    )


def test_word_counts_are_preaggregated_per_task_without_per_word_hash_calls(
    monkeypatch,
):
    monkeypatch.delattr(xxhash, "xxh3_64_intdigest")
    texts = [" ".join(random_words(100, 0))]
    assert [count for _, _, count in collect_word_counts(texts, texts, texts)] == [
        3
    ] * 101
    monkeypatch.setattr(language_model, "_PENDING_COUNTS", 150)
    assert [count for _, _, count in collect_word_counts(texts, texts, texts)] == [
        1,
        2,
    ] * 101


def test_supports_symbol_ids_beyond_uint16(frame):
    train_df = frame("text string", [(" ".join(map(str, range(70_000))),)] * 2)
    emission = fit_language_model(train_df, 1, 1, word_symbols=2**17).hmm.emission
    assert emission[1024:, 0] == pytest.approx(np.full(70_001, 1 / 70_001), rel=1e-3)


def test_edge_case_scores_are_independent_of_partitioning_and_join_strategy(frame):
    words = random_words(40, 0)
    train_rows = [(" ".join(words[: 5 + n] * 2),) for n in range(35)] + [
        (None,),
        ("x y " * 1500,),
    ]
    rows = [(1, None, 0), (2, "", 0), (None, "X\ty unseen", 0), (4, "x y " * 50_000, 0)]
    rows += [(3, words[38], 0)] * 2
    docs = frame("doc_id long, text string, row int", rows)

    def fit_and_score(num_partitions, common_words):
        train_df = frame("text string", train_rows).repartition(num_partitions)
        model = fit_language_model(
            train_df, 3, 2, word_symbols=4, common_words=common_words
        )
        return sorted(model.score(docs).fillna(0).collect())

    join_scores = fit_and_score(5, common_words=4)
    broadcast_scores = fit_and_score(1, common_words=1000)
    assert np.array(join_scores) == pytest.approx(np.array(broadcast_scores), rel=1e-9)
    expected_counts = [
        (0, 4, 3),
        (1, 1, 1),
        (2, 1, 1),
        (3, 2, 2),
        (3, 2, 2),
        (4, 100_001, 100_001),
    ]
    assert [row[:3] for row in join_scores] == expected_counts
    assert all(-math.inf < row.score < 0 for row in join_scores)


def test_query_has_exact_counts_and_beats_unigram_baseline_on_holdout(
    spark, corpus, corpus_rows
):
    docs = corpus_rows("documents")
    tokens = {
        doc["doc_id"]: [*doc["text"].encode().lower().split(), None] for doc in docs
    }
    held_out_ids = {doc_id for doc_id in tokens if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    counts = Counter(
        token for doc_id in tokens.keys() - held_out_ids for token in tokens[doc_id]
    )
    total = counts.total()

    rows = queries.language_model_scores(spark, corpus).collect()
    assert sorted(row.doc_id for row in rows) == sorted(tokens)
    for row in rows:
        train_counts = np.array([counts[token] for token in tokens[row.doc_id]])
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(train_counts),
            np.count_nonzero(train_counts),
            total,
        )
        unigram_probs = (train_counts + 1) / (total + len(counts) + 1)
        assert row.base_score == pytest.approx(np.log10(unigram_probs).sum(), rel=1e-10)
    gains = [
        (row.score - row.base_score) / row.n_tokens for row in rows if row.held_out
    ]
    assert np.mean(gains) > 0.2


def test_empty_table(spark, empty_corpus):
    assert queries.language_model_scores(spark, empty_corpus).collect() == []
