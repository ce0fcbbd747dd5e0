import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from callsift.llm import queries
from callsift.llm.quality import (
    FEATURES,
    QualityModel,
    fit_pairwise_model,
    fit_quality_model,
    extract_text_features,
)
from tests.llm.support import random_words
from tests.support import bag, collect_by_key

DOCS = "doc_id long, text string"
LABELS = "doc_id long, quality int"


def prose(seed):
    return " ".join(random_words(20 + seed, seed)) + "."


def shouting(seed):
    """Return deliberately corrupted text: all uppercase, with repeated exclamation marks."""
    return prose(seed).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def docs(frame):
    return frame(DOCS, [(n, (prose if n % 3 else shouting)(n)) for n in range(30)] * 2)


def test_features_match_hand_computed_values(frame):
    texts_df = frame(
        "text string", [("go go go NOW!! | 42 go home.",), (None,)]
    ).coalesce(1)
    rows = texts_df.select(extract_text_features("text")).collect()
    sample_features, null_features = (dict(zip(FEATURES, values)) for (values,) in rows)
    expected_counts = {
        "plain": 5,
        "shouted": 1,
        "letterless": 2,
        "symbol_run": 1,
        "numeric": 1,
    }
    expected_counts |= {
        "sentence_end": 1,
        "overlong": 0,
        "stuttered": 2,
        "repeated": 3,
        "commonest": 3,
    }
    assert {
        name: 8 * sample_features[name] for name in expected_counts
    } == expected_counts
    assert null_features == dict.fromkeys(expected_counts, 0) | {"brevity": 1}


def test_pairwise_model_recovers_weights_from_noisy_preferences(frame):
    rng = np.random.default_rng(0)
    true_weights = rng.normal(size=len(FEATURES)) * 2
    first, second = rng.random((2, 20_000, len(FEATURES)))
    first_wins = rng.logistic(size=len(first)) < (first - second) @ true_weights
    pairs = [
        (a, b) if wins else (b, a) for a, b, wins in zip(first, second, first_wins)
    ]
    pairs.append((None, None))
    model = fit_pairwise_model(
        frame("better array<double>, worse array<double>", pairs)
    )
    assert model.weights == pytest.approx(true_weights, abs=0.2)


@pytest.mark.parametrize(
    "share, rejected", [(0, 0), (0.2, 2), (0.3, 2), (0.5, 6), (1, 10)]
)
def test_threshold_is_nearest_quantile_without_splitting_ties(frame, share, rejected):
    values = [0.0, 0.1, 0.4, 0.4, 0.4, 0.4, 0.5, 0.6, 0.9, 1.0]
    features_df = frame("features array<double>", [([value],) for value in values])
    threshold = QualityModel((1.0,)).rejecting(share, features_df).threshold
    assert sum(value < threshold for value in values) == rejected


@pytest.mark.parametrize("prose_label", [0, 1])
def test_predictions_follow_training_labels(frame, docs, prose_label):
    label_rows = [(n, prose_label if n % 3 else 1 - prose_label) for n in range(30)]
    labels_df = frame(LABELS, [*label_rows, *label_rows, (None, 1), (1, None), (2, 7)])
    model = fit_quality_model(docs, labels_df, max_examples=6)
    rows = [(1, prose(7), "a"), (1, prose(7), "a"), (None, shouting(8), "b")]
    test_df = frame("doc_id long, text string, score string", rows)
    assert bag(model.keep_good(test_df)) == (
        {rows[0]: 2} if prose_label else {rows[2]: 1}
    )

    edge_case_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, prose(500) + " " + shouting(300_000)),
    ]
    scored_df = model.score(
        frame(DOCS, edge_case_rows).withColumn("predicted", F.lit("x"))
    )
    scores = collect_by_key(scored_df, "doc_id", "score", "predicted")
    assert scores[1] == scores[2] == scores[3] and 0 <= scores[1][0] <= 1
    assert scores[4][1] == 1 - prose_label


def test_keeps_all_rows_when_one_class_is_missing(frame, docs):
    model = fit_quality_model(docs, frame(LABELS, [(1, 1), (999, 0)]))
    assert bag(model.score(docs), "score", "predicted") == {(0.5, 1): 60}


def test_held_out_accuracy(spark, corpus, corpus_rows):
    results = collect_by_key(
        queries.quality_scores(spark, corpus), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, (held_out, _) in results.items()
    )
    for quality in (0, 1):
        class_results = [
            results[r["doc_id"]]
            for r in corpus_rows("labels")
            if r["quality"] == quality
        ]
        assert (
            np.mean(
                [
                    predicted == quality
                    for held_out, predicted in class_results
                    if held_out
                ]
            )
            >= 0.95
        )


def test_empty_table(spark, empty_corpus):
    assert queries.quality_scores(spark, empty_corpus).collect() == []
