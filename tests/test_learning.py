"""Test trained models for accuracy on held-out calls and behavior on small synthetic tables."""

import math
from collections import Counter, defaultdict
from itertools import product
from statistics import fmean

import pytest

from callsift.functions.text import char_ngrams
from callsift.learning import clusters, language, sentiment, topics
from callsift.learning.glossary import learn_translations
from callsift.learning.terms import learn_discriminative_terms
from callsift.operators.language import LanguageDetector
from callsift.operators.stop_words import StopWords
from callsift.plans.enrichment import Enricher
from callsift.queries import learning
from callsift.queries.definitions import SqlDefinitions
from callsift.queries.topics import cluster_calls
from tests.samples import NOON, WORD_LISTS, make_call
from tests.support import bag, collect_by_key, run_sql, split_words, write_dataset


@pytest.fixture(scope="module")
def supplied(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def misleading(spark, tmp_path_factory):
    """Write two classes of calls, most of them held out with wrong labels to detect leakage."""
    templates = [
        ("the wet parcel", "en", "Shipping", "Wet", 1),
        ("die feine Mahnung", "de", "Billing", None, 5),
    ]
    calls = [make_call(1, "123456"), make_call(2, "zzzzzz")]
    reviews = []
    for n in range(20):
        text, lang, topic, subtopic, rating = templates[n % 2]
        calls.append(make_call(10 * n + 11, text, language=lang.upper()))
        reviews.append((n, 10 * n + 11, NOON, topic, subtopic, rating))
        for held_out_id in (10 * n + 10, 10 * n + 15):
            calls.append(make_call(held_out_id, text, language="leak"))
            reviews.append(
                (-held_out_id, held_out_id, NOON, "Leak", "Leak", 6 - rating)
            )
    tables = WORD_LISTS | {"call_transcripts": calls, "call_reviews": reviews}
    return write_dataset(tmp_path_factory.mktemp("misleading"), tables)


@pytest.fixture(scope="module")
def unlabelled(spark, tmp_path_factory):
    tables = WORD_LISTS | {"call_transcripts": [make_call(1, "the wet parcel")]}
    return write_dataset(tmp_path_factory.mktemp("unlabelled"), tables)


def test_language_detector_accuracy(spark, supplied):
    rows = (
        learning.learn_language_detector(spark, supplied)
        .filter("held_out")
        .dropna()
        .collect()
    )
    assert (
        fmean(row.predicted_language == row.declared_language for row in rows) >= 0.93
    )
    assert {"ru", "ja"} <= {row.predicted_language for row in rows}


def test_topic_classifier_accuracy(spark, supplied):
    rows = learning.learn_topic_classifier(spark, supplied).collect()
    test_rows = [row for row in rows if row.held_out and row.reviewed_topic]
    assert fmean(row.primary_topic == row.reviewed_topic for row in test_rows) >= 0.75
    assert (
        fmean(row[4:] == row[1:3] for row in test_rows if row.reviewed_subtopic) >= 0.6
    )
    train_labels = {
        row[1:3] for row in rows if not row.held_out and row.reviewed_subtopic
    }
    topic_only_labels = {
        row[1:3] for row in rows if row[1] and row[1] not in dict(train_labels)
    }
    assert {row[4:] for row in rows} <= train_labels | topic_only_labels


def test_sentiment_model_accuracy(spark, supplied):
    rows = learning.learn_sentiment_model(spark, supplied).collect()
    assert all(-1 <= row.sentiment <= 1 for row in rows)
    rated_rows = [row for row in rows if row.reviewed_sentiment is not None]
    train_mean = fmean(row.reviewed_sentiment for row in rated_rows if not row.held_out)
    model_sse = sum(
        (row.sentiment - row.reviewed_sentiment) ** 2
        for row in rated_rows
        if row.held_out
    )
    baseline_sse = sum(
        (train_mean - row.reviewed_sentiment) ** 2 for row in rated_rows if row.held_out
    )
    assert math.sqrt(model_sse / baseline_sse) <= 0.85


def test_glossary_accuracy(spark, supplied):
    glossary = defaultdict(set)
    for entry in run_sql(supplied, "FROM glossary").drop_null().to_pylist():
        glossary[entry["term"].lower()].update(split_words(entry["english"]))
    rows = learning.learn_glossary(spark, supplied).collect()
    assert all(
        row.in_glossary == (row.term in glossary) and row.english for row in rows
    )
    frequent_rows = [row for row in rows if row.in_glossary and row.n_pairs >= 5]
    assert fmean(row.english in glossary[row.term] for row in frequent_rows) >= 0.8


def test_held_out_languages_do_not_leak_into_training(spark, misleading):
    predictions = collect_by_key(
        learning.learn_language_detector(spark, misleading),
        "interaction_id",
        "predicted_language",
    )
    assert [predictions[n] for n in (10, 11, 20, 21, 1, 2)] == [
        "en",
        "en",
        "de",
        "de",
        "unknown",
        "de",
    ]


def test_held_out_topics_do_not_leak_into_training(spark, misleading):
    labelled_df = learning.learn_topic_classifier(spark, misleading)
    predictions = collect_by_key(
        labelled_df, "interaction_id", "primary_topic", "secondary_topic"
    )
    assert [predictions[n] for n in (10, 20, 1)] == [
        ("Shipping", "Wet"),
        ("Billing", None),
        ("Billing", None),
    ]


def test_held_out_ratings_do_not_leak_into_training(spark, misleading):
    predictions = collect_by_key(
        learning.learn_sentiment_model(spark, misleading), "interaction_id", "sentiment"
    )
    assert (
        predictions[10] == predictions[11] < -0.7
        and predictions[20] == predictions[21] > 0.7
    )
    assert predictions[1] == pytest.approx(0, abs=0.01)


def test_models_return_defaults_without_training_data(spark, unlabelled):
    assert set(bag(learning.learn_language_detector(spark, unlabelled))) == {
        (1, None, False, "unknown")
    }
    assert set(bag(learning.learn_topic_classifier(spark, unlabelled))) == {
        (1, None, None, False, None, None)
    }
    assert set(bag(learning.learn_sentiment_model(spark, unlabelled))) == {
        (1, None, False, 0.0)
    }
    assert set(bag(cluster_calls(spark, unlabelled))) == {(1, 0, None, None)}


def test_enricher_accepts_trained_models(frame, enrich, database):
    schema = (
        "lang STRING, text STRING, reviewed_topic STRING, reviewed_subtopic STRING, "
        "reviewed_sentiment DOUBLE"
    )
    examples = [
        ("en", "wet box", "Shipping", "Wet", -1.0),
        ("de", "fair fee", "Fees", "Low", 1.0),
    ]
    calls_df = frame(schema, examples * 20).selectExpr(
        "*", "text AS translated_transcript"
    )
    topics.train_classifier(calls_df, database)
    enricher = Enricher(
        language.build_learned_detector(language.fit_detector(calls_df)),
        enrich.translator,
        sentiment.LearnedScorer(sentiment.fit_scorer(calls_df)),
        topics.LearnedClassifier(database),
    )
    row = enricher(frame("transcript STRING", [("my box is wet",)])).first()
    assert (row.original_language, row.secondary_topic) == ("en", "Wet")
    assert row.sentiment < -0.7


def test_learn_translations_handles_different_word_order(frame, word_lists):
    pairs = [
        ("le colis rouge. Colis!", "the red parcel. Parcel!"),
        ("le tarif rouge", "the red fee"),
        ("le colis vert", "the green parcel"),
        ("le tarif. Vert", "the green fee"),
        ("muet the", "123"),
        ("muet seul the", ""),
    ]
    translations_df = learn_translations(
        frame("transcript STRING, english_text STRING", pairs),
        word_lists.table("stop_words"),
    )
    assert collect_by_key(translations_df, "term", "english", "n_pairs") == {
        "le": ("the", 4),
        "colis": ("parcel", 2),
        "tarif": ("fee", 2),
        "rouge": ("red", 2),
        "vert": ("green", 2),
        "muet": (None, 2),
    }


def test_discriminative_terms_are_not_truncated(frame):
    terms = [f"term{n}" for n in range(1200)]
    examples = [("", "wide", terms), ("", "narrow", ["other"])] * 20
    terms_df = learn_discriminative_terms(
        frame("choice STRING, label STRING, terms ARRAY<STRING>", examples)
    )
    assert bag(terms_df, "label") == {("wide",): 1200, ("narrow",): 1}


def test_fit_scorer_weights_every_informative_term(frame):
    words = ["".join(letters) for letters in product("abcdefghij", repeat=3)]
    examples = [(word, 1.0 if n % 2 else -1.0) for n, word in enumerate(words)]
    calls_df = frame(
        "translated_transcript STRING, reviewed_sentiment DOUBLE", examples * 15
    )
    weights = collect_by_key(sentiment.fit_scorer(calls_df), "term", "weight")
    assert weights == pytest.approx(
        {"": 0} | {word: 0.75 * rating for word, rating in examples}
    )


def test_learn_translations_handles_long_distance_reordering(frame, word_lists):
    def make_filler(n):
        return " ".join(f"{'x' * (n + 1)}{letter}" for letter in "abcdef")

    pairs = [
        (f"{make_filler(n)} gekauft", f"bought {make_filler(n)}") for n in range(40)
    ]
    translations_df = learn_translations(
        frame("transcript STRING, english_text STRING", pairs),
        word_lists.table("stop_words"),
    )
    assert collect_by_key(translations_df, "term", "english") == {"gekauft": "bought"}


def test_clustering_raises_when_not_converged(frame, word_lists, monkeypatch):
    monkeypatch.setattr(clusters, "MAX_ITERATIONS", 0)
    calls_df = frame(
        "interaction_id BIGINT, translated_transcript STRING", [(1, "box"), (2, "box")]
    )
    with pytest.raises(RuntimeError, match="not settled"):
        clusters.cluster_calls(calls_df, StopWords(word_lists.table("stop_words")))


def test_language_detector_accepts_fitted_profiles(frame):
    texts_df = frame("lang STRING, text STRING", [("ab", "aab aab"), ("xy", "xyz")])
    profiles_df = language.fit_profiles(texts_df, size=2)
    assert set(bag(profiles_df)) == {
        ("ab", "a", 2, 4),
        ("ab", "aa", 1, 2),
        ("xy", "x", 2, 1),
        ("xy", "xy", 1, 1),
    }
    expected = {"xaa": "ab", "axy": "xy", "qqq": "unknown"}
    detector = LanguageDetector(profiles_df, char_ngrams)
    detected_df = detector(frame("transcript STRING", [(text,) for text in expected]))
    assert collect_by_key(detected_df, "transcript", "original_language") == expected


def assert_cluster_invariants(spark, data_dir):
    """Assert data-independent invariants and return the term sets of each cluster's calls."""
    stop_words = set(
        run_sql(data_dir, SqlDefinitions().sql("ignored_words"))["word"].to_pylist()
    )
    calls = run_sql(data_dir, SqlDefinitions().sql("translate_transcripts")).to_pylist()
    words_by_call = {
        row["interaction_id"]: set(split_words(row["translated_transcript"]))
        - stop_words
        for row in calls
    }
    doc_freq = Counter(word for words in words_by_call.values() for word in words)
    terms_by_call = {
        key: frozenset(word for word in words if doc_freq[word] > 1)
        for key, words in words_by_call.items()
    }

    assignments = collect_by_key(
        cluster_calls(spark, data_dir),
        "interaction_id",
        "n_terms",
        "cluster",
        "cluster_name",
    )
    assert {key: row[0] for key, row in assignments.items()} == {
        key: len(terms) for key, terms in terms_by_call.items()
    }
    assert len(
        {(terms_by_call[key], row[1]) for key, row in assignments.items()}
    ) == len(set(terms_by_call.values()))
    members = defaultdict(list)
    for key, (_, cluster, name) in assignments.items():
        members[cluster, name].append(terms_by_call[key])
    assert not any(members.pop((None, None), []))
    for (_, name), term_sets in members.items():
        term_counts = Counter(term for terms in term_sets for term in terms)
        assert all(term_sets)
        assert name == " ".join(
            sorted(term_counts, key=lambda term: (-term_counts[term], term))[:5]
        )
    return list(members.values())


def test_cluster_invariants_hold_for_edge_cases(spark, awkward_folder):
    assert len(assert_cluster_invariants(spark, awkward_folder)) <= 8


def test_clustering_does_not_stop_early_on_similar_centroids(
    spark, word_lists, monkeypatch
):
    # Simulate a very large table, where every call is within tolerance of all initial centroids.
    monkeypatch.setattr(clusters, "TOLERANCE", 1.0)
    topic_expr = "if(id < 100, 'wet box', 'late fee')"
    noise_expr = "concat(' x', char(97 + id % 7), ' y', char(97 + id % 11))"
    calls_df = spark.range(200).selectExpr(
        "id AS interaction_id", f"{topic_expr} || {noise_expr} AS translated_transcript"
    )
    clustered_df = clusters.cluster_calls(
        calls_df, StopWords(word_lists.table("stop_words")), k=2
    )
    assert sorted(
        bag(clustered_df.selectExpr("interaction_id < 100", "cluster")).values()
    ) == [100, 100]


def test_clusters_are_balanced_converged_and_cohesive(spark, supplied):
    def make_centroid_scorer(term_sets):
        centroid = Counter()
        for terms in term_sets:
            centroid.update(dict.fromkeys(terms, len(terms) ** -0.5))
        norm = math.hypot(*centroid.values())
        return (
            lambda terms: sum(centroid[term] for term in terms)
            / norm
            / math.sqrt(len(terms))
        )

    groups = assert_cluster_invariants(spark, supplied)
    all_term_sets = [terms for term_sets in groups for terms in term_sets]
    assert len(groups) == 8 and max(map(len, groups)) <= len(all_term_sets) / 2
    scorers = [make_centroid_scorer(term_sets) for term_sets in groups]
    assigned_scores = [
        scorer(terms)
        for scorer, term_sets in zip(scorers, groups)
        for terms in term_sets
    ]
    best_scores = [max(scorer(terms) for scorer in scorers) for terms in all_term_sets]
    assert (
        fmean(
            best - assigned <= 0.01
            for assigned, best in zip(assigned_scores, best_scores)
        )
        >= 0.95
    )
    assert fmean(assigned_scores) >= 1.6 * fmean(
        map(make_centroid_scorer(all_term_sets), all_term_sets)
    )
