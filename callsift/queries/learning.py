"""Queries that train lexicons and models on the calls. IDs divisible by five form the test set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.text import normalize_key, is_long_enough
from callsift.learning import glossary, language, sentiment, topics
from callsift.learning.terms import is_held_out
from callsift.operators import reviews
from callsift.operators.translation import deduplicate_glossary
from callsift.queries import inputs
from callsift.sources.catalog import Database
from callsift.sources.dataset import Dataset, rebalance_scan
from callsift.sources.scratch import materialize


def fit_language_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and store character n-gram profiles from the calls that have a declared language."""
    profiles = language.fit_profiles(
        language.prepare_labelled_texts(Dataset(spark, folder).calls())
    )
    return Database.temporary(spark).replace("language_profiles", profiles)


def evaluate_language_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix of character n-gram language profiles on held-out documents."""
    documents = rebalance_scan(Dataset(spark, folder).table("documents"))
    return language.compute_confusion_matrix(
        language.prepare_labelled_texts(documents, "lang", "text"), "doc_id"
    )


def learn_language_detector(spark: SparkSession, folder: str) -> DataFrame:
    """Train and store a language detector, and predict the language of every call."""
    calls = Dataset(spark, folder).calls().filter(is_long_enough())
    model = language.fit_detector(
        language.prepare_labelled_texts(calls.filter(~is_held_out()))
    )
    detect = language.build_learned_detector(
        Database.temporary(spark).replace("language_model", model)
    )
    return detect(calls).select(
        "interaction_id",
        normalize_key("language").alias("declared_language"),
        is_held_out().alias("held_out"),
        F.col("original_language").alias("predicted_language"),
    )


def fit_label_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Derive and store each topic's term list from the manually labelled calls."""
    data = Dataset(spark, folder)
    translate, stop_words = inputs.load_translator_and_stop_words(data)
    labels = reviews.get_reviewed_topics(data.table("call_reviews"))
    terms = topics.find_high_purity_terms(
        translate(data.calls().join(labels, "interaction_id")), stop_words
    )
    return Database.temporary(spark).replace("label_terms", terms)


def learn_topic_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train and store a two-level topic classifier, and label every call with it."""
    data = Dataset(spark, folder)
    database = Database.temporary(spark)
    calls = data.calls()
    translate = inputs.translator(data)
    labels = reviews.get_reviewed_topics(data.table("call_reviews"))
    training_calls = translate(
        calls.join(labels.filter(~is_held_out()), "interaction_id")
    )
    topics.train_classifier(
        materialize(
            training_calls.select(*labels.columns, "translated_transcript"), "training"
        ),
        database,
    )
    predictions = topics.LearnedClassifier(database)(translate(calls))
    return _join_labels(predictions, labels, "primary_topic", "secondary_topic")


def learn_sentiment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and store a sentiment model on the manually rated calls, and score every call."""
    data = Dataset(spark, folder)
    calls = data.calls()
    translate = inputs.translator(data)
    labels = reviews.get_reviewed_sentiments(data.table("call_reviews"))
    training_calls = translate(
        calls.join(labels.filter(~is_held_out()), "interaction_id")
    )
    model = sentiment.fit_scorer(training_calls)
    score = sentiment.LearnedScorer(
        Database.temporary(spark).replace("sentiment_model", model)
    )
    return _join_labels(score(translate(calls)), labels, "sentiment")


def learn_glossary(spark: SparkSession, folder: str) -> DataFrame:
    """Learn and store a glossary from reference translations, flagging terms that already exist."""
    data = Dataset(spark, folder)
    calls = data.calls().filter(F.col("transcript").isNotNull())
    parallel_corpus = calls.join(
        reviews.get_reference_translations(data.table("call_reviews")), "interaction_id"
    )
    learned_glossary = glossary.learn_translations(
        parallel_corpus, data.table("stop_words")
    )
    stored_glossary = Database.temporary(spark).replace("glossary", learned_glossary)
    existing_glossary = deduplicate_glossary(data.table("glossary")).withColumnRenamed(
        "english", "known"
    )
    in_glossary = F.col("known").isNotNull().alias("in_glossary")
    return stored_glossary.join(existing_glossary, "term", "left").select(
        *stored_glossary.columns, in_glossary
    )


def _join_labels(
    predictions: DataFrame, labels: DataFrame, *prediction_columns: str
) -> DataFrame:
    return predictions.join(labels, "interaction_id", "left").select(
        *labels.columns, is_held_out().alias("held_out"), *prediction_columns
    )
