"""Quality checks that find incorrect, missing or unused lexicon and taxonomy entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.functions.arrays import group_by_key
from callsift.functions.scores import polarity
from callsift.functions.text import normalize_key, tokens
from callsift.operators.classification import get_taxonomy_terms
from callsift.operators.language import needs_translation
from callsift.operators.ranking import top_k_per_group
from callsift.operators.scoring import deduplicate_cues
from callsift.operators.stop_words import StopWords
from callsift.operators.taxonomy import FALLBACK_LABEL
from callsift.reports.volume import count_calls, share_of_calls


def compute_language_agreement(calls: DataFrame) -> DataFrame:
    """Compute the distribution of detected languages for each declared language."""
    declared_language = normalize_key("language").alias("declared_language")
    counts = count_calls(calls, declared_language, "original_language")
    return counts.withColumn("share", share_of_calls("declared_language"))


def find_glossary_gaps(
    calls: DataFrame, glossary: DataFrame, stop_words: DataFrame, k: int = 50
) -> DataFrame:
    """Return the top ``k`` untranslated words per detected language, ranked by call count."""
    translatable = glossary.filter(F.col("english").isNotNull())
    known_terms = StopWords(
        translatable.select("term").union(stop_words.select("term"))
    )
    calls_with_gaps = known_terms.remove(
        calls.filter(needs_translation()), tokens("transcript"), "gaps"
    )
    term_groups = calls_with_gaps.select(
        "original_language", F.explode(group_by_key(F.col("gaps"))).alias("same")
    )
    counts = term_groups.groupBy(
        "original_language", F.col("same")[0].alias("term")
    ).agg(F.count("*").alias("n_calls"), F.sum(F.size("same")).alias("n_occurrences"))
    top_gaps = top_k_per_group(
        counts, ["original_language"], [F.desc("n_calls"), "term"], k
    )
    return top_gaps.select(
        "original_language", "rank", "term", "n_calls", "n_occurrences"
    )


def compute_precision_recall(calls: DataFrame) -> DataFrame:
    """Evaluate ``primary_topic`` against ``reviewed_topic`` for each lower-cased topic."""
    reviewed = F.col("reviewed")
    predicted = F.col("predicted")
    topic = F.col("topic")
    confusion_matrix = count_calls(
        calls,
        F.lower("reviewed_topic").alias("reviewed"),
        F.lower("primary_topic").alias("predicted"),
    )
    distinct_topics = F.array_compact(F.array_distinct(F.array(reviewed, predicted)))
    count_conditions = {
        "n_reviewed": reviewed == topic,
        "n_predicted": predicted == topic,
        "n_agreed": reviewed == predicted,
    }
    agg_exprs = [
        F.sum(F.when(condition, F.col("n_calls")).otherwise(0)).alias(name)
        for name, condition in count_conditions.items()
    ]
    topic_counts = (
        confusion_matrix.withColumn("topic", F.explode(distinct_topics))
        .groupBy("topic")
        .agg(*agg_exprs)
    )
    return topic_counts.withColumns(
        {
            "precision": F.try_divide("n_agreed", "n_predicted"),
            "recall": F.try_divide("n_agreed", "n_reviewed"),
        }
    )


def compute_sentiment_agreement(calls: DataFrame) -> DataFrame:
    """Evaluate ``sentiment`` against ``reviewed_sentiment`` for each detected language.

    A positive ``bias`` means that scores are higher than the human ratings on average.
    """
    error = F.col("sentiment") - F.col("reviewed_sentiment")
    same_polarity = polarity("sentiment") == polarity("reviewed_sentiment")
    return calls.groupBy("original_language").agg(
        F.count("*").alias("n_calls"),
        F.avg(error).alias("bias"),
        F.sqrt(F.avg(error * error)).alias("rms_error"),
        F.avg(same_polarity.cast("int")).alias("same_polarity_share"),
    )


def compute_translation_agreement(calls: DataFrame) -> DataFrame:
    """Per detected language, how far ``translated_transcript`` has the words of ``english_text``.

    Each call's distinct words count once: ``precision`` is the share of the translation's words
    that the hand translation has too, and ``recall`` the reverse.
    """
    tokenized = calls.select(
        "original_language",
        F.array_distinct(tokens("translated_transcript")).alias("produced"),
        F.array_distinct(tokens("english_text")).alias("expected"),
    )
    overlap_count = F.sum(F.array_size(F.array_intersect("produced", "expected")))
    return tokenized.groupBy("original_language").agg(
        F.count("*").alias("n_calls"),
        F.try_divide(overlap_count, F.sum(F.array_size("produced"))).alias("precision"),
        F.try_divide(overlap_count, F.sum(F.array_size("expected"))).alias("recall"),
    )


def audit_taxonomy(
    topic_pairs: DataFrame, label_terms: DataFrame, calls: DataFrame
) -> DataFrame:
    """Report duplicates, case variants, fallback presence, term counts and usage for each entry."""
    topic_key = F.lower("topic").alias("topic_key")
    entries = topic_pairs.groupBy(topic_key, "topic", "subtopic").agg(
        F.count("*").alias("n_rows")
    )
    topic_stats = topic_pairs.groupBy(topic_key).agg(
        F.count_distinct("topic").alias("n_spellings"),
        F.bool_or(F.col("subtopic") == FALLBACK_LABEL).alias("has_fallback"),
    )
    term_counts = (
        deduplicate_cues(get_taxonomy_terms(topic_pairs, label_terms))
        .groupBy("label")
        .count()
    )
    usage = count_calls(
        calls, F.lower("primary_topic").alias("used_key"), "secondary_topic"
    )
    usage_join_condition = (F.col("topic_key") == F.col("used_key")) & (
        F.col("subtopic").eqNullSafe(F.col("secondary_topic"))
    )
    defaults = {
        "n_spellings": 0,
        "has_fallback": False,
        "n_topic_terms": 0,
        "n_subtopic_terms": 0,
        "n_calls": 0,
    }
    return (
        entries.join(topic_stats, "topic_key", "left")
        .join(term_counts.toDF("topic", "n_topic_terms"), "topic", "left")
        .join(term_counts.toDF("subtopic", "n_subtopic_terms"), "subtopic", "left")
        .join(usage, usage_join_condition, "left")
        .select("topic", "subtopic", "n_rows", *defaults)
        .fillna(defaults)
    )
