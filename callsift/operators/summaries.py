"""Extractive summarization that ranks sentences by the frequency of their content words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.arrays import group_by_key, total
from callsift.functions.text import split_sentences, tokens
from callsift.operators.columns import compute_once
from callsift.operators.joins import join_skewed
from callsift.operators.ranking import top_k_per_group
from callsift.operators.stop_words import StopWords
from callsift.sources.dataset import rebalance_scan
from callsift.sources.scratch import materialize


def summarize_texts(
    calls: DataFrame,
    stop_words: StopWords,
    k: int = 3,
    text_col: str = "translated_transcript",
) -> DataFrame:
    """Add ``summary`` (each text's top ``k`` sentences, in original order) and ``n_sentences``.

    A sentence's score is the sum of its distinct terms' frequencies within the text. Duplicate
    sentences and sentences without terms are excluded. All computation is per row.
    """
    df = compute_once(calls, _sentences=split_sentences(text_col))
    df = compute_once(
        df, _by_sentence=F.transform("_sentences", lambda sentence: tokens(sentence))
    )
    df = stop_words.blank(df, F.flatten("_by_sentence"), "_terms")
    df = compute_once(df, _ranked=_rank_sentences())
    top_positions = F.sort_array(F.slice("_ranked", 1, k)["position"])
    summary = F.array_join(
        F.transform(top_positions, lambda i: F.get("_sentences", i)), "\n"
    )
    count = F.array_size("_ranked").cast("bigint")
    return df.withColumns(
        {"n_sentences": count, "summary": F.when(count > 0, summary)}
    ).drop("_sentences", "_by_sentence", "_terms", "_ranked")


def _rank_sentences() -> Column:
    """Return the ``position`` of each distinct sentence that has terms, by descending score.

    Groups occurrences by term, emits the term's frequency for each sentence that contains it, and
    sums those weights per sentence.
    """
    positions = F.flatten(
        F.transform(
            "_by_sentence",
            lambda sentence_tokens, i: F.array_repeat(i, F.size(sentence_tokens)),
        )
    )
    words = F.arrays_zip(F.col("_terms").alias("term"), positions.alias("position"))
    occurrences = F.filter(words, lambda word: word["term"].isNotNull())

    def emit_weights(term_occurrences: Column) -> Column:
        return F.transform(
            F.array_distinct(term_occurrences["position"]),
            lambda position: F.struct(
                position.alias("position"), F.size(term_occurrences).alias("weight")
            ),
        )

    weights = F.flatten(
        F.transform(group_by_key(occurrences, lambda word: word["term"]), emit_weights)
    )
    scored = F.transform(
        group_by_key(weights, lambda entry: entry["position"]),
        lambda group: F.struct(
            F.get("_sentences", group[0]["position"]).alias("sentence"),
            F.struct(
                -total(group["weight"]), group[0]["position"].alias("position")
            ).alias("order"),
        ),
    )
    sentence_groups = group_by_key(scored, lambda entry: entry["sentence"])
    return F.sort_array(F.transform(sentence_groups, lambda group: group[0]["order"]))


def summarize_groups(
    calls: DataFrame,
    group_col: str,
    stop_words: StopWords,
    k: int = 3,
    text_col: str = "translated_transcript",
) -> DataFrame:
    """Return the top ``k`` sentences of each group as ``(group_col, rank, sentence, score)``.

    A sentence's score is the sum of its distinct terms' document frequencies within the group.
    The work is partitioned by term and by sentence, never by group alone.
    """
    # Wrap the group key in a struct to make the join null-safe.
    texts = rebalance_scan(
        materialize(calls.select(F.struct(group_col).alias("group"), text_col), "texts")
    )

    terms = stop_words.remove(texts, F.array_distinct(tokens(text_col)), "terms")
    exploded_terms = terms.select("group", F.explode("terms").alias("term"))
    weights = materialize(exploded_terms.groupBy("group", "term").count(), "weights")

    sentences = texts.select(
        "group", F.explode(split_sentences(text_col)).alias("sentence")
    ).distinct()
    sentences = stop_words.remove(
        sentences, F.array_distinct(tokens("sentence")), "terms"
    )
    sentences = compute_once(sentences, digest=F.unhex(F.sha2("sentence", 256)))
    # A sentence can be as long as a whole text, so keep it only on the row of its first term.
    sentence_terms = sentences.select(
        "*", F.posexplode("terms").alias("position", "term")
    ).select(
        "group",
        "digest",
        "term",
        F.when(F.col("position") == 0, F.col("sentence")).alias("sentence"),
    )
    scored = (
        join_skewed(sentence_terms, weights, ["group", "term"], ["digest"])
        .groupBy(F.col("group")[group_col].alias(group_col), "digest")
        .agg(
            F.collect_list("sentence")[0].alias("sentence"),
            F.sum("count").alias("score"),
        )
    )
    top_sentences = top_k_per_group(
        scored, [group_col], [F.desc("score"), "sentence"], k
    )
    return top_sentences.select(group_col, "rank", "sentence", "score")
