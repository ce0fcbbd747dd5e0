"""Test topic discovery, merging and summarization. All texts are synthetic."""

import hashlib
import random
import string
from itertools import combinations

import pytest

from callsift.learning.synonyms import build_semantic_taxonomy
from callsift.operators import components, discovery, joins, proposals, summaries
from callsift.operators.ranking import top_k_per_group
from callsift.operators.sampling import sample_calls
from callsift.operators.stop_words import StopWords
from callsift.queries.topics import consolidate_topics_by_meaning
from callsift.reports.aspects import compute_aspect_opinions
from tests.support import bag, collect_by_key, get_physical_plan

TEXTS_SCHEMA = "translated_transcript STRING, date_created DATE"
PROPOSALS_SCHEMA = "run_id BIGINT, topic STRING"


@pytest.fixture(scope="module")
def stop_words(word_lists):
    return StopWords(word_lists.table("stop_words"))


@pytest.mark.parametrize("page_size", [2, 2000])
def test_proposed_topics_share_no_words_regardless_of_page_size(
    frame, stop_words, monkeypatch, page_size
):
    monkeypatch.setattr(discovery, "PAGE_SIZE", page_size)
    texts = [f"hello the box left in rain {n}" for n in range(3)]
    texts += [f"hello and rain, a fee {n}" for n in range(2)] + ["boiler plate"] * 9
    topics_df = discovery.propose_topics(
        frame(TEXTS_SCHEMA, [(text,) for text in texts]), stop_words
    )
    assert collect_by_key(topics_df, "rank", "topic", "n_texts") == {
        1: ("box left in rain", 3),
        2: ("fee", 2),
    }


def test_sampling_depends_only_on_seed_and_key(spark):
    def get_hash_bucket(call_id):
        return int(hashlib.md5(f"42:{call_id}".encode()).hexdigest()[:8], 16) % 100

    calls_df = spark.range(-50, 500).selectExpr(
        "id AS interaction_id", "'same text' AS transcript"
    )
    expected = {
        (call_id,): 1 for call_id in range(-50, 500) if get_hash_bucket(call_id) < 30
    }
    for partitioned_df in (calls_df.coalesce(1), calls_df.repartition(5)):
        assert bag(sample_calls(partitioned_df), "interaction_id") == expected


def test_single_text_yields_no_topics(frame, stop_words):
    assert discovery.propose_topics(
        frame(TEXTS_SCHEMA, [("alone here",)]), stop_words
    ).isEmpty()


def test_phrase_is_counted_once_per_call(frame, stop_words):
    texts = [f"wet box, wet box the {letter}x {letter}y" for letter in "abcdefghij"] + [
        "123456"
    ]
    phrases_df = discovery.find_frequent_phrases(
        frame(TEXTS_SCHEMA, [(text,) for text in texts]), stop_words, 0.5
    )
    assert set(bag(phrases_df)) == {("wet box", 10, 11), ("box wet", 10, 11)}


def test_frequent_phrases_are_counted_exactly_among_many_rare_phrases(
    frame, stop_words
):
    rare_phrases = [
        f"rare {first}{second}"
        for first, second in combinations(string.ascii_lowercase, 2)
    ]
    texts = random.Random(2).sample(
        ["wet box"] * 400 + ["late fee"] * 199 + (rare_phrases * 2)[:401], 1000
    )
    calls_df = frame(TEXTS_SCHEMA, [(text,) for text in texts]).repartition(2)
    phrase_counts = collect_by_key(
        discovery.find_frequent_phrases(calls_df, stop_words, 0.4),
        "phrase",
        "approx_calls",
    )
    assert phrase_counts == {"wet box": 400}


def test_connected_components_converges_in_few_iterations_on_long_chain(
    spark, frame, monkeypatch
):
    materialized_labels = []
    original_materialize = components.materialize
    monkeypatch.setattr(
        components,
        "materialize",
        lambda df, label: materialized_labels.append(label)
        or original_materialize(df, label),
    )
    edges_df = frame(
        "node BIGINT, other BIGINT", [(n, n + 1) for n in range(199) if n != 149]
    )
    components_df = components.connected_components(
        spark.range(201).toDF("node"), edges_df
    )
    assert sorted(bag(components_df, "component").values()) == [1, 50, 150]
    assert materialized_labels.count("merges") <= 12


def test_topic_families_match_brute_force_jaccard_clustering(frame):
    rng = random.Random(11)
    vocabulary = [f"w{n}" for n in range(40)]
    topics = sorted(
        {" ".join(rng.choices(vocabulary, k=rng.randint(1, 5))) for _ in range(150)}
    )
    family_by_topic = {topic: {topic} for topic in topics}
    for left, right in combinations(topics, 2):
        left_words = set(left.split())
        right_words = set(right.split())
        if 2 * len(left_words & right_words) >= len(left_words | right_words):
            merged = family_by_topic[left] | family_by_topic[right]
            family_by_topic.update(dict.fromkeys(merged, merged))
    families_df = proposals.group_topic_families(
        frame(PROPOSALS_SCHEMA, [(1, topic) for topic in topics])
    )
    assert collect_by_key(
        families_df, "topic", "family", "family_size", "family_runs"
    ) == {
        topic: (min(members), len(members), 1)
        for topic, members in family_by_topic.items()
    }


def test_proposals_are_grouped_semantically_regardless_of_word_order(frame):
    expected = {
        "courier box": ("courier box", "courier box"),
        "box of the parcel": ("courier box", "courier box"),
        "customs courier": ("courier box", "customs courier"),
        "parcel customs issues": ("courier box", "customs courier"),
        "courier drivers": ("courier box", "parcel driver"),
        "parcel driver": ("courier box", "parcel driver"),
        "faded color issues": ("faded color issues", "faded color issues"),
        "color fading complaints": ("faded color issues", "faded color issues"),
        "late delivery": ("late delivery", "late delivery"),
        "late fee": ("late fee", "late fee"),
        "problems": ("problems", "problems"),
    }
    taxonomy_df = build_semantic_taxonomy(
        frame(PROPOSALS_SCHEMA, list(enumerate([*expected, "courier box"])))
    )
    assert collect_by_key(taxonomy_df, "proposal", "topic", "subtopic") == expected


def test_supplied_proposals_merge_only_with_synonyms(spark, data_root):
    taxonomy_df = consolidate_topics_by_meaning(spark, str(data_root / "sf0.01"))
    assignments = collect_by_key(taxonomy_df, "proposal", "topic", "subtopic")
    assert (
        assignments["login password"]
        == assignments["account password"]
        != assignments["account code"]
    )
    assert assignments["battery charger"] == assignments["power charger"]
    assert (
        assignments["invoice fee"][0]
        == assignments["payment card"][0]
        != assignments["tariff fee"][0]
    )


def test_aspects_are_extracted_only_from_customer_opinions(frame, enrich, stop_words):
    texts = [
        (
            1,
            "Customer: the box is bad. The box is bad! Lid is not. good box Agent: terrible box",
        ),
        (2, "The box is not good. Plain box. Terrible lid"),
    ]
    calls_df = frame("interaction_id BIGINT, translated_transcript STRING", texts)
    assert bag(compute_aspect_opinions(calls_df, enrich.scorer, stop_words)) == {
        ("box", 2, 4, 1, 3, -0.25): 1
    }


def test_summary_keeps_top_sentences_in_original_order(frame, stop_words):
    expected_by_text = {
        "Fee. Wet box! That is. Box?\n box . Box. Late": (5, "Wet box\nBox\nbox"),
        "one. two. three. four": (4, "one\ntwo\nthree"),
        "the... 123": (0, None),
    }
    summaries_df = summaries.summarize_texts(
        frame(TEXTS_SCHEMA, [(text,) for text in expected_by_text]), stop_words
    )
    assert (
        collect_by_key(summaries_df, "translated_transcript", "n_sentences", "summary")
        == expected_by_text
    )
    assert "Exchange" not in get_physical_plan(summaries_df)


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_k_per_group(
            spark.range(0, 99, 1, 3).selectExpr("id % 2 AS k", "id"), ["k"], ["id"], 3
        )
    )
    assert "Partial" in plan.partition("Exchange")[2]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_join_salts_hot_keys_when_table_is_too_large_to_broadcast(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(1000).selectExpr("id AS key", "-id AS value")
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    try:
        joined_df = joins.join_skewed(skewed_df, lookup_df, ["key"], ["id"], how)
        assert bag(joined_df) == bag(skewed_df.join(lookup_df, "key", how))
        rows_per_partition = bag(joined_df.selectExpr("spark_partition_id()"))
    finally:
        for name in conf_overrides:
            spark.conf.unset(name)
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 4
