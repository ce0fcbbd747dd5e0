"""Test column expressions against plain Python equivalents. Model replies are synthetic."""

import json
import random
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from callsift.functions import replies, requests, scores
from callsift.functions.arrays import group_by_key
from callsift.functions.text import (
    char_ngrams,
    normalize_key,
    extract_ngrams,
    split_sentences,
    tokens,
)
from tests.support import collect_by_key


@pytest.fixture
def text(spark):
    return F.col("text")


def assert_maps(frame, expression, expected):
    df = frame("text STRING", [(text,) for text in expected])
    assert collect_by_key(df, "text", expression) == expected


def test_tokens_extracts_letter_sequences_in_any_script(frame, text):
    expected = {
        "It's 2fast": ["it", "s", "fast"],
        "Ce\u0301Я 𝐀かな": ["ce", "я", "𝐀かな"],
        "12": [],
    }
    assert_maps(frame, tokens(text), expected | {None: None})


def test_split_sentences_and_normalize_key_trim_only_spaces(frame, text):
    assert_maps(
        frame, split_sentences(text), {" a b.\tc?!d\r\ne ": ["a b", "\tc", "d", "e"]}
    )
    assert_maps(
        frame, normalize_key(text), {" ÉA ": "éa", "\tA": "\ta", "  ": None, None: None}
    )


def test_char_ngrams_do_not_cross_word_boundaries(frame, text):
    expected = {"Ab𝐀 c": sorted(["a", "b", "𝐀", "c", "ab", "b𝐀", "ab𝐀"])}
    assert_maps(frame, F.sort_array(char_ngrams(text)), expected)


def test_extract_ngrams_skips_ngrams_containing_null(frame):
    arrays = [
        list(words)
        for size in range(6)
        for words in product(["a", "bb", None], repeat=size)
    ]
    df = frame("words ARRAY<STRING>", [(words,) for words in arrays])
    for words, result in df.select("words", extract_ngrams("words", 2, 3)).collect():
        ngrams = [words[i : i + n] for n in (2, 3) for i in range(len(words) - n + 1)]
        assert sorted(result) == sorted(
            {" ".join(ngram) for ngram in ngrams if None not in ngram}
        )


def test_group_by_key_returns_sorted_groups(frame):
    arrays = [
        list(items) for size in range(5) for items in product([3, 1, 2], repeat=size)
    ]
    df = frame("items ARRAY<INT>", [(items,) for items in arrays])
    for items, result in df.select("items", group_by_key(F.col("items"))).collect():
        assert result == [list(group) for _, group in groupby(sorted(items))]


def test_rounded_ratio_is_exact_and_rounds_half_away_from_zero(frame):
    rng = random.Random(1)
    pairs = [(n, d) for n in range(-30, 31) for d in (8, 40, 200, 7)]
    pairs += [
        (rng.randint(-(2**62), 2**62), rng.randint(2**58, 2**62)) for _ in range(200)
    ]
    ratio = scores.rounded_ratio(F.col("n"), F.col("d"), 2)
    for n, d, actual in (
        frame("n BIGINT, d BIGINT", [*pairs, (1, 0)]).select("*", ratio).collect()
    ):
        expected = (
            d and float((Decimal(n) / d).quantize(Decimal("0.01"), ROUND_HALF_UP)) + 0.0
        )
        assert repr(actual) == repr(expected if d else None)


def test_all_four_decimal_scores_convert_exactly(spark):
    scores_df = spark.range(-10_000, 10_001).withColumn(
        "sentiment", F.col("id") / 10_000
    )
    converted_df = scores_df.select(
        "id", scores.to_scaled_score(), scores.round_score()
    )
    for expected, scaled, rounded in converted_df.collect():
        assert scaled == expected
        assert rounded == Decimal(expected).scaleb(-4).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )


def test_polarity_thresholds_are_inclusive(frame):
    expected = {
        0.25: "Positive",
        0.2499: "Neutral",
        -0.2499: "Neutral",
        -0.25: "Negative",
        None: None,
    }
    df = frame("sentiment DOUBLE", [(score,) for score in expected])
    assert collect_by_key(df, "sentiment", scores.polarity()) == expected


def test_is_json_accepts_only_a_single_complete_value(frame, text):
    valid = ["{}", " [1, {}]\n", "null", "3", '"a"', '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        " ",
        "{",
        "{} x",
        "{}]",
        "{}{}",
        "1, 2",
        "{'a': 1}",
        "NaN",
        "[1,]",
        '"\n"',
    ]
    assert_maps(
        frame,
        replies.is_json(text),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_completion_is_extracted_from_first_choice(frame, text):
    expected = {
        '{"choices": [{"messages": " a\\n\\u00e9"}, {"messages": "b"}]}': " a\né",
        '{"choices": [{"messages": {"a": [1, true]}}]}': '{"a":[1,true]}',
        '{"choices": [{"messages": "null"}]}': "null",
        json.dumps({"choices": [{"messages": "a🙂" * 9000}]}): "a🙂" * 9000,
        '{"choices": [{"messages": null}]}': None,
        '{"choices": [{}, {"messages": "b"}]}': None,
        '{"Choices": [{"messages": "a"}]}': None,
        '{"choices": [{"messages": "a"}]} trailing': None,
    }
    assert_maps(
        frame, replies.extract_json_text(text, replies.COMPLETION_PATH), expected
    )


def test_parse_score_validates_and_rounds_without_precision_loss(frame, text):
    accepted = {
        "0.285": "0.29",
        "-0.285": "-0.29",
        "0.284" + "9" * 60: "0.28",
        "\t1.000\r\n": "1.00",
        "-10E-1": "-1.00",
        "0.999": "1.00",
        "5e-3": "0.01",
        "4.9e-3": "0.00",
        "0.001e+2": "0.10",
        "-0": "0.00",
        "0e999999999999": "0.00",
        "1e-999999999999": "0.00",
    }
    rejected = [
        "1.004",
        "1." + "0" * 60 + "1",
        "1e999999999999",
        "10",
        "NaN",
        "0,4",
        ".5",
        "01",
        "",
        None,
    ]
    score = replies.parse_score(text, 2).cast("string")
    assert_maps(frame, score, accepted | dict.fromkeys(rejected))


def test_match_candidate_label_returns_candidate_casing(frame, text):
    label = replies.match_candidate_label(text, F.lit(["Fees", "fees"]))
    assert_maps(
        frame, label, {"fees": "fees", "FEES": "Fees", "fees ": None, None: None}
    )


def test_parse_topic_list_keeps_only_short_numbered_lines(frame, text):
    reply = "Sure:\r\n1. Late  Parcel \r2)\tFEES\n 3. indented\n4.\n5. a b c d e f\n10. late parcel"
    assert_maps(
        frame, replies.parse_topic_list(text), {reply: ["late parcel", "fees"], "": []}
    )


def test_request_builders_return_struct_and_propagate_null(frame, text):
    df = frame("text STRING", [('"a"\\\n',), (None,)])
    classify_col = requests.build_classification_request(text, F.lit(["x"]), "Pick one")
    actual = collect_by_key(
        df, "text", requests.build_translation_request(text), classify_col
    )
    translation, classification = actual['"a"\\\n']
    assert translation.messages == [
        ("system", requests.TRANSLATION_INSTRUCTION),
        ("user", '"a"\\\n'),
    ]
    assert translation.options == "{}"
    assert (classification.labels, json.loads(classification.options)) == (
        ["x"],
        {"task_description": "Pick one"},
    )
    assert actual[None] == (None, None)


def test_extract_json_text_preserves_numeric_literals(frame):
    literals = ["1e400", "12345678901234567890.123", '[-0.10,{"a1":"2\\"3","b":4E+2}]']
    bodies = [(f'{{"n": 1, "label": {value}}}',) for value in [*literals, '"7.0"']]
    labels_df = frame("body STRING", bodies).select(
        replies.extract_json_text(F.col("body"), "$.label")
    )
    assert [label for (label,) in labels_df.collect()] == [*literals, "7.0"]
