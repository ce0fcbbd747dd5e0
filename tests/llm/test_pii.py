"""All addresses and numbers in these tests are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callsift.llm import queries
from callsift.llm.deobfuscation import PREFILTER_PATTERN, deobfuscate
from callsift.llm.pii import find_pii, find_spans, redact
from tests.llm.support import write_corpus

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = "a|_|@|b.c|.|-| |+|(|0|0000|18|1.2|256|é|٣".split("|")
OBFUSCATIONS = [
    " at ",
    " dot ",
    "[at]",
    "(dot)",
    "one",
    " two ",
    "\u200b",
    "о",
    "＠",
    "plus ",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS + OBFUSCATIONS), max_size=25
).map("".join)


def is_valid_match(kind, candidate):
    digits = re.findall("[0-9]", candidate)[::-1]
    luhn_digits = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits)
    )
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    if kind == "ip":
        return max(map(int, candidate.split("."))) <= 255
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text):
    spans = [
        (*match.span(), kind, False)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


@settings(max_examples=1000, deadline=None)
@given(TEXT_STRATEGY)
def test_plain_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    spans = find_spans(text)
    assert [span for span in spans if not span.disguised] == find_reference_spans(text)
    assert not spans or re.search(PREFILTER_PATTERN, text)


@given(TEXT_STRATEGY)
def test_source_offsets_are_monotonic_and_exact_for_unchanged_characters(text):
    deobfuscated = deobfuscate(text)
    source_spans = [
        deobfuscated.source_span(i, i + 1) for i in range(len(deobfuscated.text))
    ]
    assert source_spans == sorted(source_spans)
    for character, (start, end) in zip(deobfuscated.text, source_spans):
        assert text[start:end] == character or character in "@.+123o"


@pytest.mark.parametrize(
    "kind, disguised",
    [
        ("email", "jane [at] example [dot] org"),
        ("email", "jane(AT)example.org"),
        ("email", "jane dot doe at mail dot example dot org"),
        ("email", "jane @ example.org"),
        ("email", "jаnе＠ехаmрlе．оrg"),
        ("email", "ja\u200bne@exam\u00adple.org"),
        ("email", "oﬃce@example.org"),
        ("ip", "192[.]0[.]2[.]1"),
        ("ip", "one nine two dot zero dot 2 dot ٣"),
        ("card", "４１１１ one one one one 1111–1111"),
        ("phone", "plus one two oh two, five five five-zero one four two"),
    ],
)
def test_obfuscated_pii_spans_have_exact_source_offsets(kind, disguised):
    text = f"😀 ﬁve\u200b notes; see: {disguised}; thanks"
    actual = [(s.kind, text[s.start : s.end]) for s in find_spans(text) if s.disguised]
    assert actual == [(kind, disguised)]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org at noon. Then stay at home.",
        "One or two of the nine came at six on the dot.",
        "Version 1.2.3, 300.1.1.1, 4111 1111 1111 1112 and +1 23.",
        "Привет, как дела? Fıve sİx",
    ],
)
def test_no_false_positives_in_prose(text):
    assert find_spans(text) == []


def test_corpus_spans_match_reference(corpus_rows):
    texts = [
        doc["text"]
        for doc in corpus_rows("documents")
        if re.search("[0-9]", doc["text"])
    ]
    assert [find_spans(text) for text in texts] == [
        find_reference_spans(text) for text in texts
    ]


def test_redact_handles_edge_cases(frame):
    pathological_text = (
        "a" * 300_000 + " " + "7" * 300_000 + ".1.1.1 " + "(at " * 50_000
    )
    cases = {
        None: None,
        "": "",
        "Nothing hère.": "Nothing hère.",
        "Mail a@192.0.2.1 or b (at) example (dot) org.": "Mail <EMAIL> or <EMAIL>.",
        pathological_text + "+1 202 555 0142": pathological_text + "<PHONE>",
    }
    docs = frame("text string, spans int", [(text, 1) for text in cases] * 2)
    assert redact(docs).collect() == [(text, 1) for text in cases.values()] * 2
    assert [len(row.spans) for row in find_pii(docs).collect()] == [0, 0, 0, 3, 1] * 2


def test_query_distinguishes_plain_and_obfuscated_spans(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=[(1, "😀 192.0.2.1@a.bc x[at]y.z"), (2, None)]
    )
    plain_spans = "email:2:16,ip:2:11"
    assert sorted(queries.personal_data(spark, corpus_dir).collect()) == [
        (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(plain_spans.encode()).hexdigest(),
            f"{plain_spans},email:17:25",
        ),
        (2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]


def test_empty_table(spark, empty_corpus):
    assert queries.personal_data(spark, empty_corpus).collect() == []
