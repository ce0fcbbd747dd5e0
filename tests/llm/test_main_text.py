"""All pages in these tests are synthetic, and some are intentionally malformed."""

import html
import re

from hypothesis import given
from hypothesis import strategies as st

from callsift.llm import queries
from callsift.llm.main_text import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_weights,
)
from tests.support import collect_by_key

STORY = "The river rose by two metres overnight and the bridge was closed until noon."
MENU = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))

PAGES = {
    None: "",
    "": "",
    "<html><body><nav>Only a menu</nav></body></html>": "",
    "no markup, 1 < 2": "no markup, 1 < 2",
    f"<div><ul>{MENU}</ul></div><div><h1>Flood</h1><p>{STORY}<p>{STORY}</div><div>{MENU}</div>": (
        f"Flood\n{STORY}\n{STORY}"
    ),
    f"""<body class="sidebar"><header>{STORY}</header><div id=cookie-notice><p>{STORY}</div>
    <main><article class="tag-social"><header><h1>Flood</h1></header><p>{STORY}</p>
    <div class="ad"><p>Buy now</p></div><p hidden>Unseen</p><form><input>Sign up</form>
    <ul><li>One<li>Two</ul><p>{STORY}</p></article><div><p>{STORY} {STORY}</p></div>
    <section class="comments"><article><p>{STORY * 9}</article></section></main>""": (
        f"Flood\n{STORY}\nOne\nTwo\n{STORY}"
    ),
    f"""<p title="a > b">{STORY} Un<b>bro</b>ken \t\n <a href=x>link</a> &amp;amp; &lt;p&gt;
    caf&eacute;&#33;<!-- <p>no --><script>if (a<b) x("</p>")</script> goes on<BR>next line""": (
        f"{STORY} Unbroken link &amp; <p> café! goes on\nnext line"
    ),
    f"<p>{STORY}</i></table> &#{'9' * 5000};<script>never closed": f"{STORY} \ufffd",
    f"<p>{STORY}<a href='never closed": STORY,
    "<div>" * 20_000 + STORY + "</span>" * 20_000 + "<!--" * 20_000: STORY,
    f"<p>{STORY}</p>" * 30_000: "\n".join([STORY] * 30_000),
}


def extract_texts(frame, sources, weights):
    pages = frame("html string, text int", [(source, 1) for source in sources])
    return [row.text for row in extract_main_text(pages, weights).collect()]


@given(st.lists(st.integers(-3, 3), max_size=12))
def test_find_max_subarray_returns_first_maximum(scores):
    spans = [
        slice(start, end)
        for end in range(len(scores) + 1)
        for start in range(end, -1, -1)
    ]
    assert find_max_subarray(scores) == max(spans, key=lambda span: sum(scores[span]))


def test_edge_case_pages_with_default_and_fitted_weights(frame):
    sources = list(PAGES) * 2
    fitted_weights = fit_weights(
        frame("html string", [(source,) for source in sources])
    )
    for weights in (TokenWeights(), fitted_weights):
        assert extract_texts(frame, sources, weights) == list(PAGES.values()) * 2


def test_supervised_fit_learns_layout_with_opaque_class_names(frame):
    def make_page(story):
        return f'<div class="zq"><p>{STORY * 3}</p></div><div class="kv"><p>{story}</p></div>'

    start = make_page("x").index('<div class="kv">') + 1
    labelled = [(make_page(STORY), [start, len(make_page(STORY)) - len("</div>")])] * 20
    labelled += [(make_page(STORY), None), (make_page(STORY), [None, 3])]
    weights = fit_weights(
        frame("html string, span array<int>", labelled), content="span"
    )
    assert extract_texts(frame, [make_page("Short news today.")], weights) == [
        "Short news today."
    ]
    assert extract_texts(frame, [make_page("Short news today.")], TokenWeights()) != [
        "Short news today."
    ]
    assert weights.of(True, "prose", "div.kv") > weights.of(True, "prose", "div.zq") > 0
    assert (
        weights.of(False, "prose", "div.zq>p")
        < weights.of(False, "prose", "div.kv>p")
        < 0
    )


def test_query_extracts_exact_article_text(spark, corpus, corpus_rows):
    def extract_article(source):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", source)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        return text, len(text)

    expected = {
        page["page_id"]: extract_article(page["html"]) for page in corpus_rows("pages")
    }
    assert (
        collect_by_key(queries.main_texts(spark, corpus), "page_id", "text", "n_chars")
        == expected
    )


def test_empty_table(spark, empty_corpus):
    assert queries.main_texts(spark, empty_corpus).collect() == []
