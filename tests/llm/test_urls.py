import random

import pytest

from callsift.llm.components import find_min_id_components
from callsift.llm.urls import extract_declared_links, filter_urls, create_rule_table
from tests.llm.support import brute_force_components
from tests.support import bag, collect_by_key, get_physical_plan

LINKS_SCHEMA = "source string, target string"
RULES = [
    ("block", "bad.test", "/"),
    ("allow", "Docs.Bad.test", "/open/"),
    ("block", "docs.bad.test", "/open/drafts/"),
    ("block", "tie.test", "/x"),
    ("allow", "tie.test", "/x"),
    ("block", "a.even.test", "/"),
    ("allow", "even.test", "/12"),
    ("block", None, "/"),
    ("maybe", "fine.test", "/"),
]

# URL -> (host, path, rule, verdict, alias_rule). alias_rule is set when an alias's rule decided.
EXPECTED_URL_RESULTS = {
    "https://bad.test/a?q=/b#c": ("bad.test", "/a", "bad.test/", "block", None),
    "HTTP://WWW.BAD.TEST/Ä": ("www.bad.test", "/Ä", "bad.test/", "block", None),
    "http://notbad.test/": ("notbad.test", "/", None, "allow", None),
    "http://bad.test": ("bad.test", "", None, "allow", None),
    "http://docs.bad.test/open/1": (
        "docs.bad.test",
        "/open/1",
        "docs.bad.test/open/",
        "allow",
        None,
    ),
    "http://docs.bad.test/open/drafts/": (
        "docs.bad.test",
        "/open/drafts/",
        "docs.bad.test/open/drafts/",
        "block",
        None,
    ),
    "http://tie.test/xy": ("tie.test", "/xy", "tie.test/x", "allow", None),
    "http://a.even.test/123": ("a.even.test", "/123", "even.test/12", "allow", None),
    "http://fine.test/?to=http://bad.test/": ("fine.test", "/", None, "allow", None),
    "https://short.test/1#top": ("short.test", "/1", None, "block", "bad.test/"),
    "http://short.test/1?other": ("short.test", "/1", None, "allow", None),
    "http://moved.test/": ("moved.test", "/", None, "block", "bad.test/"),
    "http://mirror.test/": ("mirror.test", "/", None, "allow", "docs.bad.test/open/"),
    "http://long.test/"
    + "x" * 50_000: ("long.test", "/" + "x" * 50_000, None, "allow", None),
    "bad.test/no-scheme": ("", "", None, "allow", None),
    "": ("", "", None, "allow", None),
    None: ("", "", None, "allow", None),
}
REDIRECTS = [
    ("http://short.test/1", "http://hop.test/"),
    ("http://hop.test/", "http://short.test/1"),
    ("http://hop.test/", "https://bad.test/never-crawled"),
    ("http://bad.test/old", "http://moved.test/"),
    ("http://mirror.test/", "http://docs.bad.test/open/1"),
    ("http://mirror.test/", "http://docs.bad.test/open/drafts/"),
    ("http://notbad.test/", None),
    (None, "http://bad.test/old"),
]


def test_applies_rules_and_propagates_blocks_to_aliases_unless_one_is_allowed(
    spark, frame
):
    pages_df = frame(
        "url string, verdict int, node int",
        [(url, 1, 2) for url in EXPECTED_URL_RESULTS] * 2,
    )
    result_df = filter_urls(
        pages_df, create_rule_table(spark, RULES), frame(LINKS_SCHEMA, REDIRECTS * 2)
    )
    assert result_df.columns == [
        "url",
        "node",
        "host",
        "path",
        "rule",
        "verdict",
        "alias_rule",
    ]
    assert bag(result_df) == {
        (url, 2, *expected): 2 for url, expected in EXPECTED_URL_RESULTS.items()
    }
    assert "Python" not in get_physical_plan(result_df)


@pytest.mark.parametrize("urls", [[], [("http://bad.test/",)]])
def test_allows_all_urls_without_rules_or_links(spark, frame, urls):
    result_df = filter_urls(
        frame("url string", urls), create_rule_table(spark, []), frame(LINKS_SCHEMA, [])
    )
    assert [row.verdict for row in result_df.collect()] == ["allow"] * len(urls)


def test_declared_links_are_resolved_against_page_url(frame):
    base_url = "https://site.test/a/b/c?x=1"
    expected_targets = {
        '<link rel="canonical" href="http://far.test/?a=1&amp;b=2">': "http://far.test/?a=1&b=2",
        "<LINK HREF='/top' REL=Canonical>": "https://site.test/top",
        "<link rel=canonical href=//cdn.test/p>": "https://cdn.test/p",
        '<link rel="canonical" href="../d/./e?u=../f">': "https://site.test/a/d/e?u=../f",
        '<link rel="canonical" href="../../../..">': "https://site.test/",
        '<link rel="canonical" href="?page=1">': "https://site.test/a/b/c?page=1",
        """<meta http-equiv="Refresh" content="0; URL='next'">""": "https://site.test/a/b/next",
        '<meta http-equiv="refresh" content="30">': None,
        '<link rel="stylesheet" href="/s.css">': None,
        '<!-- <link rel="canonical" href="/old"> -->': None,
        """<script>w('<link rel="canonical" href="/js">')</script>""": None,
        "<link " * 50_000: None,
        None: None,
    }
    null_url_page = (None, '<link rel="canonical" href="/top">')
    pages_df = frame(
        "url string, html string",
        [*((base_url, html) for html in expected_targets), null_url_page],
    )
    assert bag(extract_declared_links(pages_df)) == {
        (base_url, target): 1 for target in expected_targets.values() if target
    }


def test_connected_components_match_brute_force(frame):
    rng = random.Random(1)
    chain = [(n, n + 1) for n in range(60)]
    star = [(n, 150) for n in range(100, 200) if n != 150]
    edges = chain + star + [tuple(rng.sample(range(300, 500), 2)) for _ in range(120)]
    components_df = find_min_id_components(
        frame("a long, b long", [*edges, *chain, (900, 900), (None, 901)])
    )
    nodes = {node for edge in edges for node in edge}
    assert collect_by_key(components_df, "node", "component") == brute_force_components(
        nodes, edges
    )
