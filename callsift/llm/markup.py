"""Parse HTML into a flat list of tag and text tokens, with context for boilerplate detection.

The parser accepts any input and runs in a single pass. An unclosed tag, comment or script extends
to the end of the page, and unmatched end tags are ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

# Elements that continue a text block. All others mark a block boundary.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q "
    "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
# Block elements that hold body text. Outside an article, all other blocks are containers.
PROSE_TAGS = frozenset(
    "blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre table tbody "
    "td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose end tag may be omitted before another element of the same type.
OPTIONAL_END_TAGS = frozenset("dd dt li option p td th tr".split())

# Boilerplate is identified by tag name and by keywords in the class, id or role attribute.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's role.
MODIFIER_NAMES = frozenset("category has no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)[^>]*>?|\Z)
      | (?P<end>/)?(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | [!?/][^>]*>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LETTERS_PATTERN = re.compile("[a-z]+")
_NUMERIC_ENTITY_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")


class Token(NamedTuple):
    """A tag, or the text between two tags, starting at ``offset`` in the page.

    ``kind`` is ``furniture`` (boilerplate), ``link``, ``inline``, ``prose`` or ``container``; text
    tokens inherit it from their enclosing elements. ``context`` identifies the nearest container
    with a descriptive name, if any, followed by the tag name for tag tokens.
    """

    offset: int
    text: str | None
    kind: str
    context: str | None
    ends_block: bool = False


class Page(NamedTuple):
    """A page's tokens and the offset range of the main content declared in its markup, if any."""

    tokens: list[Token]
    declared: range | None


class _Element(NamedTuple):
    name: str
    tag: Token
    text_kind: str
    landmark: str | None
    declares: str | None
    in_content: bool


def parse_page(source: str) -> Page:
    """Tokenize a page. Its declared content is the only outermost article, else the only main."""
    tokens: list[Token] = []
    root = _Element(
        "", Token(0, None, "container", None), "container", None, None, False
    )
    stack, open_tag_counts = [root], Counter()
    declared_spans: dict[str, list[range]] = {"article": [], "main": []}

    def close_element(name: str, offset: int) -> _Element:
        while True:
            element = stack.pop()
            open_tag_counts[element.name] -= 1
            if element.declares:
                spans = declared_spans[element.declares]
                span = range(element.tag.offset + 1, offset)
                while spans and spans[-1].start in span:
                    spans.pop()
                spans.append(span)
            if element.name == name:
                return element

    def add_text(start: int, end: int) -> None:
        if start < end:
            tokens.append(
                Token(start, source[start:end], stack[-1].text_kind, stack[-1].landmark)
            )

    position = 0
    for match in _MARKUP_PATTERN.finditer(source):
        offset = match.start()
        add_text(position, offset)
        position = match.end()
        if not match["name"]:
            continue
        name = match["name"].lower()
        if not match["end"]:
            innermost = stack[-1].name
            if (
                name == innermost
                and name in OPTIONAL_END_TAGS
                or innermost == "p"
                and _closes_paragraph(name)
            ):
                close_element(innermost, offset)
            element = _open_element(name, match["rest"], offset, stack[-1])
            tokens.append(element.tag)
            if name not in VOID_TAGS and not (
                name == "svg" and match["rest"].endswith("/")
            ):
                stack.append(element)
                open_tag_counts[name] += 1
        elif open_tag_counts[name]:
            tokens.append(Token(offset, *close_element(name, offset).tag[1:]))
    add_text(position, len(source))
    close_element(root.name, len(source))
    return Page(
        tokens,
        next((spans[0] for spans in declared_spans.values() if len(spans) == 1), None),
    )


def render_plain_text(tokens: Iterable[Token]) -> str:
    """Render one line per block, decoding entities, collapsing whitespace and dropping boilerplate."""
    blocks: list[list[str]] = [[]]
    for token in tokens:
        if token.ends_block:
            blocks.append([])
        elif token.text and token.kind != "furniture":
            # Truncate numeric entities, as Python rejects integers with thousands of digits.
            # Eight digits already exceed the Unicode range.
            blocks[-1].append(
                html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", token.text))
            )
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def _closes_paragraph(name: str) -> bool:
    return name not in INLINE_TAGS and name not in (
        "br",
        "button",
        "input",
        "select",
        "svg",
    )


def _open_element(
    name: str, raw_attributes: str, offset: int, parent: _Element
) -> _Element:
    attributes = {
        key: value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(raw_attributes.lower())
    }
    labels = " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split()
    label_words = [
        w for w in map(_LETTERS_PATTERN.findall, labels) if MODIFIER_NAMES.isdisjoint(w)
    ]
    keywords = {word for label in label_words for word in label}
    if name == "article" or attributes.get("itemprop") == "articlebody":
        content_role = "article"
    else:
        content_role = "main" if "main" in (name, attributes.get("role")) else None

    # An article's header holds its title, so keep it. Classes on html and body are uninformative.
    boilerplate_hints = ({name} & BOILERPLATE_TAGS) | (keywords & BOILERPLATE_NAMES)
    boilerplate_hints -= {"header"} if parent.in_content else set()
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    if (
        parent.text_kind == "furniture"
        or name not in ("html", "body")
        and (boilerplate_hints or is_hidden)
    ):
        kind, content_role = "furniture", None
    elif name in INLINE_TAGS:
        kind = "link" if "href" in attributes else "inline"
    else:
        kind = "prose" if name in PROSE_TAGS or parent.in_content else "container"

    landmark = parent.landmark
    if (
        name not in INLINE_TAGS
        and name not in PROSE_TAGS
        and (keywords or boilerplate_hints or content_role)
    ):
        landmark = ".".join([name, *sorted(keywords)])
    inherits_kind = (
        kind == "inline" or parent.text_kind == "link" and kind != "furniture"
    )
    ends_block = parent.text_kind != "furniture" and (
        name == "br" or _closes_paragraph(name)
    )
    tag = Token(offset, None, kind, landmark and f"{landmark}>{name}", ends_block)
    text_kind = parent.text_kind if inherits_kind else kind
    return _Element(
        name,
        tag,
        text_kind,
        landmark,
        content_role,
        parent.in_content or bool(content_role),
    )
