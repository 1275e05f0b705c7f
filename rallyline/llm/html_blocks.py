"""Parse an HTML page into text blocks, each with its position in the DOM.

Parsing is linear in the page length. Like a browser, the parser tolerates unclosed and unmatched
tags, and markup inside scripts and comments.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

# Subtree roles inferred from the markup, from weakest to strongest main-content signal.
CLUTTER, PLAIN, MAIN, ARTICLE = range(4)

_TOKEN_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(script|style|title|textarea|noscript|template|iframe)(?![^\s/>]).*?(?:</\1\b[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?
    | <[!?/][^>]*+>?
    | ([^<]++|<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_STYLE_ATTRIBUTE_PATTERN = re.compile("class|id|role|style|hidden", re.IGNORECASE)
_DIGITS_PATTERN = re.compile(r"[0-9]+")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Tags grouped by their HTML layout and closing rules.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FLOW_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre figure figcaption caption "
    "thead tbody tfoot tr summary".split()
)
_CONTAINER_TAGS = set(
    "div section article main header table td th center details address".split()
)
_BOILERPLATE_TAGS = set(
    "nav menu footer aside form fieldset dialog button select svg".split()
)
_BLOCK_TAGS = (
    _FLOW_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS - {"button", "select", "svg"}
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
}
# Keywords in a class, id or role that mark a subtree as boilerplate.
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination masthead footer contentinfo "
    "sidebar complementary widget related share sharing social newsletter subscribe search "
    "cookie cookies consent notice alert popup modal dialog comment comments replies".split()
)
# Names with these modifiers describe context, not the element: "has-sidebar", "tag-social".
_MODIFIER_WORDS = set(
    "has with without no open closed enabled layout tag category".split()
)


@dataclass(slots=True)
class Element:
    """A DOM element. ``node`` is a path hash that is stable across pages with the same layout.

    ``in_flow`` is true for an article and its descendants reached only via unstyled elements.
    ``branch`` distinguishes subtrees with the same role, such as multiple articles on one page.
    """

    tag: str
    node: int
    parent: Element | None = None
    role: int = PLAIN
    in_flow: bool = False
    branch: int = 0
    children: dict[str, int] = field(default_factory=dict)


@dataclass(slots=True)
class Block:
    """The text between two block boundaries. ``link_share`` is its link density."""

    text: str
    element: Element
    link_share: float


def extract_blocks(page: str) -> list[Block]:
    """Return a page's visible blocks in order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    for _raw_tag, closing_slash, tag, attributes, text in _TOKEN_PATTERN.findall(page):
        if text:
            parser.add_text(text)
        elif closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.end_block()
    return parser.blocks


def digest(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash that ignores digits, since templated text mostly varies in numbers."""
    return (
        xxhash.xxh3_64_intdigest(text.encode().translate(None, b"0123456789"), seed)
        >> 1
    )


class _BlockParser:
    """Tracks open elements and buffers the text since the last block boundary."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.current = Element("", 0)
        self.open_tags: Counter[str] = Counter()
        self.parts: list[str] = []
        self.link_chars = 0
        self.in_link = False
        # The inline boilerplate tag being skipped, and its nesting depth.
        self.skipped_tag, self.skipped_depth = "", 0

    def add_text(self, text: str) -> None:
        if not self.skipped_depth:
            text = html.unescape(text) if len(text) < 4000 else _unescape_long(text)
            self.parts.append(text)
            self.link_chars += self.in_link and len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self.current.tag, ()):
                self._pop()
            self._push(tag, attributes)
        elif tag in _VOID_TAGS:
            self.parts.append(" " if tag in ("br", "hr") else "")
        elif self.skipped_depth:
            self.skipped_depth += tag == self.skipped_tag
        elif tag in _BOILERPLATE_TAGS or _parse_style(attributes)[1] == CLUTTER:
            self.skipped_tag, self.skipped_depth = tag, not attributes.endswith("/")
        elif tag == "a":
            self.in_link = "href" in attributes.lower()

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self.in_link = False
            while self.open_tags[tag] and self._pop() != tag:
                pass
        elif self.skipped_depth:
            self.skipped_depth -= tag == self.skipped_tag
        elif tag == "a":
            self.in_link = False

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.blocks.append(
                    Block(text, self.current, min(self.link_chars / len(text), 1))
                )
            self.parts, self.link_chars = [], 0
        self.skipped_depth = 0

    def _push(self, tag: str, attributes: str) -> None:
        parent = self.current
        names, declared_role = _parse_style(attributes)
        selector = tag + names
        sibling_index = parent.children.get(selector, 0)
        parent.children[selector] = sibling_index + 1
        # Repeated paragraphs and items share a path hash; containers are also hashed by position.
        node = digest(
            selector, parent.node + (0 if tag in _FLOW_TAGS else sibling_index)
        )
        is_page_header = (
            tag == "header" or ".header." in f"{names}."
        ) and parent.role < MAIN
        if (
            CLUTTER in (parent.role, declared_role)
            or tag in _BOILERPLATE_TAGS
            or is_page_header
        ):
            role = CLUTTER
        else:
            role = ARTICLE if tag == "article" else max(parent.role, declared_role)
        if tag == "main":
            # Whole pages are sometimes wrapped in a form.
            role = max(role, MAIN)
        in_flow = role == ARTICLE and (
            tag == "article" or (parent.in_flow and not names)
        )
        branch = parent.branch if role == parent.role else len(self.blocks)
        self.current = Element(tag, node, parent, role, in_flow, branch)
        self.open_tags[tag] += 1

    def _pop(self) -> str:
        element = self.current
        self.current = element.parent
        self.open_tags[element.tag] -= 1
        return element.tag


def _parse_style(attributes: str) -> tuple[str, int]:
    """Return an element's normalised class, id and role names, and the role they imply."""
    if not _STYLE_ATTRIBUTE_PATTERN.search(attributes):
        return "", PLAIN
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    word_sets = [
        {part.lower() for part in _NAME_PART_PATTERN.findall(name)} for name in names
    ]
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = any(
        words & _BOILERPLATE_WORDS and not words & _MODIFIER_WORDS
        for words in word_sets
    )
    if is_hidden or is_boilerplate:
        role = CLUTTER
    else:
        role = MAIN if attrs.get("role") == "main" else PLAIN
    return (
        "".join(
            sorted({f".{_DIGITS_PATTERN.sub('', name).lower()}" for name in names})
        ),
        role,
    )


def _unescape_long(text: str) -> str:
    """Unescape HTML, first replacing invalid numeric references too long for Python to parse."""
    return html.unescape(re.sub(r"&#[0-9]{1000,};?", "�", text))
