"""Parse a web page into text blocks and extract features from each block and its neighbours."""

from __future__ import annotations

import re
from collections.abc import Sequence
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

# Block-level elements, void elements, and elements whose content is never body text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements implicitly closed by a start tag of the same name, unless a listed scope lies in between.
_SIBLING_SCOPES = {
    "li": ("ul", "ol", "menu"),
    "td": ("table",),
    "tr": ("table",),
    "a": (),
}

# Tags, roles, and class or id keywords that indicate boilerplate or main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Classes with these prefixes describe the layout or topic, as in "has-sidebar".
_MODIFIER_CLASS = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Markup that HTMLParser fails on: marked sections and overlong character references.
_MARKED_SECTION = re.compile(r"<!\[(?!CDATA\[)")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
_TRUNCATED_MARKUP = re.compile("<[A-Za-z/!?]")


class Block(NamedTuple):
    """The text between two block boundaries, with context from its enclosing elements."""

    text: str
    link_density: float
    is_heading: bool
    # 2 inside <article>, 1 inside any other element marked as content, otherwise 0.
    content_level: int
    # Number of enclosing boilerplate elements, such as menus, sidebars and forms.
    furniture_depth: int


class _Element(NamedTuple):
    tag: str
    is_unread: bool = False
    is_link: bool = False
    is_heading: bool = False
    content_level: int = 0
    furniture_depth: int = 0


def _create_element(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> _Element:
    keywords: set[str] = set()
    if attributes and tag in _BLOCK_TAGS and tag not in ("html", "body"):
        attribute_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        )
        keywords = set(
            map(str.lower, _NAME_WORDS.findall(_MODIFIER_CLASS.sub("", attribute_text)))
        )
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style") or ""
    )
    is_page_header = (
        tag == "header" or "header" in keywords
    ) and not parent.content_level
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or is_page_header
        or bool(keywords & _BOILERPLATE_WORDS)
    )
    level = (
        2
        if tag == "article"
        else int(tag == "main" or not _CONTENT_WORDS.isdisjoint(keywords))
    )
    return _Element(
        tag,
        is_unread=parent.is_unread or tag in _IGNORED_TAGS or bool(is_hidden),
        is_link=parent.is_link or (tag == "a" and "href" in attributes),
        is_heading=tag in _HEADING_TAGS if tag in _BLOCK_TAGS else parent.is_heading,
        content_level=max(parent.content_level, level),
        furniture_depth=0 if tag == "main" else parent.furniture_depth + is_boilerplate,
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("")]
        self._depths: dict[str, list[int]] = {}
        self._pieces: list[str] = []
        self._linked = 0
        self._place = self._open[0]

    def _depth(self, tag: str) -> int:
        """Return the stack depth of the innermost open ``tag`` element, or 0 if none is open."""
        return (self._depths.get(tag) or [0])[-1]

    def _close(self, tag: str) -> None:
        if depth := self._depth(tag):
            while len(self._open) > depth:
                if self._open[-1].tag in _BLOCK_TAGS:
                    self.end_block()
                self._depths[self._open.pop().tag].pop()

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._place
            link_density = self._linked / (len(text) - text.count(" "))
            self.blocks.append(
                Block(
                    text,
                    link_density,
                    element.is_heading,
                    element.content_level,
                    element.furniture_depth,
                )
            )
        self._pieces, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].is_unread:
            self.end_block()
            self._close("p")
        elif tag == "br":
            self._pieces.append(" ")
        scopes = _SIBLING_SCOPES.get(tag)
        if scopes is not None and all(
            self._depth(scope) < self._depth(tag) for scope in scopes
        ):
            self._close(tag)
        if tag not in _VOID_TAGS:
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(_create_element(self._open[-1], tag, dict(attrs)))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].is_unread:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unread:
            self._place = element
            self._pieces.append(data)
            if element.is_link:
                self._linked += len("".join(data.split()))


def parse_blocks(html: str) -> list[Block]:
    """Return a page's non-empty blocks in order, with entities decoded and whitespace collapsed.

    Unclosed and unmatched tags are tolerated. A line break counts as whitespace within its block.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_REFERENCE.sub("\ufffd", _MARKED_SECTION.sub("<!", html)))
    if not _TRUNCATED_MARKUP.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.blocks


FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "in_furniture",
    "in_content",
)


def describe(blocks: Sequence[Block]) -> np.ndarray:
    """Build the feature matrix for a page, with one row of ``FEATURES`` per block.

    ``in_content`` is 1 inside the page's most specific content element and -1 outside it. It is 0
    for all blocks if the page has no content markers, or they cover too little text to be reliable.
    A boilerplate element enclosing both the article and all other text is treated as a wrapper.
    """
    word_counts = np.array([0, *(block.text.count(" ") + 1 for block in blocks), 0])
    densities = np.array([0, *(block.link_density for block in blocks), 0])
    is_heading, levels, depths = (
        np.array([block[2:] for block in blocks]).reshape(-1, 3).T
    )
    non_link_words = word_counts[1:-1] * (1 - densities[1:-1])
    min_depth = min(depths[non_link_words > 0], default=0)
    in_boilerplate = depths > (min_depth if 2 in levels[depths == min_depth] else 0)
    non_link_words[in_boilerplate] = 0
    reliable_levels = [
        level
        for level in (1, 2)
        if non_link_words[levels >= level].sum() > non_link_words.sum() / 5
    ]
    in_content = (
        np.where(levels >= max(reliable_levels), 1, -1)
        if reliable_levels
        else np.zeros(len(blocks))
    )
    text_features = [
        word_counts[1:-1],
        densities[1:-1],
        word_counts[:-2],
        densities[:-2],
        word_counts[2:],
        densities[2:],
    ]
    return np.column_stack([*text_features, is_heading, in_boilerplate, in_content])
