"""Split a web page into blocks of visible text, tolerating malformed HTML."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple

# Page regions inferred from markup, from least to most likely to be main content. FURNITURE is boilerplate.
FURNITURE, ARTICLE_HEADER, UNMARKED, MAIN, ARTICLE = range(5)

# HTML tags grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        "address article blockquote body caption center dd details div dl dt fieldset figcaption figure hr legend li main "
        "ol p pre section summary table tbody td tfoot th thead tr ul".split()
    )
)
# Elements with optional end tags, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disqus foot footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sharing side sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# Keywords that indicate an article wrapper, as in "content-sidebar-wrap".
WRAPPER_NAMES = frozenset(
    "article container content entry layout main page post wrap wrapper".split()
)
_CONTENT_NAME = re.compile(
    r"(?<!\S)(?:article|content|entry|main|post|story)(?:[-_]?(?:body|content|text))?(?!\S)"
)
# Modifiers such as "has-sidebar" describe a layout or topic rather than the element itself.
_MODIFIER_NAME = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Character references with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{500,}")


class TextBlock(NamedTuple):
    text: str
    link_density: float
    region: int
    tag: str
    container: int


class _Element(NamedTuple):
    tag: str = ""
    region: int = UNMARKED
    is_unseen: bool = False
    in_link: bool = False
    # Tag, ID and parent block ID of the nearest block-level element (this element or an ancestor).
    block_tag: str = ""
    block: int = 0
    container: int = 0


def extract_text_blocks(html: str, unwrap: bool = False) -> list[TextBlock]:
    """Return non-empty text blocks in document order, decoding character references and collapsing whitespace.

    With ``unwrap``, a form, article or wrapper containing an ``<h1>`` is not classified as boilerplate,
    even if its tag or attributes suggest otherwise.
    """
    parser = _BlockParser().read(html)
    return (
        _BlockParser(parser.around_headlines).read(html) if unwrap else parser
    ).blocks


class _BlockParser(HTMLParser):
    def __init__(self, h1_ancestor_ids: Container[int] = ()) -> None:
        super().__init__()
        self.blocks: list[TextBlock] = []
        self.around_headlines: set[int] = set()
        self._may_wrap = h1_ancestor_ids
        self._path = [_Element()]
        self._open = Counter()
        self._opened = 0
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def read(self, html: str) -> _BlockParser:
        self.feed(_OVERLONG_CHAR_REFERENCE.sub("&#0", html))
        self.close()
        return self

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._line_break()
        elif tag in BLOCK_TAGS and not self._path[-1].is_unseen:
            self._end_block()
        while tag in IMPLICITLY_CLOSED_BY.get(self._path[-1].block_tag, ()):
            self.handle_endtag(self._path[-1].block_tag)
        if tag == "h1":
            ancestor_ids = (element.block for element in reversed(self._path))
            self.around_headlines |= set(
                takewhile(
                    lambda block_id: block_id not in self.around_headlines, ancestor_ids
                )
            )
        if tag not in VOID_TAGS:
            self._opened += 1
            self._open[tag] += 1
            self._path.append(
                _build_child_element(
                    self._path[-1],
                    tag,
                    dict(attrs),
                    self._opened,
                    self._opened in self._may_wrap,
                )
            )

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag]:
            element = self._path[-1]
            if element.tag in BLOCK_TAGS and not element.is_unseen:
                self._end_block()
            self._open[self._path.pop().tag] -= 1
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._path[-1]
        if not element.is_unseen:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if element.in_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a browser does. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while len(self._path) > 1:
            self.handle_endtag(self._path[-1].tag)
        self._end_block()

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as a space and two consecutive ones as a block boundary."""
        if not self._path[-1].is_unseen:
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._path[-1]
            link_density = self._link_chars / len(text)
            self.blocks.append(
                TextBlock(
                    text,
                    link_density,
                    element.region,
                    element.block_tag,
                    element.container,
                )
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False


def _build_child_element(
    parent: _Element,
    tag: str,
    attributes: dict[str, str | None],
    element_id: int,
    contains_h1: bool,
) -> _Element:
    region = _classify_region(parent.region, tag, attributes, contains_h1)
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )
    skip_text = parent.is_unseen or is_hidden or tag in NON_TEXT_TAGS
    in_link = parent.in_link or (tag == "a" and "href" in attributes)
    if tag in BLOCK_TAGS or tag in NON_TEXT_TAGS:
        return _Element(tag, region, skip_text, in_link, tag, element_id, parent.block)
    # Exclude inline boilerplate, such as an ad, from the enclosing block's text.
    skip_text |= region == FURNITURE != parent.region
    return _Element(
        tag,
        parent.region,
        skip_text,
        in_link,
        parent.block_tag,
        parent.block,
        parent.container,
    )


def _classify_region(
    parent_region: int, tag: str, attributes: dict[str, str | None], contains_h1: bool
) -> int:
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_region, MAIN)
    if tag == "header" and parent_region >= MAIN:
        return ARTICLE_HEADER
    if parent_region == FURNITURE or (
        tag in BOILERPLATE_TAGS and not (contains_h1 and tag == "form")
    ):
        return FURNITURE
    if attributes and tag not in ("html", "body"):
        names = _MODIFIER_NAME.sub(
            "", " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        )
        words = set(map(str.lower, _NAME_WORD.findall(names)))
        if words & BOILERPLATE_NAMES and not (
            contains_h1 and {tag, *words} & WRAPPER_NAMES
        ):
            return FURNITURE
        if parent_region == UNMARKED and _CONTENT_NAME.search(names.lower()):
            parent_region = MAIN
    return (
        ARTICLE
        if tag == "article" or attributes.get("itemprop") == "articleBody"
        else parent_region
    )
