"""Convert standard library HTML parser events into lines of text, one per block."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that group blocks and can therefore contain an entire article.
CONTAINERS = frozenset("html body main article section div td center form".split())

_SUBHEADINGS = HEADINGS - {"h1"}
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_BLOCK_TAGS = (
    HEADINGS
    | CONTAINERS
    | _BOILERPLATE_TAGS
    | frozenset(
        """address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend
        li ol p pre summary table tbody tfoot th thead tr ul""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# These elements are implicitly closed by the next start tag in the same group.
_SIBLING_TAG_GROUPS = {
    "li": "li",
    "dd": "dt",
    "dt": "dt",
    "td": "td",
    "th": "td",
    "tr": "tr",
}

# Keywords in a class, id or role that identify boilerplate or article content.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner
    breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    copyright dialog disqus foot footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply respond share sharing side
    sidebar social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_KEYWORDS = frozenset("article articlebody entry main post story".split())
# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)-\S+")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# The parser would raise on a numeric character reference with thousands of digits.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(r"display:\s*none|visibility:\s*hidden")


@dataclass(slots=True, eq=False)
class Element:
    """A block element spanning the lines from ``start`` to ``end`` (exclusive)."""

    tag: str
    classes: str | None
    parent: Element | None
    start: int
    end: int = 0
    is_furniture: bool = False
    is_header: bool = False
    is_article: bool = False


@dataclass(slots=True)
class Line:
    """A block's text, its non-link character count, and the tag count since the previous line."""

    text: str
    prose: int
    tags: int
    element: Element
    is_furniture: bool = False


class HtmlLineParser(HTMLParser):
    """Single-pass parser that tolerates malformed HTML. ``elements`` lists parents first."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("html", None, None, 0)]
        self._current = self.elements[0]
        self._open = Counter()
        self._parts: list[str] = []
        self._linked: list[str] = []
        self._tags, self._in_link = 0, False
        self._muting_tag, self._muting_depth = None, 0
        # Track the open inline boilerplate element and whether the line has text outside it.
        self._named_tag = None
        self._named_depth = 0
        self._has_plain_text = False

    def read(self, html: str) -> None:
        """Parse an entire page and close any elements left open."""
        self.feed(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html))
        # Discard a tag or comment that is truncated at the end of the page.
        if re.match(r"<[!/?A-Za-z]", self.rawdata):
            self.rawdata = ""
        self.close()
        self._end_line()
        while self._current:
            self._leave()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if self._is_muted(tag, 1):
            return
        attributes = dict(attrs)
        if _is_block(tag):
            self._end_line()
            if tag not in _VOID_TAGS:
                self._enter(tag, attributes)
        elif tag == "br":
            self._parts.append(" ")
        elif tag in _NON_TEXT_TAGS or (
            tag not in _VOID_TAGS and _is_hidden(attributes)
        ):
            self._muting_tag, self._muting_depth = tag, 1
        elif tag not in _VOID_TAGS:
            self._enter_inline(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if self._is_muted(tag, -1):
            return
        if self._named_depth and tag == self._named_tag:
            self._named_depth -= 1
        if tag == "a":
            self._in_link = False
        elif _is_block(tag):
            self._end_line()
            self._in_link = False
            if self._open[tag]:
                while self._leave() != tag:
                    pass

    def handle_data(self, data: str) -> None:
        if not self._muting_depth:
            self._parts.append(data)
            if self._in_link:
                self._linked.append(data)
            if not self._named_depth and not data.isspace():
                self._has_plain_text = True

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do, where the base class would raise."""
        return self.parse_bogus_comment(i, report)

    def _is_muted(self, tag: str, depth_delta: int) -> bool:
        """Update the nesting depth and return whether the tag is part of a skipped element.

        An unclosed skipped element ends with its enclosing section.
        """
        if (
            self._muting_depth
            and depth_delta < 0
            and tag in ("head", "nav", "header", "form")
        ):
            self._muting_depth *= self._muting_tag in ("noscript", "template")
        if not self._muting_depth:
            return False
        self._muting_depth += depth_delta * (tag == self._muting_tag)
        return True

    def _enter_inline(self, tag: str, attributes: dict[str, str | None]) -> None:
        if tag == "a":
            self._in_link = "href" in attributes
        if self._named_depth:
            self._named_depth += tag == self._named_tag
        elif (
            self._current.tag in CONTAINERS
            and _extract_element_keywords(tag, attributes) & _BOILERPLATE_KEYWORDS
        ):
            self._named_tag, self._named_depth = tag, 1

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        if self._current.tag == "p" or (
            self._current.tag in HEADINGS and tag not in CONTAINERS
        ):
            self._leave()
        if tag == "tr" and _SIBLING_TAG_GROUPS.get(self._current.tag) == "td":
            self._leave()
        if (
            tag in _SIBLING_TAG_GROUPS
            and _SIBLING_TAG_GROUPS.get(self._current.tag) == _SIBLING_TAG_GROUPS[tag]
        ):
            self._leave()

        keywords = _extract_element_keywords(tag, attributes)
        boilerplate_keywords = keywords & (_BOILERPLATE_TAGS | _BOILERPLATE_KEYWORDS)
        element = Element(tag, attributes.get("class"), self._current, len(self.lines))
        has_article_keyword = not keywords.isdisjoint(_ARTICLE_KEYWORDS)
        element.is_header = boilerplate_keywords == {"header"}
        element.is_article = has_article_keyword and not boilerplate_keywords
        is_article_header = element.is_header and (
            has_article_keyword or tag in _SUBHEADINGS
        )
        element.is_furniture = (
            bool(boilerplate_keywords) and not is_article_header
        ) or _is_hidden(attributes)
        self.elements.append(element)
        self._current = element
        self._open[tag] += 1

    def _leave(self) -> str:
        element, self._current = self._current, self._current.parent
        element.end = len(self.lines)
        self._open[element.tag] -= 1
        return element.tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            non_link_chars = len(text) - len(" ".join("".join(self._linked).split()))
            is_boilerplate = not self._has_plain_text
            self.lines.append(
                Line(text, non_link_chars, self._tags, self._current, is_boilerplate)
            )
            self._tags = 0
        self._parts, self._linked = [], []
        self._named_depth, self._has_plain_text = 0, False


def _is_block(tag: str) -> bool:
    """Check for a block tag or a custom boilerplate element such as ``<cookie-banner>``."""
    return tag in _BLOCK_TAGS or (
        "-" in tag and not _BOILERPLATE_KEYWORDS.isdisjoint(tag.split("-"))
    )


def _extract_element_keywords(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Extract keywords that classify an element. Heading ids only repeat the text, so skip them."""
    if not attributes or tag in ("html", "body", "main"):
        return set(tag.split("-"))
    keys = ("class", "role", "itemprop") + (() if tag in HEADINGS else ("id",))
    attribute_text = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(attributes.get(key) or "" for key in keys)
    )
    return {
        *tag.split("-"),
        *map(str.lower, _NAME_TOKEN_PATTERN.findall(attribute_text)),
    }


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
