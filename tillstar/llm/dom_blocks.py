"""Parse a web page into leaf blocks: runs of visible text between block-level tags.

Parsing takes a single pass without recursion. Unclosed tags are closed where a browser would
close them, and unmatched end tags are ignored.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# In labelled pages, this attribute ("true" or "false") marks whether an element is main content.
LABEL_ATTRIBUTE = "data-main"

# HTML tags grouped by layout role.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt
    fieldset figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre
    search section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
# Start tag -> (open tags it implicitly closes, containers that limit the scope of the rule).
_IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# int() rejects strings with thousands of digits, so numeric character references are truncated.
# Eight significant digits already exceed the maximum Unicode code point.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Truncate words to this length so that "comment", "comments" and "commentlist" share a stem.
_STEM_LENGTH = 5


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element with its class, id and role stems and the index range of its blocks."""

    tag: str
    names: tuple[str, ...]
    parent: "Element | None"
    is_main: bool
    first: int
    end: int = 0


@dataclass(slots=True)
class Block:
    """A run of text with collapsed whitespace, and its link density (fraction inside links)."""

    text: str
    linked: float
    element: Element


class Page(HTMLParser):
    """A parsed page with a ``title``, ``blocks`` in document order and ``elements`` in preorder."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.title, self.blocks = "", []
        self.elements = [Element("html", (), None, False, 0)]
        # Stack of open (tag, element) pairs. The element is None inside hidden or non-text content.
        self._open: list[tuple[str, Element | None]] = [("", self.elements[0])]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts, self._linked = [], 0
        self.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff")))
        self.close()
        self._close_to(1)
        self._end_block()
        self.elements[0].end = len(self.blocks)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            self.elements[0].is_main |= (LABEL_ATTRIBUTE, "true") in attrs
            return
        self._close_implied(tag)
        element = self._open[-1][1]
        attributes = dict(attrs)
        if tag in _VOID_TAGS:
            if element and tag == "br":
                self._parts.append(" ")
            elif element and tag == "hr":
                self._end_block()
            return
        if tag in _NON_TEXT_TAGS or (attributes and _is_hidden(attributes)):
            element = None
        elif element and tag in _BLOCK_TAGS:
            self._end_block()
            label = attributes.get(LABEL_ATTRIBUTE)
            is_main = element.is_main if label is None else label == "true"
            element = Element(
                tag,
                _extract_attribute_stems(attributes),
                element,
                is_main,
                len(self.blocks),
            )
            self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append((tag, element))

    def handle_endtag(self, tag: str) -> None:
        depth = (
            self._depth(*_HEADING_TAGS) if tag in _HEADING_TAGS else self._depth(tag)
        )
        if not depth:
            return
        element = self._open[depth][1]
        if tag in _BLOCK_TAGS or element is None or element is self._open[-1][1]:
            self._close_to(depth)
        else:
            # A misnested inline end tag does not close the block elements opened inside it.
            self._depths[tag].pop()
            self._open[depth] = ("", element)

    def handle_data(self, data: str) -> None:
        tag, element = self._open[-1]
        if element:
            self._parts.append(data)
            if self._depths["a"]:
                self._linked += len(data.strip())
        elif tag == "title" and not self.title:
            self.title = " ".join(data.split())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do; the base method usually raises on it."""
        return self.parse_bogus_comment(start, report)

    def _depth(self, *tags: str) -> int:
        """Return the stack depth of the innermost open element matching ``tags``, or 0 if none."""
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _close_implied(self, tag: str) -> None:
        if tag == "a" and self._depths["a"]:
            self.handle_endtag("a")
        if tag in _BLOCK_TAGS and self._depths["p"]:
            depth = self._depths["p"][-1]
            if self._open[-1][1] or not self._open[depth][1]:
                self._close_to(depth)
        if tag in _IMPLICIT_CLOSE_RULES:
            tags_to_close, containers = _IMPLICIT_CLOSE_RULES[tag]
            if (depth := self._depth(*tags_to_close)) and depth > self._depth(
                *containers
            ):
                self._close_to(depth)

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, element = self._open[-1]
            if element and tag in _BLOCK_TAGS:
                self._end_block()
                element.end = len(self.blocks)
            self._open.pop()
            if tag:
                self._depths[tag].pop()

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(
                Block(text, min(self._linked / len(text), 1), self._open[-1][1])
            )
        self._parts, self._linked = [], 0


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


def _extract_attribute_stems(attributes: dict[str, str | None]) -> tuple[str, ...]:
    if not attributes:
        return ()
    return extract_stems(
        " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    )


def extract_stems(names: str) -> tuple[str, ...]:
    """Return the sorted, distinct word stems of names like ``post-body`` or ``postBody``."""
    return tuple(
        sorted({word[:_STEM_LENGTH].lower() for word in _NAME_WORDS.findall(names)})
    )


TAG_STEMS = {tag: extract_stems(tag) for tag in _BLOCK_TAGS}
