"""HTML parsing into a flattened element tree and its text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

# Block tags start a new text block, void tags have no end tag, and ignored tags never contain prose.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps each tag with an optional end tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th", "tr"),
    "th": ("td", "th", "tr"),
    "tr": ("tr",),
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# The parser would raise an error on a numeric character reference with thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. After `update_char_counts`, its character counts cover all blocks in its subtree."""

    tag: str
    attributes: dict[str, str | None]
    parent: Element | None = None
    is_mute: bool = False
    chars: int = 0
    link_chars: int = 0

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)


@dataclass(slots=True)
class TextBlock:
    """A run of text with whitespace collapsed, attached to the innermost element that contains all of it."""

    element: Element
    text: str
    link_chars: int


def parse_page(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return the elements (parents first) and text blocks in document order. Malformed HTML is parsed best-effort."""
    parser = _PageParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


def update_char_counts(elements: list[Element], blocks: list[TextBlock]) -> None:
    """Recompute each element's character counts from the given blocks in its subtree."""
    for element in elements:
        element.chars = element.link_chars = 0
    for block in blocks:
        block.element.chars += len(block.text)
        block.element.link_chars += block.link_chars
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def within(roots: set[Element], elements: list[Element]) -> set[Element]:
    """Return the roots and all their descendants."""
    subtree_elements = set(roots)
    for element in elements:
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements


def get_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return all ancestors of the given elements."""
    ancestors = set()
    for element in elements:
        while (element := element.parent) and element not in ancestors:
            ancestors.add(element)
    return ancestors


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("html", {})]
        self.blocks: list[TextBlock] = []
        self._open = [self.elements[0]]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._holder_depth = self._link_chars = 0
        self._holder = self.elements[0]
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self.handle_data(" ")
            self._after_break = True
        if tag in BLOCK_TAGS and not self._open[-1].is_mute:
            self._close("p")
        elif tag == "a":
            self._close("a")
        while tag in IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
            self._close(self._open[-1].tag)
        if tag not in VOID_TAGS:
            attributes, parent = dict(attrs), self._open[-1]
            is_ignored = parent.is_mute or tag in IGNORED_TAGS or _is_hidden(attributes)
            self._open.append(Element(tag, attributes, parent, is_ignored))
            self._open_tags[tag] += 1
            self.elements.append(self._open[-1])

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._open[-1].is_mute:
            return
        if not data.isspace():
            if not self._pieces:
                self._holder_depth = len(self._open)
            self._holder, self._after_break = self._open[self._holder_depth - 1], False
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0
        if self._pieces or not data.isspace():
            self._pieces.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                TextBlock(self._holder, text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0

    def _close(self, tag: str) -> None:
        if self._open_tags[tag]:
            while (closed_tag := self._open.pop().tag) != tag:
                self._open_tags[closed_tag] -= 1
            self._open_tags[tag] -= 1
            self._holder_depth = min(self._holder_depth, len(self._open))


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )
