"""Parse HTML into a tree of block-level elements and a list of text blocks. Inline elements only contribute text."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by how they lay out text.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd caption figcaption summary address".split()
)
PROSE_TAGS = PARAGRAPH_TAGS | frozenset("blockquote ul ol dl figure hgroup".split())
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "html body main article section div center details dialog fieldset form header footer nav aside menu hr"
    " table thead tbody tfoot tr td th".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CELL_TAGS = frozenset(("td", "th"))

# Elements whose content is not page text: code, media and form controls.
IGNORED_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video button select textarea label".split()
)

# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": CELL_TAGS,
    "th": CELL_TAGS,
    "tr": CELL_TAGS | {"tr"},
}

HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
SENTENCE_ENDS = tuple(".!?。！？")

# Minimum length for a block to count as a paragraph. The lower threshold applies if it ends in sentence punctuation.
MIN_PARAGRAPH_CHARS = 80
MIN_SENTENCE_CHARS = 40


@dataclass(eq=False)
class Element:
    """A block-level element. ``start`` is the number of preceding text blocks; the counts cover its whole subtree."""

    tag: str
    parent: "Element | None" = None
    attributes: dict[str, str | None] = field(default_factory=dict)
    start: int = 0
    children: "list[Element]" = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    paragraphs: int = 0

    @property
    def link_density(self) -> float:
        """The fraction of the element's text that is inside links."""
        return self.link_chars / max(self.chars, 1)

    @property
    def kind(self) -> tuple[str, str]:
        """The ``(tag, class)`` signature shared by elements generated from the same template."""
        return self.tag, self.attributes.get("class") or ""

    @property
    def is_distinctive(self) -> bool:
        """Whether ``kind`` is specific enough for a match with another element to be meaningful."""
        return self.tag == "section" or bool(self.attributes.get("class"))

    @property
    def outermost(self) -> "Element":
        """The highest ancestor that contains no additional text, or the element itself if there is none."""
        element = self
        while element.parent and element.parent.chars == self.chars:
            element = element.parent
        return element


class Block(NamedTuple):
    """A run of text, its nearest enclosing block-level element, and its number of link characters."""

    element: Element
    text: str
    link_chars: int

    @property
    def is_paragraph(self) -> bool:
        """Whether the block is long enough to be body text and is not a heading."""
        min_chars = (
            MIN_SENTENCE_CHARS
            if self.text.endswith(SENTENCE_ENDS)
            else MIN_PARAGRAPH_CHARS
        )
        return len(self.text) >= min_chars and self.element.tag not in HEADING_TAGS


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    is_unread: bool


class Page(HTMLParser):
    """A parsed page with its ``elements`` in preorder and its visible text ``blocks`` in document order."""

    def __init__(self, html: str):
        super().__init__()
        self.elements, self.blocks = [Element("html")], []
        self._open = [_OpenElement("html", self.elements[0], False)]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._after_break = False
        # The trailing space flushes buffered text. ``close`` would reparse an unterminated tag at every ``<`` in it.
        self.feed(
            OVERLONG_CHAR_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff")) + " "
        )
        self._end_block()
        for element in reversed(self.elements[1:]):
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            element.parent.paragraphs += element.paragraphs

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                block := Block(
                    self._open[-1].element, text, min(self._link_chars, len(text))
                )
            )
            block.element.chars += len(text)
            block.element.link_chars += block.link_chars
            block.element.paragraphs += block.is_paragraph
        self._pieces, self._link_chars = [], 0

    def _close_through(self, tag: str) -> None:
        while True:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            self._in_link &= closed_tag != "a"
            if closed_tag == tag:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._open[-1].element.tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close_through(open_tag)
        elif tag == "br":
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        if tag in VOID_TAGS or tag in ("html", "head"):
            return
        (_, element, is_ignored), attributes = self._open[-1], dict(attrs)
        is_hidden = "hidden" in attributes or bool(
            HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        if tag in BLOCK_TAGS:
            self.elements.append(
                element := Element(tag, element, attributes, len(self.blocks))
            )
            element.parent.children.append(element)
        # Keep a hidden ``body`` or ``main``, since such pages rely on a script to reveal them.
        is_ignored |= tag in IGNORED_TAGS or (is_hidden and tag not in ("body", "main"))
        self._open.append(_OpenElement(tag, element, is_ignored))
        self._open_tags[tag] += 1
        self._in_link |= tag == "a" and "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag] and tag != "body":
            self._close_through(tag)
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unread:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. Some versions of the base class raise on it."""
        return self.parse_bogus_comment(i, report)
