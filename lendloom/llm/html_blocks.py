"""Split an HTML page into blocks of visible text, each with its position in the element tree."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level elements, void elements (no end tag), and elements with no readable content.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Modifier classes such as "has-comments" and "tag-cookies" do not describe the element's role.
_QUALIFIER = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")


class Element(NamedTuple):
    """An element with the tokens from its class, id and role. The root is its own parent."""

    tag: str
    names: frozenset[str]
    parent: int
    depth: int


class Block(NamedTuple):
    """A text block, its containing element's index, and the fraction of its text inside links."""

    text: str
    element: int
    link_share: float


@dataclass
class Page:
    """A parsed page: block-level elements (parents first) and text blocks in document order."""

    elements: list[Element] = field(
        default_factory=lambda: [Element("", frozenset(), 0, 0)]
    )
    blocks: list[Block] = field(default_factory=list)


class _OpenTag(NamedTuple):
    tag: str
    element: int
    hidden: bool
    in_link: bool


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page()
        self._open = [_OpenTag("", 0, False, False)]
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._line_break()
        elif tag in BLOCK_TAGS and not self._in_unseen():
            self.end_block()
            while (
                parent_tag := self._holder()
            ) == "p" or parent_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(parent_tag)
        elif tag == "a" and self._open[-1].tag == "a":
            self.handle_endtag("a")
        if tag not in VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS and not self._in_unseen():
            self.end_block()
        while self._open_counts[tag]:
            # A misnested inline end tag must not close the block elements inside it.
            if (
                self._open[-1].tag in BLOCK_TAGS
                and tag not in BLOCK_TAGS | NON_CONTENT_TAGS
            ):
                break
            closed_tag = self._open.pop().tag
            self._open_counts[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if self._open[-1].in_link:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush any buffered text into a new block."""
        if text := " ".join("".join(self._pieces).split()):
            link_share = min(self._link_chars / len(text), 1.0)
            self.page.blocks.append(Block(text, self._open[-1].element, link_share))
        self._pieces, self._link_chars = [], 0

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a paragraph break."""
        if self._after_break:
            self.end_block()
        self._pieces.append(" ")
        self._after_break = True

    def _in_unseen(self) -> bool:
        return self._open[-1].hidden and any(
            self._open_counts[tag] for tag in NON_CONTENT_TAGS
        )

    def _holder(self) -> str:
        return self.page.elements[self._open[-1].element].tag

    def _push(self, tag: str, attrs: dict[str, str]) -> None:
        _, element, hidden, in_link = self._open[-1]
        hidden |= (
            tag in NON_CONTENT_TAGS
            or "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
        )
        hidden |= "style" in attrs and bool(_HIDDEN_STYLE.search(attrs["style"]))
        if tag in BLOCK_TAGS:
            labels = " ".join(
                attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            names = frozenset(
                map(str.lower, _NAME_PART.findall(_QUALIFIER.sub("", labels)))
            )
            elements = self.page.elements
            elements.append(Element(tag, names, element, elements[element].depth + 1))
            element = len(elements) - 1
        self._open.append(
            _OpenTag(tag, element, hidden, in_link or tag == "a" and "href" in attrs)
        )
        self._open_counts[tag] += 1


def parse_page(html: str) -> Page:
    """Parse any string as HTML, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    parser.feed(html)
    # The remaining buffer is either text or, if the page is truncated, incomplete markup.
    if not re.match(r"<[a-zA-Z/!?]", parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.page
