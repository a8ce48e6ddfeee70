"""Parse HTML into lines of text with tag counts, using the standard library parser."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block elements used for body text, and those used for page layout.
PROSE_BLOCKS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary table tbody "
    "td tfoot th thead tr ul".split()
)
_LAYOUT_BLOCKS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav "
    "section".split()
)
_BLOCKS = PROSE_BLOCKS | _LAYOUT_BLOCKS

# Void elements and document-level wrappers.
_NON_NESTING_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)

# Elements whose content isn't rendered as page text.
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea "
    "title video".split()
)

# For each start tag: the open elements it implicitly closes, and the scope boundaries that stop it.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer foot "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related replies reply search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)

# A number this long isn't a valid code point, and a much longer one exceeds Python's digit limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER_NAME = re.compile(r"(?<!\S)(category|has|no|tag|with)[-_]\S*")
_GENERATED_NAME = re.compile(r"[0-9][A-Za-z]")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Block:
    """A block element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    classes: str
    parent: "Block | None"
    is_furniture: bool
    first: int
    end: int = 0

    def holds(self, other: "Block") -> bool:
        return self.first <= other.first and other.end <= self.end


@dataclass(slots=True)
class Line:
    """The text between two block boundaries.

    Attributes:
        own_characters: The number of characters outside links.
        tags: The number of tags within this line and since the previous one.
    """

    text: str
    own_characters: int
    tags: int
    block: Block


@dataclass(slots=True)
class _OpenElement:
    tag: str
    block: Block
    is_unseen: bool
    is_link: bool


def parse_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return a page's lines and blocks in document order. The first block is the page itself."""
    parser = _LineParser()
    parser.feed(_OVERLONG_REFERENCE.sub("\ufffd", html))
    parser.close()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Block("body", "", None, False, 0)]
        self._open = [_OpenElement("body", self.blocks[0], False, False)]
        self._depths: dict[str, list[int]] = {}
        self._text: list[str] = []
        self._counts = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_implied(tag)
        if tag in _BLOCKS or tag in ("br", "hr"):
            self._end_line()
        self._counts["tags"] += 1
        if tag not in _NON_NESTING_TAGS:
            self._begin(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        self._counts["tags"] += 1
        if depth := self._innermost(HEADINGS if tag in HEADINGS else (tag,)):
            self._end_from(depth)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unseen:
            self._text.append(data)
            if element.is_link:
                self._counts["linked"] += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_from(1)
        self._end_line()
        self.blocks[0].end = len(self.lines)

    def _begin(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._open[-1]
        is_boilerplate = tag in _BOILERPLATE_TAGS or _has_boilerplate_name(
            tag, attributes
        )
        is_hidden = parent.is_unseen or tag in _INVISIBLE_TAGS or _is_hidden(attributes)
        block = parent.block
        if tag in _BLOCKS:
            block = Block(
                tag,
                attributes.get("class") or "",
                block,
                is_boilerplate,
                len(self.lines),
            )
            self.blocks.append(block)
        elif is_boilerplate and not self._innermost(("code", "pre")):
            is_hidden = True
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(_OpenElement(tag, block, is_hidden, is_link))

    def _end_implied(self, tag: str) -> None:
        paragraph_depth = self._innermost(("p",)) if tag in _BLOCKS else 0
        if (
            paragraph_depth
            and self._open[paragraph_depth].is_unseen == self._open[-1].is_unseen
        ):
            self._end_from(paragraph_depth)
        if tag in _IMPLIED_END_TAGS:
            element_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if element_depth > scope_depth:
                self._end_from(element_depth)

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element with one of the tags, or 0 if none."""
        return max(
            (depths[-1] for depths in map(self._depths.get, tags) if depths), default=0
        )

    def _end_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open[-1]
            if element.tag in _BLOCKS:
                self._end_line()
                element.block.end = len(self.lines)
            self._depths[element.tag].pop()
            self._open.pop()

    def _end_line(self) -> None:
        element = self._open[-1]
        if element.is_unseen and not self._text:
            return
        if text := " ".join("".join(self._text).split()):
            non_link_chars = max(0, len(text) - self._counts["linked"])
            self.lines.append(
                Line(text, non_link_chars, self._counts["tags"], element.block)
            )
            self._counts.clear()
        self._text.clear()


def _has_boilerplate_name(tag: str, attributes: dict[str, str | None]) -> bool:
    # Heading ids are often generated from the heading text, so they may contain any keyword.
    if not attributes or tag in HEADINGS:
        return False
    names = " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
    names = _MODIFIER_NAME.sub("", names)
    parts = (
        part for part in re.split(r"[\s_-]+", names) if not _GENERATED_NAME.search(part)
    )
    words = (word.lower() for part in parts for word in _NAME_WORDS.findall(part))
    return not _BOILERPLATE_KEYWORDS.isdisjoint(words)


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDING_STYLE.search(attributes.get("style") or "") is not None
    )
