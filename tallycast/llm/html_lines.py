"""Parse HTML into lines of text using the standard library's streaming parser."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

# HTML tags grouped by role.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
CONTAINER_TAGS = frozenset("article body center div main section td".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
BLOCK_TAGS = BOILERPLATE_TAGS | CONTAINER_TAGS | PROSE_TAGS
BLOCK_TAGS |= frozenset(
    "address br details dl fieldset figure hgroup hr ol summary table tr ul".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea".split()
)
IGNORED_TAGS |= {"title", "video"}
# Maps a start tag to the open elements it implicitly closes when their end tag is omitted.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Words in a class, id or role that indicate boilerplate.
BOILERPLATE_WORDS = frozenset("""
    ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer footer header
    login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())
# Name prefixes that describe an element's topic or state rather than its role, e.g. "tag-cookies".
QUALIFIERS = frozenset("category has no tag topic with without".split())
# Name prefixes and ancestor tags that mark a header as content, e.g. "post-header".
CONTENT_WORDS = frozenset("article entry post story".split())
HEADER_PARENT_TAGS = ("article", "main", "thead")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@lru_cache(maxsize=4_096)
def _find_boilerplate_words(name: str) -> frozenset[str]:
    """Return the words in a class, id or role that mark an element as boilerplate."""
    prefix, *rest = [word.lower() for word in _NAME_WORD.findall(name)] or [""]
    words = (
        frozenset()
        if prefix in QUALIFIERS
        else BOILERPLATE_WORDS.intersection([prefix, *rest])
    )
    return words - {"header"} if prefix in CONTENT_WORDS else words


@dataclass(eq=False, slots=True)
class Element:
    """A block element spanning the lines from `first_line` to `end_line` (exclusive)."""

    tag: str
    classes: str
    parent: Element | None
    looks_like_furniture: bool
    first_line: int
    end_line: int = 0


@dataclass(slots=True)
class Line:
    """Text between two block boundaries, with the tag count since the previous line and its link text length."""

    text: str
    n_tags: int
    link_chars: int
    element: Element


class LineParser(HTMLParser):
    """Collects text `lines` and block `elements` (parents first). Tolerates unclosed and unmatched tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("body", "", None, False, 0)]
        self._block = self.elements[0]
        self._open: list[tuple[str, bool]] = []
        self._n_open: Counter[str] = Counter()
        self._n_silencing = self._n_tags = self._link_chars = 0
        self._parts: list[str] = []

    def _end_line(self) -> None:
        if not self._parts:
            return
        text = " ".join("".join(self._parts).split())
        if text:
            self.lines.append(
                Line(text, self._n_tags, min(self._link_chars, len(text)), self._block)
            )
            self._n_tags = 0
        self._parts, self._link_chars = [], 0

    def _close_up_to(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, suppresses_text = self._open.pop()
            self._n_open[closed_tag] -= 1
            if closed_tag in BLOCK_TAGS and not self._n_silencing:
                self._end_line()
                self._block.end_line, self._block = len(self.lines), self._block.parent
            self._n_silencing -= suppresses_text

    def _is_inside(self, tags: Iterable[str]) -> bool:
        return any(map(self._n_open.get, tags))

    def _is_furniture(self, tag: str, attributes: dict[str, str | None]) -> bool:
        words = {tag} & BOILERPLATE_TAGS
        # Classes in code blocks are for syntax highlighting, and heading ids just repeat the heading text.
        if attributes and not self._is_inside(("pre", "code")):
            is_heading = tag in HEADING_TAGS or self._is_inside(HEADING_TAGS)
            attr_names = (
                ("class", "itemprop", "role")
                if is_heading
                else ("class", "id", "itemprop", "role")
            )
            words = words.union(
                *map(
                    _find_boilerplate_words,
                    " ".join(attributes.get(key) or "" for key in attr_names).split(),
                )
            )
        return bool(words) and not (
            words == {"header"} and self._is_inside(HEADER_PARENT_TAGS)
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        is_block = tag in BLOCK_TAGS
        if is_block and not self._n_silencing:
            self._end_line()
            if self._block.tag == "p" and tag != "br":
                self._close_up_to("p")
            if self._block.tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close_up_to(self._block.tag)
        self._n_tags += 1
        if tag in VOID_TAGS:
            return
        is_boilerplate = self._is_furniture(tag, attributes) and tag not in (
            "html",
            "body",
            "main",
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        suppresses_text = (
            tag in IGNORED_TAGS or is_hidden or (is_boilerplate and not is_block)
        )
        self._open.append((tag, suppresses_text))
        self._n_open[tag] += 1
        self._n_silencing += suppresses_text
        if is_block and not self._n_silencing:
            self._block = Element(
                tag,
                attributes.get("class") or "",
                self._block,
                is_boilerplate,
                len(self.lines),
            )
            self.elements.append(self._block)

    def handle_endtag(self, tag: str) -> None:
        if not self._n_open[tag]:
            return
        if tag in BLOCK_TAGS or self._n_silencing:
            self._close_up_to(tag)
        else:
            # As in browsers, an inline end tag does not close the block elements opened inside it.
            position = next(
                i for i in reversed(range(len(self._open))) if self._open[i][0] == tag
            )
            del self._open[position]
            self._n_open[tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._n_silencing:
            self._parts.append(data)
            if self._n_open["a"]:
                self._link_chars += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do. The standard parser would fail on an unknown keyword."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        while self._block:
            self._block.end_line, self._block = len(self.lines), self._block.parent
