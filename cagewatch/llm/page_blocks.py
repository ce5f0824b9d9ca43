"""Parse an HTML page into text blocks, each with its tag path from the root."""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Region tags divide a page into layout regions; any block tag ends the current text block.
_REGION_TAGS = frozenset(
    "article aside center div footer form header main nav section".split()
)
_BLOCK_TAGS = (
    _REGION_TAGS
    | HEADING_TAGS
    | frozenset(
        "address blockquote caption dd details dialog dl dt fieldset figcaption figure hgroup hr "
        "li menu ol p pre summary table tbody td tfoot th thead tr ul".split()
    )
)
# Void elements, plus structural tags that carry no information about the text they contain.
_UNTRACKED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Open blocks that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys([*HEADING_TAGS, "p"], HEADING_TAGS),
}

# Elements and ARIA roles whose text is never part of an article.
_NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe menu nav noscript object script select style "
    "svg template textarea title video".split()
)
_NON_CONTENT_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Words that indicate boilerplate when a class or id begins or ends with them.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies discussion footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_STATE_WORDS = frozenset("category has no tag with without".split())
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Eight digits already exceed the Unicode range, and thousands of digits fail int conversion.
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class TagPath(NamedTuple):
    """The last node of a tag path: a block element under the path at index ``parent``."""

    parent: int
    tag: str
    label: str
    starts_region: bool


class Block(NamedTuple):
    """Text between block tags, with its path index and link character count."""

    path: int
    text: str
    link_chars: int


class _Element(NamedTuple):
    """An open element and the parser state that applies to its text."""

    tag: str = ""
    path: int = 0
    block_depth: int = 0
    is_hidden: bool = False
    is_furniture: bool = False


def parse_page(html: str) -> tuple[list[TagPath], list[Block]]:
    """Return a page's tag paths, parents first, and its text blocks in document order.

    Text marked up as hidden or boilerplate is excluded. Missing end tags are inferred, and
    unterminated tags and comments are dropped.
    """
    parser = _PageParser()
    parser.feed(_OVERLONG_CHAR_REF.sub(r"&#\1", html.removeprefix("\ufeff")) + "\n")
    parser.end_block()
    return list(parser.paths), parser.blocks


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.paths = {TagPath(0, "", "", False): 0}
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            tags_to_close = {"p", *_IMPLIED_END_TAGS.get(tag, ())}
            while self._open[self._open[-1].block_depth].tag in tags_to_close:
                self._close_from(self._open[-1].block_depth)
        elif tag == "br":
            self.handle_data(" ")
        if tag not in _UNTRACKED_TAGS:
            element = self._element(tag, {name: value or "" for name, value in attrs})
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        if depth <= self._open[-1].block_depth:
            if tag in ("b", "em", "font", "i", "strong", "u"):
                return
            self.end_block()
        self._close_from(depth)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.is_hidden or element.is_furniture:
            return
        if (
            self._depths["header"]
            and self._open[element.block_depth].tag not in HEADING_TAGS
        ):
            return
        self._parts.append(data)
        if self._depths["a"]:
            self._link_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        """Flush the buffered text as a block, unless it is blank."""
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(self._open[-1].path, text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars = [], 0

    def _element(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._open[-1]
        in_article = bool(self._depths["article"])
        names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
        is_hidden = (
            tag in _NON_CONTENT_TAGS
            or (tag == "header" and not (in_article or self._depths["main"]))
            or attributes.get("role") in _NON_CONTENT_ROLES
            or attributes.get("aria-hidden") == "true"
            or "hidden" in attributes
            or _INVISIBLE_STYLE.search(attributes.get("style", "")) is not None
        )
        # Some sites wrap the whole page in a form or in an element named after its sidebar.
        is_main = "main" in (tag, attributes.get("role"))
        is_boilerplate = (
            parent.is_furniture
            or tag == "form"
            or any(map(_is_boilerplate_name, names))
        )
        path = parent.path
        block_depth = parent.block_depth
        if tag in _BLOCK_TAGS:
            # Treat table cells with a class or id as layout regions.
            is_region = tag in _REGION_TAGS or (tag == "td" and bool(names))
            starts_region = tag == "article" or (is_region and not in_article)
            label = re.sub(r"\d+", "", " ".join(names)) if names else ""
            path = self.paths.setdefault(
                TagPath(path, tag, label, starts_region), len(self.paths)
            )
            block_depth = len(self._open)
        return _Element(
            tag,
            path,
            block_depth,
            parent.is_hidden or is_hidden,
            is_boilerplate and not is_main,
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def _is_boilerplate_name(name: str) -> bool:
    words = [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)]
    first_and_last = words[:1] + words[-1:]
    return not _BOILERPLATE_WORDS.isdisjoint(
        first_and_last
    ) and _STATE_WORDS.isdisjoint(words)
