"""Split an HTML page into blocks of visible text, each with its preceding tags and a region inferred from the markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html import unescape
from typing import NamedTuple

# HTML element categories.
_UNRENDERED_TAGS = "script style title textarea noscript iframe noframes".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup"
    " time tt u var wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("li dd dt td th tr option".split())
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer form menu dialog button select svg template".split()
)

# Words in a class, id or role that indicate boilerplate, and modifiers that make the name a layout option instead.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb"
    " breadcrumbs pagination sidebar complementary widget related share social cookie cookies consent notice alert"
    " newsletter subscribe popup modal comment comments reply replies footer contentinfo masthead".split()
)
_MODIFIER_WORDS = frozenset("has no with without tag category".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    rf"|<({'|'.join(_UNRENDERED_TAGS)})(?=[\s>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?""",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# Python rejects integer strings with thousands of digits. Eight digits already exceed the maximum code point.
_DECIMAL_CHAR_REF = re.compile("&#0*([0-9]{1,8})[0-9]*")


class Region(IntEnum):
    """The page region containing a block, ordered from least to most likely to be main text."""

    FURNITURE = 0
    BODY = 1
    MAIN = 2
    ARTICLE = 3


class Block(NamedTuple):
    region: int
    tags: str
    text: str


@dataclass
class _BoilerplateElement:
    """The character range of an element whose tag or attributes indicate boilerplate."""

    start: int
    end: int | None = None
    holds_title: bool = False

    def wraps_page(self, page_size: int) -> bool:
        return (
            self.holds_title
            and 2 * ((page_size if self.end is None else self.end) - self.start)
            > page_size
        )


class _OpenElement(NamedTuple):
    name: str
    block_name: str
    region: Region
    furniture: _BoilerplateElement | None


def _has_boilerplate_attributes(attributes: dict[str, str], region: Region) -> bool:
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        return True
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        if (
            words & _BOILERPLATE_WORDS or "header" in words and region == Region.BODY
        ) and not words & _MODIFIER_WORDS:
            return True
    return False


class _PageParser:
    def __init__(self) -> None:
        self._stack = [_OpenElement("", "", Region.BODY, None)]
        self._n_open: Counter[str] = Counter()
        self._blocks: list[tuple[Block, _BoilerplateElement | None]] = []
        self._tags: list[str] = []
        self._texts: list[str] = []
        self._linked = self._size = 0

    def add_text(self, text: str) -> None:
        self._texts.append(unescape(_DECIMAL_CHAR_REF.sub(r"&#\1", text)))
        if self._n_open["a"]:
            self._linked += len(self._texts[-1].strip())

    def _end_block(self, tag: str) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                _, _, region, boilerplate = self._stack[-1]
                is_menu = region != Region.ARTICLE and 2 * self._linked > len(text)
                block = Block(
                    Region.FURNITURE if is_menu else region, " ".join(self._tags), text
                )
                self._blocks.append((block, boilerplate))
                self._size += len(text)
                self._tags = []
            self._texts, self._linked = [], 0
        self._tags.append(tag)

    def start(self, name: str, attribute_text: str) -> None:
        if name in _VOID_TAGS:
            if name not in _INLINE_TAGS:
                self._texts.append(" ")
            return
        if name not in _INLINE_TAGS:
            sibling = self._stack[-1].block_name
            if sibling == "p" or sibling == name and name in _CLOSED_BY_SIBLING:
                self.end(sibling)
        _, block_name, region, boilerplate = self._stack[-1]
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attribute_text)
        }
        is_boilerplate = (
            name in _BOILERPLATE_TAGS or name == "header" and region == Region.BODY
        )
        if attributes and name not in ("html", "body", "main"):
            is_boilerplate = is_boilerplate or _has_boilerplate_attributes(
                attributes, region
            )
        if is_boilerplate or name not in _INLINE_TAGS:
            self._end_block(f"<{name}>")
            block_name = name
        if is_boilerplate:
            boilerplate = _BoilerplateElement(self._size)
        if name == "article":
            region = Region.ARTICLE
        elif name == "main" or attributes.get("role") == "main":
            region = max(region, Region.MAIN)
        if boilerplate and name in ("h1", "main"):
            boilerplate.holds_title = True
        self._stack.append(_OpenElement(name, block_name, region, boilerplate))
        self._n_open[name] += 1

    def end(self, name: str) -> None:
        """Close an element and any open descendants. An unmatched end tag closes nothing."""
        if not self._n_open[name] and name not in _INLINE_TAGS:
            self._texts.append(" ")
        while self._n_open[name]:
            current, parent = self._stack[-1], self._stack[-2]
            if (
                current.name not in _INLINE_TAGS
                or current.furniture is not parent.furniture
            ):
                self._end_block(f"</{current.name}>")
            if current.furniture is not parent.furniture:
                current.furniture.end = self._size
            self._n_open[self._stack.pop().name] -= 1
            if current.name == name:
                return

    def finish(self) -> list[Block]:
        self._end_block("")
        return [
            (
                block
                if element is None or element.wraps_page(self._size)
                else block._replace(region=Region.FURNITURE)
            )
            for block, element in self._blocks
        ]


def extract_text_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in page order, with character references decoded and whitespace collapsed.

    Malformed HTML is accepted. A block is boilerplate (``Region.FURNITURE``) if it is mostly links and outside an
    article, or if it is inside a boilerplate element, unless that element contains the title and most of the page text.
    """
    parser = _PageParser()
    position = 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        _, closing, name, attribute_text = match.groups()
        if closing:
            parser.end(name.lower())
        elif name:
            parser.start(name.lower(), attribute_text)
            if attribute_text.endswith(('"/', "'/", " /")) or attribute_text == "/":
                parser.end(name.lower())
    parser.add_text(html[position:])
    return parser.finish()
