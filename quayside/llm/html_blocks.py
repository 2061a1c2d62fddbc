"""Parse an HTML page into a flat list of visible text blocks, tolerating malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

# Matches a comment, an element with non-text content, a tag or a declaration. Each may be truncated by the end of the
# page, so a match never fails once started and the scan runs in linear time.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Elements that delimit a text block.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
# Void elements, and elements whose content is excluded from the text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_CLOSED_BY["tr"] = {"td", "th", "tr"}


@dataclass(slots=True)
class Element:
    """An HTML element with its class, id and role tokens. It spans the blocks in ``[first, stop)``."""

    tag: str
    names: frozenset[str]
    parent: int
    first: int
    stop: int
    is_hidden: bool


@dataclass(slots=True)
class Block:
    text: str
    words: int
    link_density: float
    element: int


class Page:
    """A parsed page: ``blocks`` in document order and enclosing ``elements`` in preorder. Element 0 is the root."""

    def __init__(self, source: str) -> None:
        self.blocks: list[Block] = []
        self.elements = [Element("", frozenset(), 0, 0, 0, False)]
        self._open, self._open_tags = [0], Counter()
        self._parts: list[str] = []
        self._linked_size, self._link_depth = 0, None
        position = 0
        for match in _MARKUP.finditer(source):
            if match.start() > position:
                self._add_text(source[position : match.start()])
            position, (_, closing_slash, tag, raw_attrs) = match.end(), match.groups()
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attrs)
        self._add_text(source[position:])
        while self._open:
            self._finish_block()
            self._close()

    def _add_text(self, text: str) -> None:
        if not self.elements[self._open[-1]].is_hidden:
            self._parts.append(text := _decode_references(text))
            if self._link_depth:
                self._linked_size += len("".join(text.split()))

    def _finish_block(self) -> None:
        if self._parts:
            if words := "".join(self._parts).split():
                text = " ".join(words)
                link_density = self._linked_size / (len(text) - len(words) + 1)
                self.blocks.append(
                    Block(text, len(words), link_density, self._open[-1])
                )
            self._parts, self._linked_size = [], 0

    def _start(self, tag: str, raw_attrs: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._finish_block()
            while (
                current_tag := self.elements[self._open[-1]].tag
            ) == "p" or current_tag in _CLOSED_BY.get(tag, ()):
                self._close()
        elif tag == "br":
            self._add_text(" ")
        if tag in _VOID_TAGS or (raw_attrs.endswith("/") and tag in _SKIPPED_TAGS):
            return
        attrs = (
            {name.lower(): value for name, value in _ATTRIBUTE.findall(raw_attrs)}
            if raw_attrs
            else {}
        )
        hides_content = (
            tag in _SKIPPED_TAGS
            or "hidden" in attrs
            or _HIDING_STYLE.search(attrs.get("style", ""))
        )
        if tag == "a":
            self._link_depth = len(self._open) if "href" in attrs else None
        if is_block or hides_content or self._open_tags[tag]:
            raw_names = (
                " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
                if attrs
                else ""
            )
            names = frozenset(map(str.lower, _NAME_PART.findall(raw_names)))
            parent = self._open[-1]
            self._open.append(len(self.elements))
            self._open_tags[tag] += 1
            is_hidden = bool(hides_content) or self.elements[parent].is_hidden
            self.elements.append(
                Element(tag, names, parent, len(self.blocks), 0, is_hidden)
            )

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = None
        if tag in _BLOCK_TAGS:
            self._finish_block()
        target_open_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_open_count >= 0:
            self._close()

    def _close(self) -> None:
        element = self.elements[self._open.pop()]
        element.stop = len(self.blocks)
        self._open_tags[element.tag] -= 1
        if self._link_depth and self._link_depth > len(self._open):
            self._link_depth = None


def _decode_references(text: str) -> str:
    """Decode HTML character references. Overlong decimal ones are replaced first, since ``int`` has a digit limit."""
    return html.unescape(
        re.sub(r"&#[0-9]{100,};?", "�", text) if "&#" in text else text
    )
