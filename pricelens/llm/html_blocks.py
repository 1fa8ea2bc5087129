"""Blocks of text in web pages, each with what its place in the page and its wording say about it."""

from __future__ import annotations

import re
from collections.abc import Container
from html.parser import HTMLParser

#: Elements that stand within a line of text; all others begin and end blocks.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that have no content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text isn't part of the page's text.
UNSEEN = frozenset("button canvas datalist iframe noscript object option script select style svg template textarea title".split())
#: Parts of a page by their role.
LANDMARKS = frozenset("article aside body footer form header main nav section".split())
#: Elements that end an earlier one of the same list or table.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_CONTAINERS = frozenset(("ul", "ol", "dl", "table", "select"))
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NAMED = ("class", "id", "role", "itemprop")
#: Word counts from which a text counts as longer.
_LENGTHS = (3, 6, 12, 30, 80)


def _wording(text: str, linked: int) -> str:
    """What the text looks like: its length, how much of it is links, and how it ends."""
    words = text.count(" ") + 1
    length = sum(words >= n for n in _LENGTHS)
    links = 2 if 2 * linked > len(text) else int(linked > 0)
    mark = "legal" if "©" in text else "sentence" if text[-1] in ".!?…:;\"”»" else "open"
    return f"length{length} links{links} {mark} length{length}-{mark} length{length}-links{links}"


class _Element:
    """An open element with the features that it gives to the blocks in it."""

    __slots__ = ("tag", "around", "features", "unseen", "main")

    def __init__(self, tag: str, attrs: list[tuple[str, str | None]], parent: _Element | None, known: Container[str] | None = None) -> None:
        named = {part.lower() for name, value in attrs if name in _NAMED and value for part in _NAME_PARTS.findall(value)}
        around = parent.around if parent else frozenset()
        own = {f"in-{tag}", *(f"named-{part}" for part in named)}
        if tag in LANDMARKS:
            around = frozenset(f for f in around if not f.startswith("within-"))
            own.add(f"within-{tag}")
        if named:  # the innermost names say the most
            around = frozenset(f for f in around if not f.startswith("below-"))
            own |= {f"below-{part}" for part in named}
        if known is not None:  # or else deeply nested elements would hand down ever more names
            own = {f for f in own if f in known}
        self.tag = tag
        self.around = around if own <= around else around | own
        self.features = " ".join(sorted({*self.around, f"is-{tag}"}))
        self.unseen = tag in UNSEEN or bool(parent and parent.unseen)
        marks = dict(attrs)
        self.main = "data-main" in marks or (bool(parent and parent.main) and "data-other" not in marks)


class _Blocks(HTMLParser):
    def __init__(self, known: Container[str] | None) -> None:
        super().__init__(convert_charrefs=True)
        self._known = known
        self.found: list[tuple[str, str, str, bool]] = []
        self._open = [_Element("html", [], None)]
        self._count = {"html": 1}
        self._parts: list[str] = []
        self._linked = 0
        self._in_link = False

    def end_block(self) -> None:
        if self._parts:
            text = " ".join("".join(self._parts).split())
            if text:
                element = self._open[-1]
                self.found.append((text, element.features, _wording(text, self._linked), element.main))
            self._parts, self._linked = [], 0

    def _leave(self, depth: int) -> None:
        for element in self._open[depth:]:
            self._count[element.tag] -= 1
        del self._open[depth:]

    def _end_implied(self, tag: str) -> None:
        """End the paragraph or list item that ``tag`` can't stand in."""
        if self._open[-1].tag == "p":
            self._leave(len(self._open) - 1)
        if tag in SIBLINGS and any(self._count.get(t) for t in SIBLINGS[tag]):
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth].tag in SIBLINGS[tag]:
                    return self._leave(depth)
                if self._open[depth].tag in _CONTAINERS:
                    return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._parts.append(" ")
        elif tag == "a":
            self._in_link = True
        elif tag not in INLINE and tag != "html":
            if tag not in UNSEEN:
                self.end_block()
                self._end_implied(tag)
            if tag not in VOID:
                self._open.append(_Element(tag, attrs, self._open[-1], self._known))
                self._count[tag] = self._count.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in UNSEEN:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag not in INLINE and tag != "html" and self._count.get(tag):
            if tag not in UNSEEN:
                self.end_block()
                self._in_link = False
            depth = len(self._open) - 1
            while self._open[depth].tag != tag:
                depth -= 1
            self._leave(depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            if self._in_link:
                self._linked += len(data)


def blocks(html: str, known: Container[str] | None = None) -> list[tuple[str, str, str, bool]]:
    """(text, features of its place, features of its wording, main) for each block of a page, in order.

    Character references are decoded, runs of white space are one space, and
    blocks without text are left out.  ``main`` tells whether the block is below
    an element with the attribute data-main, and not below one with data-other
    in that.  Of the features that elements hand down, only those in ``known`` are
    told, if it is given.
    """
    parser = _Blocks(known)
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.found
