"""Text blocks of an HTML page, each with the tags around it."""

from __future__ import annotations

from html.parser import HTMLParser
from typing import NamedTuple

#: Tags that do not end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose text is never shown as text.
HIDDEN = frozenset("script style template noscript title svg iframe object canvas".split())
#: Tags that end an open paragraph or list item of the same kind.
CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: int


class BlockParser(HTMLParser):
    """Collects the blocks of a page in order.

    Character references are decoded and each run of white space becomes one space.
    A block's path holds the tags around it and the words of their class, id and role.
    Missing end tags are tolerated.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._stack: list[tuple[str, tuple[str, ...]]] = []
        self._text: list[str] = []
        self._linked = 0
        self._hidden: str | None = None
        self._links = 0

    def handle_starttag(self, tag, attrs):
        if self._hidden:
            return
        if tag not in INLINE:
            self._end_block()
            if tag in CLOSES_ITSELF or tag in ("h1", "h2", "h3", "div"):
                self._close("p" if tag not in CLOSES_ITSELF else tag, inside="ul ol table dl div article".split())
        if tag == "br":
            self._text.append(" ")
        if tag in HIDDEN:
            self._hidden = tag
        elif tag not in VOID:
            named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            words = named.lower().replace("-", " ").replace("_", " ").split()
            self._stack.append((tag, (tag, *(f".{w}" for w in words))))
            self._links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        if tag in VOID:
            self.handle_starttag(tag, attrs)
        else:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self._hidden:
            self._hidden = None if tag == self._hidden else self._hidden
            return
        if tag not in INLINE:
            self._end_block()
        self._close(tag)

    def handle_data(self, data):
        if not self._hidden:
            self._text.append(data)
            if self._links > 0:
                self._linked += len(data)

    def close(self):
        super().close()
        self._end_block()

    def _close(self, tag: str, inside: list[str] = ()) -> None:
        """Drop the innermost open ``tag`` and all within it, unless one of ``inside`` is nearer."""
        for i in range(len(self._stack) - 1, -1, -1):
            if self._stack[i][0] == tag:
                self._links -= sum(t == "a" for t, _ in self._stack[i:])
                del self._stack[i:]
                return
            if self._stack[i][0] in inside:
                return

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            path = tuple(word for tag, words in self._stack if tag not in INLINE for word in words)
            self.blocks.append(Block(path, text, self._linked))
        self._text, self._linked = [], 0


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of a page; a null or empty page has none."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    return parser.blocks
