"""A page's block elements as a tree, with the text that stands directly in each."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# A quote counts after an equals sign only, and only if it is closed.  Nothing is read twice, so odd pages take no longer.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"(?<![^\s\"'/])(class|id|role|data-main)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: A class name with one of these words, such as `comments-open` or `no-sidebar`, says how a page is, not what an element is.
STATES = frozenset("free open closed no has with without on off enabled disabled active".split())
#: Elements whose content is never page text.
SILENT = frozenset("script style noscript template svg iframe object textarea select title head math canvas video audio".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others start a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
                   "time tt u var ruby rt rp output".split())
#: Elements that a start tag of the same group closes, up to the nearest list, table or the like.
_CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
           "option": ({"option"}, {"select"})}


class Node(NamedTuple):
    """A block element: its parent's place in the list, tag, class and id words, and label in a marked-up training page."""

    parent: int
    tag: str
    words: tuple[str, ...]
    label: bool | None


class Piece(NamedTuple):
    """A stretch of text directly in a node, and how many of its characters are link text."""

    node: int
    text: str
    linked: int


def page_tree(html: str) -> tuple[list[Node], list[Piece]]:
    """Nodes in page order, parents before children, and the pieces of text in page order.

    Missing end tags and cut-off pages are read as browsers do: a block ends an
    open paragraph, and an end tag closes what is still open inside.
    """
    nodes, pieces = [Node(-1, "html", (), None)], []
    stack: list[tuple[str, int]] = [("html", 0)]
    n_open = Counter({"html": 1})
    text: list[str] = []
    linked = links = 0

    def flush() -> None:
        nonlocal linked
        if text:
            joined = " ".join(unescape("".join(text)).split())
            if joined:
                pieces.append(Piece(stack[-1][1], joined, linked))
            text.clear()
        linked = 0

    def close(tags: set[str], until: set[str] = frozenset()) -> None:
        if not any(n_open[tag] for tag in tags):
            return
        for at in range(len(stack) - 1, 0, -1):
            if stack[at][0] in tags:
                n_open.subtract(tag for tag, _ in stack[at:])
                del stack[at:]
                return
            if stack[at][0] in until:
                return

    at, end = 0, len(html)
    while at < end:
        token = _TOKEN.search(html, at)
        chunk = html[at:token.start() if token else end]
        if chunk:
            text.append(chunk)
            linked += len(chunk) if links else 0
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue
        tag, closing = token[2].lower(), token[1]
        if tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
            continue
        if tag == "br":
            text.append(" ")
            continue
        if tag in VOID:
            continue
        flush()
        if closing:
            close({tag})
            continue
        if tag in SILENT:
            if tag != "head" and not token[3].endswith("/"):
                stop = re.compile(f"</{re.escape(tag)}[^>]*+(?:>|\\Z)", re.I).search(html, at)
                at = stop.end() if stop else end
            continue
        if tag in _CLOSES:
            close(*_CLOSES[tag])
        close({"p"}, {"table", "td", "div", "section", "article"})
        found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(token[3])} if token[3] else {}
        names = " ".join(found.get(name, "") for name in ("class", "id", "role")).lower().split()
        words = tuple(word for name in names if STATES.isdisjoint(said := re.findall("[a-z]+", name)) for word in said)
        nodes.append(Node(stack[-1][1], tag, words, found["data-main"] == "1" if "data-main" in found else None))
        stack.append((tag, len(nodes) - 1))
        n_open[tag] += 1
        links = 0
    flush()
    return nodes, pieces
