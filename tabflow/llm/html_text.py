"""Main text of web pages from a graphical model on the element tree.

Every block element is main text or not.  What an element looks like (its tag,
class words, text length and links) speaks for one or the other, and parents
and children tend to agree.  Sum-product messages, once up the tree and once
down, give each element's exact probability.  The model is counted from
labelled pages.
"""

from __future__ import annotations

from collections.abc import Iterable
from math import exp, sqrt
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabflow.llm.labelled_pages import LABELLED_PAGES
from tabflow.llm.page_tree import Node, Piece, page_tree

HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Added to every count.
SMOOTHING = 0.5
#: Passes over the labelled pages, step, and pull of the weights towards 0.
TRAINING_PASSES, RATE, DECAY = 200, 0.5, 0.02
#: All pages count alike, as if they had this many elements, so that long ones don't drown the others.
PAGE_WEIGHT = 20
#: Parents whose children differ: an article and its surroundings often stand side by side here, but seldom further inside.
TOP = frozenset(("html", "body"))


class PageModel(NamedTuple):
    """By sign: how much likelier it is in main text; and for a parent's state the chances of a child's (other, main).

    `top` holds these chances for children of the page's body, `child` for all others.
    """

    signs: dict[str, float]
    top: tuple[tuple[float, float], tuple[float, float]]
    child: tuple[tuple[float, float], tuple[float, float]]

    def chances(self, nodes: list[Node], k: int) -> tuple[tuple[float, float], tuple[float, float]]:
        """Those that hold between an element and its parent."""
        return self.top if nodes[nodes[k].parent].tag in TOP else self.child


def _signs(nodes: list[Node], pieces: list[Piece]) -> list[list[str]]:
    """What each element shows: tag, class words, the length and link share of its own text, and paragraphs right inside it."""
    length, linked, paragraphs = [0] * len(nodes), [0] * len(nodes), [0] * len(nodes)
    for piece in pieces:
        length[piece.node] += len(piece.text)
        linked[piece.node] += piece.linked
        if nodes[piece.node].tag == "p" and len(piece.text) > 40 + 2 * piece.linked:
            paragraphs[nodes[piece.node].parent] += 1
    out = []
    for node, n, links, held in zip(nodes, length, linked, paragraphs):
        signs = ["heading" if node.tag in HEADINGS else f"<{node.tag}>", *(f".{word}" for word in set(node.words))]
        if held:
            signs.append("body with paragraphs" if node.tag in TOP else "paragraphs")
        if n:
            signs.append("long text" if n > 200 else "text" if n > 40 else "short text")
            if 2 * links > n:
                signs.append("links")
        out.append(signs)
    return out


def train(pages: Iterable[str]) -> PageModel:
    """Fit a model to pages whose elements say `data-main="1"` or `"0"`, for themselves and what they hold.

    How parents and children agree is counted.  The signs' weights then climb
    the likelihood of the labels; its slope is the difference between a label
    and the element's marginal.
    """
    trees, pairs = [], {True: [[0, 0], [0, 0]], False: [[0, 0], [0, 0]]}
    for page in pages:
        nodes, pieces = page_tree(page)
        labels: list[int] = []
        for node in nodes:
            above = labels[node.parent] if node.parent >= 0 else 0
            labels.append(above if node.label is None else int(node.label))
            if node.parent >= 0:
                pairs[nodes[node.parent].tag in TOP][above][labels[-1]] += PAGE_WEIGHT / len(nodes)
        trees.append((nodes, pieces, _signs(nodes, pieces), labels))
    chance = lambda counts: tuple(tuple((n + SMOOTHING) / (sum(row) + 2 * SMOOTHING) for n in row) for row in counts)
    top, child = chance(pairs[True]), chance(pairs[False])
    weights = {sign: 0.0 for _, _, signs, _ in trees for own in signs for sign in own}
    climbed = dict.fromkeys(weights, 1e-9)
    for _ in range(TRAINING_PASSES):
        model = PageModel({sign: exp(weight) for sign, weight in weights.items()}, top, child)
        slopes = {sign: -DECAY * weight for sign, weight in weights.items()}
        for nodes, pieces, signs, labels in trees:
            for own, label, belief in zip(signs, labels, marginals(model, nodes, pieces)):
                for sign in own:
                    slopes[sign] += (label - belief) * PAGE_WEIGHT / len(nodes)
        for sign, slope in slopes.items():  # steps shrink for signs that have moved far, so common ones don't overshoot
            climbed[sign] += slope ** 2
            weights[sign] += RATE * slope / sqrt(climbed[sign])
    return PageModel({sign: exp(weight) for sign, weight in weights.items()}, top, child)


def marginals(model: PageModel, nodes: list[Node], pieces: list[Piece]) -> list[float]:
    """Each element's probability of being main text, given the whole page."""
    n = len(nodes)
    chances = [model.chances(nodes, k) for k in range(n)]
    own = []
    for signs in _signs(nodes, pieces):
        weight = 1.0
        for sign in signs:
            weight *= model.signs.get(sign, 1.0)
        own.append(weight / (1 + weight))
    below, message = own[:], [(1.0, 1.0)] * n  # `below`: the chance of main text from the element and all it holds
    for k in range(n - 1, 0, -1):
        main, other = below[k], 1 - below[k]
        (oo, om), (mo, mm) = chances[k]
        up = (oo * other + om * main, mo * other + mm * main)
        message[k], parent = up, nodes[k].parent
        yes, no = below[parent] * up[1], (1 - below[parent]) * up[0]
        below[parent] = yes / (yes + no)
    belief = below[:]
    for k in range(1, n):
        parent = belief[nodes[k].parent]
        (oo, om), (mo, mm) = chances[k]
        yes, no = parent / message[k][1], (1 - parent) / message[k][0]  # the parent's belief without this child's message
        down_main, down_other = yes * mm + no * om, yes * mo + no * oo
        main, other = below[k] * down_main, (1 - below[k]) * down_other
        belief[k] = main / (main + other)
    return belief


def main_text(html: str | None, model: PageModel) -> str:
    """The blocks that are more likely main text than not, in page order, joined by spaces."""
    nodes, pieces = page_tree(html or "")
    belief = marginals(model, nodes, pieces)
    return " ".join(piece.text for piece in pieces if belief[piece.node] > 0.5)


def extract_text(html: Column, model: PageModel | None = None) -> Column:
    """The main text of a column of pages; empty for NULL and for pages without any.

    White space within a block becomes one space, and character references are decoded.
    """
    model = model or train(LABELLED_PAGES)
    return F.pandas_udf(lambda pages: pd.Series([main_text(page, model) for page in pages], dtype=object), "string")(html)
