"""The main text of web pages.

A page is read as a flat row of text blocks. Each block is judged by its word count and link
density, by those of its neighbours, and by what its surroundings are called, with a decision tree
trained on the small labelled table below.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without readable text of their own, whatever they hold.
SILENT = "script|style|noscript|template|svg|annotation(?:-xml)?|iframe|object|select|textarea|title"
#: Only a quote right after an equals sign opens a value. A tag that isn't closed ends at the next one.
ATTRIBUTES = r"(?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^<>])*+"
TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({SILENT})\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<[!?][^<>]*+>|<(/?)([a-zA-Z][\w:-]*+)({ATTRIBUTES})>",
    re.S | re.I,
)
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q"
    " s samp small span strike strong sub sup time tt u var wbr"
    # formulas
    " math semantics mrow mi mn mo ms mtext mspace mstyle mfrac msqrt mroot msub msup msubsup munder mover munderover"
    " mfenced menclose mpadded mphantom mtable mtr mtd".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr p li dt dd".split())
APART = set("nav footer aside menu dialog button".split())
MAIN = {"article", "main"}


def named(names: str) -> re.Pattern:
    return re.compile(rf"(?:^|[\s_-])(?:{names})(?:$|[\s_-])", re.I)


#: What readers write. It can be longer than the text, so its length says nothing.
REPLIES = named(r"(?<!has-)(?<!with-)(?:comments?|disqus|replies)")
NAMED = named(
    r"ads?|advert\w*|breadcrumbs?|consent|cookies?|footer|masthead|menu|nav\w*|newsletter|notice|popup|promo\w*"
    r"|related|sponsor\w*|subscribe"
)
#: Names of parts of a layout, which page builders also give to what holds the text.
LAYOUT = named("banner|header|share|sharing|sidebar|social|toolbar|widget")
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Blocks labelled by hand: words and percentage of them in links for the block, the one before and
#: the one after; whether it stands in an element that is something else than the text; whether it
#: stands in one named as a part of the layout; whether it stands in an article element; and whether
#: it is main text.
LABELLED = """
  1   0    6 100    8   0  1 0 0  0
  1 100    0   0    1 100  1 0 0  0
  8   0    1 100    9   0  1 0 0  0
 40   0   60   0   12   0  1 0 0  0
120   0   80   0   90   0  1 0 0  0
 30  10   25   5   20   0  1 0 0  0
 25   0   90   0   30   0  1 0 1  0
  9   0   70   0    0   0  1 0 0  0
 60   0   20   0   40   0  1 0 1  0
  2 100   50   0   30   0  1 0 1  0
  1   0   90   0    1   0  0 0 1  1
  1   0    1   0    1   0  0 0 1  1
  1   0    9   0  200   0  0 0 1  1
  9   0    8   0  300   0  0 0 1  1
  5   0    0   0   40   0  0 0 1  1
 12   0   60   0    7   0  0 0 1  1
 80   0   70   0   60   0  0 0 1  1
300   5   10   0   20   0  0 0 1  1
 40  30   50   0   60  10  0 0 1  1
  3 100   60   0   70   0  0 0 1  1
  1   0    3   0    9   0  0 0 1  1
 60   0   40   0    3 100  0 0 1  1
  9   0   30   0    2 100  0 0 1  1
  5   0    2 100   30   0  0 0 1  1
 30   0    2 100    2 100  0 0 1  1
  2   0    1 100    1 100  0 0 1  1
 90   0   60   0   70   0  0 0 0  1
 40   0   90   0   50   0  0 0 0  1
 25   8   60   0   40   0  0 0 0  1
 60  10    8   0   70   0  0 0 0  1
 20   0   45   0    3 100  0 0 0  1
  8   0   50   0   60   0  0 0 0  1
  6   0   70   5   90   0  0 0 0  1
 30   0    2 100   50   0  0 0 0  1
  2   0    1 100   60   0  0 0 0  1
  6   0    0   0   90   0  0 0 0  1
  1 100    1 100    1 100  0 0 0  0
  2 100   40   0    2 100  0 0 0  0
  5  80    3 100    6  90  0 0 0  0
 20  90   10  80   15 100  0 0 0  0
  4   0    2 100    3 100  0 0 0  0
  6   0    1 100    2   0  0 0 0  0
  3   0    4   0    2 100  0 0 0  0
  7  60   30   0    5  70  0 0 0  0
 12  75    8 100    9   0  0 0 0  0
 60   0    3   0   80   0  0 1 1  1
  3   0   40   0   60   0  0 1 1  1
 90   0   70   0   40   0  0 1 0  1
 45   0    4   0   60   0  0 1 0  1
  4   0   60   0   45   0  0 1 0  1
 30   5   50   0    2 100  0 1 0  1
120   0    0   0    3   0  0 1 0  1
  3   0   60   0    1 100  0 1 1  0
  1 100    3   0    1 100  0 1 1  0
  1 100    1 100   40   0  0 1 1  0
  2   0    0   0    1 100  0 1 0  0
  2   0    1 100    8   0  0 1 0  0
  8   0    2   0    1 100  0 1 0  0
  5  60    3   0    6  80  0 1 0  0
 10   0    3   0    2   0  0 1 0  0
"""


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 6):
    """A decision tree: (column, limit, tree up to the limit, tree above it), or a label."""
    share = labels.mean()
    if not depth or share in (0, 1):
        return bool(share >= 0.5)
    best = (np.inf, 0, 0.0)
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] <= limit
            sides = [(side.sum(), labels[side].mean()) for side in (low, ~low)]
            best = min(best, (sum(n * p * (1 - p) for n, p in sides), column, float(limit)))
    if best[0] == np.inf:
        return bool(share >= 0.5)
    low = rows[:, best[1]] <= best[2]
    return best[1], best[2], grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1)


@lru_cache(maxsize=1)
def trained_tree():
    table = np.array([line.split() for line in LABELLED.strip().splitlines()], float)
    # The same blocks inside something else than the text are no main text.
    elsewhere = table.copy()
    elsewhere[:, 6], elsewhere[:, -1] = 1, 0
    table = np.vstack([table, elsewhere])
    return grow(table[:, :-1], table[:, -1])


def is_main(tree, row: tuple) -> bool:
    while not isinstance(tree, bool):
        column, limit, low, high = tree
        tree = low if row[column] <= limit else high
    return tree


@dataclass
class Wrapper:
    """An element whose name says that it is not the text, and the blocks in it."""

    kind: re.Pattern
    first: int
    stop: int | None = None
    has_article: bool = False


def inside(wrappers: list[Wrapper], plain: list[int]) -> tuple[list[bool], list[bool]]:
    """Whether each block stands in something else than the text, and in a part of the layout, by
    the names of what is around it. ``plain`` has each block's words outside links. What holds most
    of the page's words, or its article, is no such part, whatever its name."""
    before = [0, *accumulate(plain)]
    edges = {kind: [0] * (len(plain) + 1) for kind in (True, False)}
    for w in wrappers:
        stop = len(plain) if w.stop is None else w.stop
        most = 2 * (before[stop] - before[w.first]) > before[-1]
        if w.has_article and (most or w.kind is LAYOUT) or most and w.kind is not REPLIES:
            continue
        edges[w.kind is LAYOUT][w.first] += 1
        edges[w.kind is LAYOUT][stop] -= 1
    apart, layout = ([n > 0 for n in accumulate(edges[kind][:-1])] for kind in (False, True))
    return apart, layout


def blocks(html: str) -> list[tuple[str, int, float, bool, bool, bool]]:
    """A page's text blocks: text, words, percentage of them in links, and whether the block stands
    in something else than the text, in a part of the layout, and in an article."""
    out: list[tuple[str, int, float, bool, bool]] = []
    stack: list[tuple[str, bool, bool, Wrapper | None]] = [("", False, False, None)]
    wrappers: list[Wrapper] = []
    article_met = False
    open_now: Counter[str] = Counter()
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def end() -> None:
        nonlocal linked
        words = unescape("".join(parts)).split()
        if words:
            out.append((" ".join(words), len(words), min(100, 100 * linked / len(words)), *stack[-1][1:3]))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if in_link:
            linked += len(unescape(text).split())

    for tag in TAG.finditer(html):
        if tag.start() > at:
            add(html[at : tag.start()])
        at = tag.end()
        closing, name, attributes = tag[2], (tag[3] or "").lower(), tag[4]
        if not name:
            continue
        if name == "a":
            in_link = not closing
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            continue
        end()
        in_link = False
        if closing:
            if open_now[name]:
                closed = ""
                while closed != name:
                    closed, _, _, wrapper = stack.pop()
                    open_now[closed] -= 1
                    if wrapper:
                        wrapper.stop = len(out)
        elif name not in VOID and not attributes.endswith("/"):
            called = " ".join(a or b or c for a, b, c in ATTRIBUTE.findall(attributes))
            _, apart, article, _ = stack[-1]
            kind = next((k for k in (REPLIES, NAMED, LAYOUT) if k.search(called)), None)
            if name in MAIN and not kind and not article_met:
                article_met = True
                for *_, wrapper in stack:
                    if wrapper:
                        wrapper.has_article = True
            if name in MAIN | {"body", "html"}:
                kind = None
            elif name == "form" or name == "header" and not article:
                kind = kind if kind is REPLIES else NAMED
            wrapper = Wrapper(kind, len(out)) if kind else None
            if wrapper:
                wrappers.append(wrapper)
            open_now[name] += 1
            stack.append((name, apart or name in APART, article or name in MAIN, wrapper))
    if at < len(html):
        add(html[at:])
    end()
    plain = [round(words * (100 - links) / 100) for _, words, links, _, _ in out]
    return [
        (text, words, links, apart or other, layout, article)
        for (text, words, links, apart, article), other, layout in zip(out, *inside(wrappers, plain))
    ]


def main_text(html: str | None) -> str:
    """The main text's blocks in page order, one on each line."""
    found = blocks(html or "")
    around = [(0, 0.0), *((words, links) for _, words, links, *_ in found), (0, 0.0)]
    tree = trained_tree()
    return "\n".join(
        text
        for i, (text, words, links, *where) in enumerate(found)
        if is_main(tree, (words, links, *around[i], *around[i + 2], *where))
    )


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by a line break. A null or empty page has an empty text. Repeated rows stay.
    """

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield pd.Series([main_text(h) for h in html], dtype=object)

    return pages.select("page_id", "url", text("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
