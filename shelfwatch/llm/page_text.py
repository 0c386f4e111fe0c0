"""Main text of web pages, by a decision tree over their text blocks.

A page is cut into flat blocks of text.  Each is described by its words and link
density, by those of its neighbours, and by whether it stands in an article or in
a side element such as a menu.  A small labelled table trains the tree.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.tables import corpus_table

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|title)\b"
    r"(?:(?<=svg)[^>]*/>|[^>]*>.*?(?:</\1\s*>|\Z))"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?][^>]*>""", re.S | re.I)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
#: Elements that don't end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = frozenset("article main".split())
SIDE = frozenset("nav footer aside form button select dialog menu".split())
#: Words in a class, id or role that mark an element beside the article.
SIDE_NAMES = frozenset("ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary "
                       "consent contentinfo cookie cookies disqus footer login menu modal nav navbar navigation newsletter "
                       "notice pagination popup promo recommended related search share sidebar social sponsor sponsored "
                       "subscribe widget".split())
#: Words that say where or how an element stands, not what it holds.
LAYOUT_NAMES = frozenset("area bar block body bottom box button column container content first footer form group header "
                         "inner item items js last left link links list main outer page panel post posts right row section "
                         "signup site slot sticky text thread title top unit user wrap wrapper".split())

#: words, link density, words before, link density before, words after, link
#: density after, in an article, in a side element; whether it is main text.
LABELLED = (
    ((9, 0.0, 1, 1.0, 60, 0.0, 1, 0), 1), ((80, 0.0, 9, 0.0, 45, 0.1, 1, 0), 1), ((45, 0.1, 80, 0.0, 1, 0.0, 1, 0), 1),
    ((1, 0.0, 45, 0.1, 30, 0.0, 1, 0), 1), ((2, 0.0, 70, 0.0, 12, 0.2, 1, 0), 1), ((3, 1.0, 50, 0.0, 40, 0.0, 1, 0), 1),
    ((30, 0.3, 2, 0.0, 8, 0.0, 1, 0), 1), ((6, 0.0, 12, 0.0, 11, 0.1, 1, 0), 1), ((1, 0.0, 3, 1.0, 2, 0.0, 1, 0), 1),
    ((5, 0.0, 0, 0.0, 4, 0.0, 1, 0), 1), ((4, 0.9, 5, 0.0, 3, 1.0, 1, 0), 1), ((12, 0.0, 1, 1.0, 0, 0.0, 1, 0), 1),
    ((1, 1.0, 2, 1.0, 5, 1.0, 1, 0), 1), ((2, 0.0, 7, 0.0, 6, 0.5, 1, 0), 1), ((7, 0.6, 1, 0.0, 1, 1.0, 1, 0), 1),
    ((1, 1.0, 0, 0.0, 1, 1.0, 0, 1), 0), ((2, 1.0, 1, 1.0, 1, 1.0, 0, 1), 0), ((14, 0.0, 1, 1.0, 10, 0.0, 0, 1), 0),
    ((12, 0.1, 25, 0.0, 0, 0.0, 0, 1), 0), ((35, 0.0, 60, 0.0, 20, 0.0, 1, 1), 0), ((4, 0.5, 80, 0.0, 30, 0.0, 1, 1), 0),
    ((50, 0.0, 35, 0.0, 2, 1.0, 0, 1), 0), ((18, 0.2, 3, 1.0, 9, 0.0, 1, 1), 0), ((90, 0.0, 40, 0.0, 7, 0.0, 0, 1), 0),
    ((1, 1.0, 2, 1.0, 25, 0.0, 0, 1), 0), ((30, 0.0, 2, 1.0, 70, 0.0, 0, 1), 0), ((7, 0.0, 45, 0.0, 50, 0.0, 0, 1), 0),
    ((65, 0.0, 55, 0.1, 60, 0.0, 1, 1), 0), ((3, 0.0, 30, 0.0, 35, 0.0, 1, 1), 0), ((22, 0.0, 75, 0.0, 90, 0.0, 1, 1), 0),
    ((10, 0.0, 60, 0.0, 40, 0.2, 0, 1), 0), ((40, 0.1, 12, 0.0, 28, 0.0, 0, 1), 0),
    ((60, 0.0, 8, 0.0, 75, 0.0, 0, 0), 1), ((75, 0.1, 60, 0.0, 25, 0.0, 0, 0), 1), ((25, 0.0, 75, 0.1, 40, 0.1, 0, 0), 1),
    ((40, 0.2, 25, 0.0, 3, 1.0, 0, 0), 1), ((22, 0.0, 2, 1.0, 50, 0.0, 0, 0), 1), ((8, 0.0, 2, 1.0, 60, 0.0, 0, 0), 1),
    ((6, 0.0, 40, 0.0, 55, 0.0, 0, 0), 1), ((3, 0.0, 50, 0.1, 45, 0.0, 0, 0), 1),
    ((2, 1.0, 1, 1.0, 3, 1.0, 0, 0), 0), ((3, 0.9, 2, 1.0, 8, 0.0, 0, 0), 0), ((20, 0.9, 4, 1.0, 30, 0.0, 0, 0), 0),
    ((4, 0.0, 3, 1.0, 2, 1.0, 0, 0), 0), ((5, 0.2, 40, 0.2, 0, 0.0, 0, 0), 0), ((15, 0.7, 6, 0.5, 5, 0.6, 0, 0), 0),
    ((6, 0.0, 5, 0.2, 4, 0.0, 0, 0), 0), ((2, 0.0, 0, 0.0, 3, 1.0, 0, 0), 0), ((28, 0.8, 3, 1.0, 60, 0.0, 0, 0), 0),
)


@dataclass
class Block:
    text: str
    words: int
    link_words: int
    in_article: bool
    #: How many elements beside the article hold it, one in another.
    beside: int


def _holds_side(attributes: dict[str, str]) -> bool:
    """Whether a class, id or role names an element beside the article.

    A name counts as a whole: ``share-bar`` and ``cookie_box`` do, ``share-prices`` doesn't.
    """
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role")).lower().split()
    parts = [set(re.split(r"[-_\d]+", name)) - {""} for name in names]
    return "hidden" in attributes or any(p & SIDE_NAMES and p <= SIDE_NAMES | LAYOUT_NAMES for p in parts)


def blocks(html: str) -> list[Block]:
    """The flat text blocks of a page in its order, without empty ones."""
    found: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    open_elements: list[tuple[str, bool, int]] = [("", False, 0)]
    links = 0

    def end_block() -> None:
        words = unescape("".join(parts)).split()
        if words:
            found.append(Block(" ".join(words), len(words), len(unescape(" ".join(linked)).split()), *open_elements[-1][1:]))
        parts.clear()
        linked.clear()

    at = 0
    for tag in MARKUP.finditer(html):
        if tag.start() > at:
            parts.append(html[at:tag.start()])
            if links:
                linked.append(parts[-1])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name in INLINE:
            if name == "a":
                links = 0 if tag[2] else 1
            elif name == "br":
                parts.append(" ")
            continue
        if not name:
            if tag[1]:
                end_block()
            continue
        end_block()
        links = 0
        if tag[2]:
            for k in range(len(open_elements) - 1, 0, -1):
                if open_elements[k][0] == name:
                    del open_elements[k:]
                    break
        elif name not in EMPTY:
            if open_elements[-1][0] == "p" or open_elements[-1][0] == name != "div":
                if name not in ("section", "article", "ul", "ol", "table", "blockquote") or open_elements[-1][0] == "p":
                    open_elements.pop()
            _, in_article, around = open_elements[-1]
            attributes = {key.lower(): a or b or c for key, a, b, c in reversed(ATTRIBUTE.findall(tag[4] or ""))}
            page = name in ("html", "head", "body") or name in ARTICLE
            beside = name in SIDE or name == "header" and not in_article or not page and _holds_side(attributes)
            main = name in ARTICLE or "main" in (attributes.get("role", "").lower(), attributes.get("id", "").lower())
            open_elements.append((name, in_article or main, around + beside))
    parts.append(html[at:])
    end_block()
    return found


def features(page: list[Block]) -> np.ndarray:
    """One row for each block, as in :data:`LABELLED`.

    An element that holds the whole page, such as a form around all of it, says
    nothing about its parts: only side elements within it count.
    """
    whole = min((b.beside for b in page), default=0)
    own = np.array([(b.words, min(1.0, b.link_words / b.words)) for b in page], float).reshape(-1, 2)
    around = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    places = np.array([(b.in_article, b.beside > whole) for b in page], float).reshape(-1, 2)
    return np.hstack([own, around[:-2], around[2:], places])


def grown_tree(rows: np.ndarray, truth: np.ndarray):
    """A binary decision tree: ``(feature, limit, tree up to it, tree above)`` or a boolean.

    Splits lower the Gini impurity most; equally good ones take the last feature.
    """
    if truth.all() or not truth.any():
        return bool(truth.all())
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1] - 1, -1, -1):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(side.sum() * truth[side].mean() * (1 - truth[side].mean()) for side in (low, ~low))
            if impurity < best[0] - 1e-12:
                best = (impurity, feature, limit)
    if best[0] == np.inf:
        return bool(truth.mean() > 0.5)
    low = rows[:, best[1]] <= best[2]
    return best[1], float(best[2]), grown_tree(rows[low], truth[low]), grown_tree(rows[~low], truth[~low])


def chosen(tree, rows: np.ndarray) -> np.ndarray:
    """The tree's answer for every row."""
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    feature, limit, below, above = tree
    return np.where(rows[:, feature] <= limit, chosen(below, rows), chosen(above, rows))


def main_text(html: str, tree) -> str:
    """The main text blocks of a page, one a line."""
    page = blocks(html)
    return "\n".join(b.text for b, keep in zip(page, chosen(tree, features(page))) if keep) if page else ""


def extract_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``.

    A null or empty page has an empty text.  Repeated rows stay; other columns
    are ignored.
    """
    tree = grown_tree(np.array([row for row, _ in LABELLED], float), np.array([bool(y) for _, y in LABELLED]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", tree) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])
    return (pages.select(F.col("page_id").cast("long"), "url", "html")
            .mapInArrow(run, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all ``pages``."""
    return extract_pages(corpus_table(spark, folder, "pages"))
