"""Training documents that hold test items, by BM25 search in an index of the items.

Every passage of every document is a query.  Items lie in blocks with the highest
weight that each word has in them, so a passage is scored only against blocks
that can reach the threshold (block-max WAND).  What is found counts once the
item's question and answer both overlap with the document there.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.tables import corpus_table

#: Thai, Lao, Burmese, Khmer, Japanese and Chinese signs: there are no spaces between their words.
UNSPACED = ("\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
            "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff")
SIGN = re.compile(f"[{UNSPACED}]")
WORD = re.compile(r"\w+")
WORD_OR_SIGN = re.compile(rf"[^\W{UNSPACED}]+|(?=\w)[{UNSPACED}]")
#: Half a passage: passages are this many words apart and twice as long.
CELL = 64
BLOCK = 8
#: A passage must reach this share of the score of the item's own text.
MIN_SCORE = 0.6
SHINGLE = 5
MIN_QUESTION = 0.8
MIN_ANSWER = 0.6
#: Items in one index; more of them take another pass over the documents.
ITEMS_AT_ONCE = 2000
K1, B = 1.2, 0.75


def words_of(text: str) -> list[str]:
    """The words of a lower-case text; in scripts without spaces, its signs."""
    return (WORD_OR_SIGN if SIGN.search(text) else WORD).findall(text)


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """The words of an item up to its last sentence, and those of that sentence."""
    parts = [p for p in (words_of(s) for s in re.split(r"(?<=[.!?:])\s+|\n+", text.lower())) if p]
    return ([w for p in parts[:-1] for w in p], parts[-1]) if len(parts) > 1 else (parts[0] if parts else [], [])


def overlap(part: list[str], shingles: set[tuple[str, ...]]) -> float:
    """The share of five-word shingles of ``part`` that are in ``shingles``."""
    own = list(zip(*(part[k:] for k in range(SHINGLE))))
    return sum(s in shingles for s in own) / len(own) if own else 1.0


class ItemIndex:
    """An inverted index of test items, with scores as a share of each item's own."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(i, *question_and_answer(text or "")) for i, text in items]
        # Items too short for a shingle are looked for as whole word sequences, by their length.
        self.short: dict[int, dict[tuple[str, ...], list[int]]] = defaultdict(lambda: defaultdict(list))
        for i, question, answer in self.items:
            if 0 < len(question) + len(answer) < SHINGLE:
                self.short[len(question) + len(answer)][(*question, *answer)].append(i)
        self.items = [item for item in self.items if len(item[1]) + len(item[2]) >= SHINGLE]
        # Long items are looked for by stretches that fit half a passage.
        self.owner: list[int] = []
        stretches: list[Counter] = []
        for k, (_, question, answer) in enumerate(self.items):
            words = question + answer
            for start in range(0, len(words), CELL):
                if not start or len(words) - start >= CELL // 2:
                    self.owner.append(k)
                    stretches.append(Counter(words[start:start + CELL]))
        found = Counter(w for s in stretches for w in s)
        self.terms = {w: k for k, w in enumerate(found)}
        mean = np.mean([s.total() for s in stretches]) if stretches else 1.0
        self.postings: list[list[tuple[int, float]]] = [[] for _ in found]
        self.most = np.zeros((len(found), -(-len(stretches) // BLOCK)), np.float32)
        for k, stretch in enumerate(stretches):
            weights = {w: np.log(1 + (len(stretches) - found[w] + 0.5) / (found[w] + 0.5))
                       * n * (K1 + 1) / (n + K1 * (1 - B + B * stretch.total() / mean)) for w, n in stretch.items()}
            whole = sum(weights.values())
            for w, weight in weights.items():
                self.postings[self.terms[w]].append((k, weight / whole))
                self.most[self.terms[w], k // BLOCK] = max(self.most[self.terms[w], k // BLOCK], weight / whole)
        self.highest = self.most.max(1, initial=0)

    def search(self, words: list[str]) -> Iterator[tuple[int, int, float]]:
        """``(cell, item, score)`` of every passage that reaches the threshold; it starts at the cell."""
        terms = np.fromiter((self.terms.get(w, -1) for w in words), int, len(words))
        place = np.flatnonzero(terms >= 0)
        if not len(place):
            return
        cells = place[-1] // CELL + 1
        different = np.unique(place // CELL * len(self.terms) + terms[place])
        cell, term = np.divmod(different, len(self.terms))
        bound = np.bincount(cell, self.highest[term], cells + 1)
        for c in np.flatnonzero(bound[:-1] + bound[1:] >= MIN_SCORE):
            here = np.unique(term[np.searchsorted(cell, c):np.searchsorted(cell, c + 2)])
            hopeful = self.most[here].sum(0) >= MIN_SCORE
            if hopeful.any():
                scores: dict[int, float] = defaultdict(float)
                for t in here:
                    for stretch, weight in self.postings[t]:
                        if hopeful[stretch // BLOCK]:
                            scores[stretch] += weight
                for stretch, score in scores.items():
                    if score >= MIN_SCORE:
                        yield int(c), self.owner[stretch], score

    def leaks(self, text: str) -> Iterator[tuple[int, float, float, float]]:
        """``(item id, score, question overlap, answer overlap)`` of each item that a document holds."""
        words = words_of(text.lower())
        best: dict[int, tuple[float, float, float]] = {}
        for cell, item, score in self.search(words):
            _, question, answer = self.items[item]
            room = len(question) + len(answer)
            near = words[max(0, cell * CELL - room):(cell + 2) * CELL + room]
            # A short question counts together with as much of the answer as makes up a shingle.
            asked = overlap(question if len(question) >= SHINGLE else (question + answer)[:SHINGLE], set(zip(*(near[k:] for k in range(SHINGLE)))))
            known = set(near)
            answered = sum(w in known for w in answer) / len(answer) if answer else 1.0
            if asked >= MIN_QUESTION and answered >= MIN_ANSWER:
                best[item] = max(best.get(item, (0.0, 0.0, 0.0)), (score, asked, answered))
        for item, found in best.items():
            yield self.items[item][0], *found
        for size, short in self.short.items():
            for sequence in short.keys() & set(zip(*(words[k:] for k in range(size)))):
                for i in short[sequence]:
                    yield i, 1.0, 1.0, 1.0


def leaked_items(docs: DataFrame, items: DataFrame, at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """``(doc_id, item_id, score, question_overlap, answer_overlap)`` of every
    test item of ``items(item_id, text)`` found in ``docs(doc_id, text)``.

    Documents without one have no row.  Case, punctuation and white space don't
    count.  Items of fewer than five words are found where all their words stand in
    a row; null ones and those without a word never.  Repeated documents give repeated rows; other
    columns are ignored.
    """
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def search(tests: list[tuple[int, str]]) -> DataFrame:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(tests)
            for batch in batches:
                rows = [(i, *leak) for i, text in zip(batch.column(0).to_pylist(), batch.column(1))
                        for leak in index.leaks(text.as_py() or "")]
                columns = list(zip(*rows)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64() if k < 2 else pa.float64()) for k, c in enumerate(columns)],
                    ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
        return docs.mapInArrow(run, schema)

    passes, some = [], []
    for row in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        some.append((row["item_id"], row["text"]))
        if len(some) == at_once:
            passes.append(search(some))
            some = []
    return reduce(DataFrame.union, [*passes, search(some)] if some or not passes else passes)


def leaked_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``benchmark`` that any of the ``documents`` holds."""
    return leaked_items(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
