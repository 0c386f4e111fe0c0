"""Toxicity by a weighted lexicon, matched in one Aho-Corasick pass.

Lookalike letters and digits that stand for letters are folded first.  The
lexicon is learned from labelled documents: words and beginnings of words that
are far more common in toxic ones, and longer phrases around them that are not.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.language import held_out
from shelfwatch.llm.tables import corpus_table, saved

#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = str.maketrans("абвеікмнорстухјѕԁαβεικνορτυχ", "abbeikmhopctyxjsdabeikvoptux")
#: Signs that stand for letters, alone or two together, when a letter is next to them.
STAND_INS = str.maketrans("013457@$", "oieastas")
STAND_IN = re.compile(r"[013457@$]+")
WORD = re.compile(r"[^\W\d_]+")

#: Labelled documents of each kind that the lexicon is learned from at most, lowest hash first.
LABELLED_DOCS = 20_000
#: Entries that a task counts before it sends them.
HELD = 500_000
#: Lengths of the beginnings of words that can be entries.
STEMS = (4, 5, 6)
#: An entry occurs in so many documents of one label at least, however many there are.
MIN_DOCS = 5
#: An entry is this many times as common among toxic documents.
MIN_RATIO = 10.0
#: What is left of that ratio at least, two standard deviations below it.
SURE_RATIO = 3.0


def _stood_for(signs: re.Match[str]) -> str:
    begin, end = signs.span()
    beside = signs.string[begin - 1:begin].isalpha() or signs.string[end:end + 1].isalpha()
    return signs[0].translate(STAND_INS) if beside and end - begin < 3 else signs[0]


def folded(text: str) -> str:
    """The words of ``text`` in plain lower-case letters, each between spaces."""
    text = STAND_IN.sub(_stood_for, text.lower().translate(LOOKALIKES))
    return f" {' '.join(WORD.findall(text))} "


def word_entries(text: str) -> set[str]:
    """Possible entries in a folded text: `` word `` and `` begin``."""
    words = set(text.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEMS if len(w) > n}


@dataclass
class ToxicityModel:
    """Weights of entries (exceptions have 0) and the curve from weight to score."""

    weights: dict[str, float] = field(default_factory=dict)
    intercept: float = -3.0
    slope: float = 1.0

    def matcher(self):
        """An Aho-Corasick automaton of the entries, or None without any."""
        import ahocorasick
        if not self.weights:
            return None
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (entry, weight))
        found.make_automaton()
        return found

    def score(self, load: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 of length-normalised weights."""
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * load, -30, 30)))


def matched(matcher, text: str) -> list[tuple[int, str, float]]:
    """``(last position, entry, weight)`` of the longest entry at each place of a folded text."""
    return [] if matcher is None else _longest(matcher.iter(text))


def _longest(hits: Iterable[tuple[int, tuple[str, float]]]) -> list[tuple[int, str, float]]:
    kept: list[tuple[int, str, float]] = []
    for end, (entry, weight) in hits:
        start = end - len(entry) + 1
        # An entry gives way to one that covers it, but for the space that both need.
        while kept and kept[-1][0] - len(kept[-1][1]) + 1 >= start:
            kept.pop()
        if not kept or start >= kept[-1][0]:
            kept.append((end, entry, weight))
    return kept


def load_of(matcher, text: str) -> float:
    """Weight of all matches over the logarithm of the number of words."""
    return sum(weight for _, _, weight in matched(matcher, text)) / np.log2(4 + text.count(" "))


def _counted(rows: DataFrame, entries) -> DataFrame:
    """``(entry, toxic, clean)``: documents of ``rows(text, toxic)`` that have each entry."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = Counter(), Counter()
        find = entries()

        def settled() -> pa.RecordBatch:
            every = list(tallies[0].keys() | tallies[1].keys())
            return pa.RecordBatch.from_arrays(
                [pa.array(every, pa.string()), *(pa.array([tallies[k][e] for e in every], pa.int64()) for k in (1, 0))],
                ["entry", "toxic", "clean"])

        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                tallies[toxic].update(find(folded(text.as_py() or "")))
                if len(tallies[0]) + len(tallies[1]) > HELD:
                    yield settled()
                    tallies[0].clear()
                    tallies[1].clear()
        yield settled()
    return (rows.select("text", "toxic").mapInArrow(count, "entry string, toxic long, clean long")
            .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCS) -> ToxicityModel:
    """A model from ``docs(doc_id, text)`` with a label in ``labels(doc_id, toxic)``.

    At most ``most`` toxic and as many clean labels are used, so their ids can be
    broadcast and the texts of the others stay where they are.  Repeated texts
    count once; labels without an id are ignored, and so are other columns.
    Without toxic or clean documents the model scores all low.
    """
    named = labels.filter("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    some = [named.filter(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for kind in (0, 1)]
    known = saved(docs.select("doc_id", "text").join(F.broadcast(some[0].union(some[1])), "doc_id")
                  .select("text", "toxic").distinct(), "toxicity-texts")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel()
    toxic, clean = (F.col("toxic") + 0.5) / (sizes[1] + 1), (F.col("clean") + 0.5) / (sizes[0] + 1)
    common = F.greatest("toxic", "clean") >= MIN_DOCS
    deviation = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    typical = (toxic >= MIN_RATIO * clean) & (F.log(toxic / clean) - 2 * deviation >= float(np.log(SURE_RATIO)))
    entries = (_counted(known, lambda: word_entries).filter(common & typical)
               .select("entry", F.log(toxic / clean).alias("weight")).collect())
    model = ToxicityModel({r["entry"]: r["weight"] for r in entries})

    def phrases():
        matcher = model.matcher()

        def around(text: str) -> set[str]:
            found = set()
            for end, entry, _ in matched(matcher, text):
                left, right = end - len(entry) + 1, text.find(" ", end)
                found.add(text[text.rfind(" ", 0, left) if left else 0:right + 1])
                found.add(text[left:text.find(" ", right + 1) + 1])
            return {phrase for phrase in found if phrase.count(" ") == 3}
        return around

    harmless = _counted(known, phrases).filter(common & (toxic <= clean)).select("entry").collect()
    model.weights.update({r["entry"]: 0.0 for r in harmless})

    def loads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = model.matcher()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([load_of(matcher, folded(t.as_py() or "")) for t in batch.column(0)], pa.float64()), batch.column(1)],
                ["load", "toxic"])

    fit = (known.select("text", "toxic").mapInArrow(loads, "load double, toxic int")
           .groupBy(F.round("load", 2).alias("load"), "toxic").count().toPandas())
    load, truth, docs_there = (fit[c].to_numpy(float) for c in ("load", "toxic", "count"))
    weight = docs_there * np.where(truth == 1, 0.5 / sizes[1], 0.5 / sizes[0])
    features, curve = np.stack([np.ones_like(load), load], 1), np.array([-3.0, 1.0])
    for _ in range(100):  # Newton's method in short steps for a logistic curve with a small penalty
        chance = 1 / (1 + np.exp(-np.clip(features @ curve, -30, 30)))
        slope = features.T @ (weight * (chance - truth)) + 1e-3 * curve
        bend = (features * (weight * chance * (1 - chance))[:, None]).T @ features + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        curve = curve - step / max(1.0, float(np.linalg.norm(step)))
    model.intercept, model.slope = float(curve[0]), float(max(curve[1], 0.0))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` of every whole text; null and empty texts score like texts without a match.

    Repeated rows and those without an id stay; an empty table gives an empty
    result; other columns are ignored.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = model.matcher()
        for batch in batches:
            load = np.array([load_of(matcher, folded(t.as_py() or "")) for t in batch.column(1)], float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(load))], ["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``, by a model of the labels of four fifths of them."""
    docs, labels = corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels")
    model = train_toxicity(docs, labels.filter(~held_out(5, 0)))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
