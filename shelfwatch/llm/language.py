"""Language identification by character models with interpolated Kneser-Ney smoothing.

A model sees each word as letters between a start and an end sign and predicts
every letter from the three before it.  Four signs fit one 64-bit key, so a
model is a few sorted key arrays with a probability for every language.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import tee

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.tables import corpus_table, saved

WORD = re.compile(r"[^\W\d_]+")
ORDER = 4
UNKNOWN = "und"
#: A text is foreign to a language from this many times the bits a letter that
#: this share of the language's own documents stay within.
TOLERANCE = 1.3
OWN_SHARE = 0.99
#: Words that a worker remembers before it starts afresh.
REMEMBERED = 300_000
#: Texts that a worker has as lists of words at a time.
TEXTS_AT_ONCE = 200


def letter_groups(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the four signs that end at each letter, and at the end, of every word; and the words' numbers of keys."""
    signs = np.frombuffer("".join(f"\2\2\2{w}\3" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64) & 0xFFFF
    ends = np.flatnonzero(signs != 2)
    keys = np.zeros(len(ends), np.uint64)
    for back in range(ORDER - 1, -1, -1):
        keys = keys << 16 | signs[ends - back]
    return keys, np.fromiter(map(len, words), int, len(words)) + 1


def counted_groups(texts: DataFrame) -> DataFrame:
    """``(lang, key, n)``: how often each letter group occurs in ``texts(lang, text)``."""
    def tally(words: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, found in words.items():
            keys, sizes = letter_groups(list(found))
            different, place = np.unique(keys, return_inverse=True)
            n = np.bincount(place, np.repeat(np.fromiter(found.values(), float, len(found)), sizes)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n)), pa.array(different.view(np.int64)), pa.array(n)],
                                             ["lang", "key", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words[lang].update(WORD.findall((text.as_py() or "").lower()))
            if sum(map(len, words.values())) > REMEMBERED:
                yield from tally(words)
                words.clear()
        yield from tally({lang: found for lang, found in words.items() if found})

    return texts.select("lang", "text").mapInArrow(count, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return place, sorted_keys[place] == keys


@dataclass
class LanguageModels:
    """Kneser-Ney models of several languages with shared key arrays.

    ``groups[k]`` holds sorted keys of k+1 signs and their probability in each
    language; ``contexts[k]`` the weight of the shorter model after k signs.
    ``limits`` are the bits a letter from which a text is foreign to a language.
    """

    languages: list[str]
    groups: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    contexts: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    limits: np.ndarray = field(default_factory=lambda: np.zeros(0))

    @classmethod
    def fit(cls, lang: np.ndarray, key: np.ndarray, n: np.ndarray) -> LanguageModels:
        """Models from the counts of letter groups in each language."""
        models = cls(sorted(set(lang)))
        number = np.searchsorted(np.array(models.languages, object), lang) if len(lang) else np.zeros(0, int)
        # Shorter groups count how many different signs they follow.
        levels = [(number, key.view(np.uint64), n.astype(float))]
        for signs in range(ORDER - 1, 0, -1):
            number, key, _ = levels[0]
            pairs, n = np.unique(np.stack([number.astype(np.uint64), key & np.uint64((1 << 16 * signs) - 1)]), axis=1, return_counts=True)
            levels.insert(0, (pairs[0].astype(int), pairs[1], n.astype(float)))
        for signs, (number, key, n) in enumerate(levels):
            models._add(signs, number, key, n)
        models.limits = np.full(len(models.languages), np.inf)
        return models

    def _add(self, signs: int, number: np.ndarray, key: np.ndarray, n: np.ndarray) -> None:
        count = len(self.languages)
        keys, before = np.unique(key), np.unique(key >> np.uint64(16))
        context = np.searchsorted(before, key >> np.uint64(16))
        total, kinds = np.zeros((len(before), count)), np.zeros((len(before), count))
        np.add.at(total, (context, number), n)
        np.add.at(kinds, (context, number), 1)
        once, twice = (np.bincount(number[n == k], minlength=count) for k in (1, 2))
        discount = np.clip((once + 0.5) / (once + 2 * twice + 1), 0.1, 0.9)
        shorter = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        chance = shorter[np.searchsorted(before, keys >> np.uint64(16))] * self.chances(keys, signs)
        np.add.at(chance, (np.searchsorted(keys, key), number), (n - discount[number]) / total[context, number])
        self.groups.append((keys, chance))
        self.contexts.append((before, shorter))

    def chances(self, keys: np.ndarray, signs: int = ORDER) -> np.ndarray:
        """The chance of each key's last sign after the ones before it, by language."""
        if not signs:
            return np.full((len(keys), len(self.languages)), 1 / 65_536)
        keys = keys & np.uint64((1 << 16 * signs) - 1)
        known, chance = self.groups[signs - 1]
        place, found = _find(known, keys)
        result = chance[place]
        if not found.all():
            rest = keys[~found]
            before, shorter = self.contexts[signs - 1]
            at, met = _find(before, rest >> np.uint64(16))
            result[~found] = np.where(met[:, None], shorter[at], 1.0) * self.chances(rest, signs - 1)
        return result

    def costs(self, words: list[str]) -> np.ndarray:
        """Bits that each language needs for every word."""
        keys, sizes = letter_groups(words)
        return np.add.reduceat(-np.log2(self.chances(keys)), np.r_[0, np.cumsum(sizes)[:-1]])


def text_costs(models: LanguageModels, columns: Iterable[pa.Array]) -> Iterator[list[np.ndarray | None]]:
    """For each column of texts, the bits a letter that every language needs for each; None for a text without letters."""
    place: dict[str, int] = {}
    costs = np.zeros((0, len(models.languages)))
    for column in columns:
        found: list[np.ndarray | None] = []
        for start in range(0, len(column), TEXTS_AT_ONCE):
            texts = [WORD.findall((t.as_py() or "").lower()) for t in column.slice(start, TEXTS_AT_ONCE)]
            if len(place) > REMEMBERED:
                place, costs = {}, costs[:0]
            if models.languages and (new := list(set().union(*texts).difference(place))):
                place.update(zip(new, range(len(place), len(place) + len(new))))
                costs = np.concatenate([costs, models.costs(new)])
            for words in texts:
                letters = sum(map(len, words)) + len(words)
                found.append(costs[np.fromiter(map(place.__getitem__, words), int, len(words))].sum(0) / letters
                             if words and models.languages else None)
        yield found


def own_limits(texts: DataFrame, models: LanguageModels) -> np.ndarray:
    """Limits of all languages by the spread of their own documents in ``texts(lang, text)``."""
    number = {lang: k for k, lang in enumerate(models.languages)}

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches, again = tee(batches)
        for batch, costs in zip(batches, text_costs(models, (b.column(1) for b in again))):
            own = [None if bits is None else float(bits[number[lang]]) for lang, bits in zip(batch.column(0).to_pylist(), costs)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.float64())], ["lang", "bits"])

    spread = (texts.select("lang", "text").mapInArrow(judge, "lang string, bits double").filter("bits is not null")
              .groupBy("lang").agg(F.percentile_approx("bits", OWN_SHARE).alias("bits")).collect())
    found = {r["lang"]: r["bits"] for r in spread}
    return np.array([TOLERANCE * found.get(lang, np.inf) for lang in models.languages])


def closest_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``docs`` with ``lang_pred``, ``bits`` (cross-entropy a letter) and ``score``."""
    names = models.languages

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches, texts = tee(batches)
        for batch, costs in zip(batches, text_costs(models, (b.column("text") for b in texts))):
            found: list[tuple[str, float | None, float]] = []
            for bits in costs:
                if bits is None:
                    found.append((UNKNOWN, None, 0.0))
                    continue
                best = int(bits.argmin())
                found.append((names[best], float(bits[best]), float(1 / np.exp2(8 * (bits[best] - bits)).sum())))
            columns = list(zip(*found)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.float64())))],
                [*batch.schema.names, "lang_pred", "bits", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(judge, f"{fields}, lang_pred string, bits double, score double")


def train_models(texts: DataFrame) -> LanguageModels:
    """Models from all rows of ``texts(text, lang)`` that have a language."""
    texts = texts.filter("lang is not null")
    counts = saved(counted_groups(texts), "letter-groups")
    every = counts.toPandas()
    lang, key, n = every["lang"].to_numpy(object), every["key"].to_numpy(np.int64), every["n"].to_numpy(np.int64)
    models = LanguageModels.fit(lang, key, n)
    if models.languages:
        # A document is judged as if new: groups that occur once are its own, and others lose one occurrence.
        more = n > 1
        others = LanguageModels.fit(lang[more], key[more], n[more] - 1)
        limits = dict(zip(others.languages, own_limits(texts.filter(F.col("lang").isin(others.languages)), others)))
        loosest = max(limits.values(), default=np.inf)
        models.limits = np.array([limits.get(name, loosest) for name in models.languages])
    return models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``docs(doc_id, text)`` with the closest language of every whole text.

    Adds ``lang_pred``, ``score`` (0 to 1) and ``rejected``: no letter, or a
    text unlike any that the models learned from.  A null, empty or letterless
    text is ``und`` with score 0; equally close languages give the first by name.
    Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "bits", "rejected")
    limits = F.create_map(*[F.lit(x) for pair in zip(models.languages, models.limits.tolist()) for x in pair])
    foreign = F.col("bits") >= F.try_element_at(limits, F.col("lang_pred")) if models.languages else F.lit(True)
    return closest_languages(docs, models).withColumn("rejected", F.coalesce(foreign, F.lit(True))).drop("bits")


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id modulo ``parts`` is ``part``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all ``documents``, by models of two thirds of them."""
    docs = corpus_table(spark, folder, "documents")
    models = train_models(docs.filter(~held_out(3, 1)))
    return identify_languages(docs.select("doc_id", "text"), models).select(
        "doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score", "rejected")
