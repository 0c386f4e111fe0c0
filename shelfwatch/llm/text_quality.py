"""Quality rules: measures of repetition, then likeness to trusted documents.

Words and pairs of neighbouring words are hashed to a fixed number of slots.
Their shares among trusted documents and in the whole corpus give each slot a
log-likelihood ratio, and a document is kept if its average ratio reaches a limit.
Everything is a DataFrame expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.tables import corpus_table

WORD = r"[^\x20\x09-\x0D]"
OTHER_THAN_SYMBOLS = r"[^#*$%&|<>]+"
MIN_WORDS = 10
#: Largest share of repeated words, in percent.
MAX_REPEATED = 20

#: Slots for hashed words and pairs, a power of two.
SLOTS = 65_536
#: Trusted documents that the target shares are taken from at most, lowest hash first.
TRUSTED_DOCS = 20_000
#: Weight of the corpus shares in the target shares, in words for each slot.
PRIOR = 1.0
#: Least average log-likelihood ratio of a document's words and pairs.
MIN_RATIO = -0.15


def words_of(text: Column) -> Column:
    """The words of a text, unchanged; none for null."""
    # A split at a single sign is far faster than one at a pattern.
    spaced = reduce(lambda t, sign: F.replace(t, F.lit(sign), F.lit(" ")), "\t\n\v\f\r", F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(spaced, " "), "")


def later(items: Column, steps: int) -> Column:
    """``items`` without the first ``steps``."""
    return F.slice(items, steps + 1, F.greatest(F.size(items) - steps, F.lit(0)))


def pairs_of(words: Column) -> Column:
    """A hash of every word with its next one; the last has no next."""
    return F.zip_with(words, later(words, 1), lambda word, following: F.xxhash64(word, following))


def slot(hashed: Column) -> Column:
    return hashed.bitwiseAND(SLOTS - 1).cast("int")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is read."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column, pairs: Column) -> Column:
    """How many words lie in a run of five words that the text holds twice or more.

    Runs with equal hashes are compared by their words.
    """
    both = lambda left, right: F.zip_with(left, right, lambda x, y: F.xxhash64(x, y))
    runs = F.slice(both(both(pairs, later(pairs, 2)), later(pairs, 3)), 1, F.greatest(F.size(words) - 4, F.lit(0)))

    def twins(runs: Column) -> Column:
        """Those of the sorted ``runs(key, at)`` whose key a neighbour has."""
        return F.filter(runs, lambda run, i: (run["key"] == F.get(runs, i - 1)["key"]) | (run["key"] == F.get(runs, i + 1)["key"]))

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda at, i: F.least(F.coalesce(F.get(places, i + 1) - at, F.lit(5)), F.lit(5)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def counted(keys: Column) -> Column:
        hashed = F.array_sort(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        spelled = F.array_sort(F.transform(bound(hashed, twins), lambda run: F.struct(
            F.array_join(F.slice(words, run["at"] + 1, 5), " ").alias("key"), run["at"].alias("at"))))
        places = F.array_sort(F.transform(bound(spelled, twins), lambda run: run["at"]))
        return F.when(F.size(F.array_distinct(keys)) < F.size(keys), bound(places, covered)).otherwise(0)
    return bound(runs, counted)


def slot_ratios(docs: DataFrame, trusted: DataFrame, most: int = TRUSTED_DOCS) -> list[float]:
    """The log-likelihood ratio of each slot between ``trusted(doc_id)`` documents and all.

    The corpus shares come from every document.  At most ``most`` trusted
    documents are read, so their ids can be broadcast.  Without trusted
    documents all ratios are 0.
    """
    chosen = (trusted.select("doc_id").filter("doc_id is not null").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).withColumn("trusted", F.lit(1)))
    words = docs.select("doc_id", words_of(F.col("text")).alias("words")).join(F.broadcast(chosen), "doc_id", "left")
    pairs = words.select("trusted", F.inline(F.arrays_zip(F.col("words").alias("word"), later(F.col("words"), 1).alias("next"))))
    hashes = F.explode(F.array(F.xxhash64("word"), F.xxhash64("word", "next")))
    counts = (pairs.select("trusted", hashes.alias("hash")).groupBy(slot(F.col("hash")).alias("slot"))
              .agg(F.count("*").alias("all"), F.count("trusted").alias("target")).collect())
    ratios, corpus, target = [0.0] * SLOTS, sum(r["all"] for r in counts), sum(r["target"] for r in counts)
    if target:
        prior = PRIOR * SLOTS
        for r in counts:
            share = r["all"] / corpus
            ratios[r["slot"]] = math.log((r["target"] + prior * share) / (target + prior) / share)
    return ratios


def judged_quality(docs: DataFrame, trusted: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Measures and verdict for every row of ``docs(doc_id, text)``.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` describe the text, ``ratio`` is its average log-likelihood
    ratio.  ``base_failed`` marks texts with few words or many repeated ones, null
    and empty ones among them; ``kept`` those that pass this and the ratio.
    Repeated rows and those without an id stay; other columns are ignored.
    """
    ratios = F.split(F.lit(",".join(f"{r:.5g}" for r in slot_ratios(docs, trusted))), ",").cast("array<double>")
    words, pairs = F.col("words"), F.col("pairs")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    each = F.zip_with(words, pairs, lambda word, pair: F.get(ratios, slot(F.xxhash64(word))) + F.get(ratios, slot(pair)))
    total = F.aggregate(each, F.lit(0.0), lambda sum_, ratio: sum_ + ratio)
    measured = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), words_of(F.col("text")).alias("words"))
                .withColumn("pairs", pairs_of(words))
                .select("doc_id", F.size(words).cast("long").alias("n_words"),
                        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        F.length(F.regexp_replace("text", OTHER_THAN_SYMBOLS, "")).cast("long").alias("n_symbols"),
                        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                        repeated_words(words, pairs).cast("long").alias("n_repeat_words"),
                        F.when(F.size(words) > 0, total / (2 * F.size(words))).otherwise(0.0).alias("ratio")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("ratio") >= min_ratio))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of all ``documents``; those labelled as good are the trusted ones."""
    trusted = corpus_table(spark, folder, "labels").filter("quality = 1")
    return judged_quality(corpus_table(spark, folder, "documents"), trusted)
