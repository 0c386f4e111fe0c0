"""Removal of long word sequences that an earlier document already has.

Documents are walks through a De Bruijn graph whose edges are short token runs.
Of every window one edge is sampled (the one with the smallest hash), so equal
windows share it.  Edges that a single document uses can't lie on a repeated path
and go first; a join compacts what is left of each walk to its repeated paths.
Only their windows are compared, by two hashes with source coordinates, and each
one that starts in an earlier document is removed.

Tasks settle what repeats among their own rows and send one row for each edge or
window, so a passage in a third of all documents is no larger than any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.tables import corpus_table, saved

WINDOW = 13
EDGE = 5
#: Edges or windows that a task holds before it settles and sends them.
HELD = 2_000_000

SPACES = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
_RANDOM = np.random.default_rng(13)
_BYTES = _RANDOM.integers(1, 2**63, 256).astype(np.uint64)
_BASE = int(_RANDOM.integers(1, 2**62)) * 4 + 3


class Powers:
    """Powers of an odd base modulo 2^64, and their inverses, as far as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 16)
            steps = [np.full(size, base, np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64))]
            for step in steps:
                step[0] = 1
            self.up, self.down = map(np.multiply.accumulate, steps)
        return self.up[:n], self.down[:n]


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
    """A well mixed hash of ``values[start:end]`` for each start and end."""
    up, down = powers(len(values) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:-1], dtype=np.uint64)])
    found = (total[ends] - total[starts]) * down[starts]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0x9E3779B97F4A7C15)
    return found ^ found >> np.uint64(29)


def word_hashes(text: bytes, powers: Powers) -> np.ndarray:
    """A 64-bit hash of every word of UTF-8 ``text``."""
    signs = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(SPACES[signs], prepend=True, append=True))
    return _spans(_BYTES[signs], edges[::2], edges[1::2], powers)


def run_hashes(words: np.ndarray, size: int, powers: Powers) -> np.ndarray:
    """A hash of every ``size`` consecutive words."""
    starts = np.arange(max(0, len(words) - size + 1))
    return _spans(words, starts, starts + size, powers)


def window_edges(words: np.ndarray, powers: Powers, window: int, edge: int) -> np.ndarray:
    """The sampled edge of every window: of its runs of ``edge`` words the one with the smallest hash."""
    if len(words) < window:
        return np.zeros(0, np.uint64)
    return np.lib.stride_tricks.sliding_window_view(run_hashes(words, edge, powers), window - edge + 1).min(1)


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def repeated_edges(docs: DataFrame, window: int = WINDOW, edge: int = EDGE) -> DataFrame:
    """``(doc_id, edges)``: the sampled edges of each document that another one has too."""
    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, held, size = Powers(), [], 0

        def settled() -> pa.RecordBatch:
            edges, ids = np.concatenate([e for e, _ in held]), np.concatenate([np.full(len(e), i) for e, i in held])
            order = np.argsort(edges, kind="stable")
            edges, ids = edges[order], ids[order]
            first = np.r_[True, edges[1:] != edges[:-1]]
            known = ~first | np.r_[edges[1:] == edges[:-1], False]
            # A known repeat needs no meeting with others; one of its rows still tells them.
            rows = np.r_[np.flatnonzero(first), np.flatnonzero(known)]
            known = np.arange(len(rows)) >= first.sum()
            return _batch(edge=edges[rows].view(np.int64), doc_id=ids[rows], known=known)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = np.unique(window_edges(word_hashes(text.as_py() or b"", powers), powers, window, edge))
                if len(found):
                    held.append((found, doc_id))
                    size += len(found)
                if size > HELD:
                    yield settled()
                    held, size = [], 0
        if held:
            yield settled()

    rows = docs.filter("doc_id is not null").mapInArrow(sample, "edge long, doc_id long, known boolean")
    meeting = F.when(F.col("known"), F.xxhash64("doc_id", "edge")).otherwise(F.col("edge"))
    others = F.count("*").over(Window.partitionBy("meeting"))
    return (rows.withColumn("meeting", meeting).withColumn("others", others).filter("known or others > 1")
            .groupBy("doc_id").agg(F.collect_set("edge").alias("edges")))


def repeated_windows(docs: DataFrame, window: int = WINDOW, edge: int = EDGE) -> DataFrame:
    """``(doc_id, starts)``: where windows begin that an earlier document has.

    ``docs(doc_id, text, edges)`` has null ``edges`` where nothing repeats.
    """
    def paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, held, size = Powers(), [], 0

        def settled() -> pa.RecordBatch:
            hashes, checks, starts = (np.concatenate([h[k] for h in held]) for k in range(3))
            ids = np.concatenate([np.full(len(h[0]), h[3]) for h in held])
            order = np.lexsort((ids, checks, hashes))
            hashes, checks, starts, ids = hashes[order], checks[order], starts[order], ids[order]
            first = np.r_[True, (hashes[1:] != hashes[:-1]) | (checks[1:] != checks[:-1])]
            earliest = ids[first][np.cumsum(first) - 1]
            return _batch(hash=hashes.view(np.int64), check=checks, doc_id=ids, start=starts, known=ids > earliest)

        for batch in batches:
            for doc_id, text, edges in zip(*(batch.column(k) for k in range(3))):
                if not edges.is_valid:
                    continue
                words = word_hashes(text.as_py(), powers)
                shared = np.sort(edges.values.to_numpy().view(np.uint64))
                own = window_edges(words, powers, window, edge)
                at = np.flatnonzero(shared[np.minimum(np.searchsorted(shared, own), len(shared) - 1)] == own)
                # Checks come from another kind of word hash: words that are equal by the first one differ here.
                others = np.fromiter(map(crc32, text.as_py().split()), np.uint64, len(words))
                checks = run_hashes(others, window, powers)[at]
                held.append((run_hashes(words, window, powers)[at], (checks >> np.uint64(33)).astype(np.int32),
                             at.astype(np.int32), doc_id.as_py()))
                size += len(at)
                if size > HELD:
                    yield settled()
                    held, size = [], 0
        if held:
            yield settled()

    rows = docs.mapInArrow(paths, "hash long, check int, doc_id long, start int, known boolean")
    meeting = F.when(F.col("known"), F.xxhash64("doc_id", "start")).otherwise(F.col("hash"))
    earliest = F.min("doc_id").over(Window.partitionBy("known", "meeting", "check"))
    return (rows.withColumn("meeting", meeting).withColumn("earliest", earliest)
            .filter("known or earliest < doc_id").groupBy("doc_id").agg(F.collect_list("start").alias("starts")))


def without_repeats(docs: DataFrame, window: int = WINDOW, edge: int = EDGE) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)`` with the words that are left, one space between them.

    A word goes if any ``window`` consecutive words around it also start in a
    document with a smaller ``doc_id``, judged on the input.  Words are what
    stands between ASCII white space.  A null or empty text stays empty; texts
    shorter than a window stay whole.  A null id is later than none and keeps
    all.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    shared = saved(repeated_edges(texts, window, edge), "repeated-edges")
    # Both joins below read the same shuffled texts; an inner join would filter them first, and shuffle them anew.
    dealt = texts.repartition("doc_id")
    repeats = repeated_windows(dealt.join(shared, "doc_id", "left").select("doc_id", "text", "edges"), window, edge)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, starts in zip(batch.column(1), batch.column(2)):
                words = text.as_py().split()
                removed = 0
                if starts.is_valid:
                    steps = np.zeros(len(words) + 1, int)
                    at = np.unique(starts.values.to_numpy())
                    steps[at] += 1
                    steps[at + window] -= 1
                    stays = np.cumsum(steps[:-1]) == 0
                    removed = len(words) - int(stays.sum())
                    words = [words[k] for k in np.flatnonzero(stays)]
                kept.append(b" ".join(words))
                counts.append((len(words) + removed, removed))
            n_words, n_removed = zip(*counts) if counts else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"])

    return (dealt.join(repeats, "doc_id", "left").select("doc_id", "text", "starts")
            .mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long"))


def unique_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` without passages of 13 words and more that earlier ones have."""
    return without_repeats(corpus_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
