"""Word sequences that repeat at once, four times or more, found and collapsed.

A run is a stretch of words that equal the words one period earlier.  Suffix
trees of a text and its reversal, built by Ukkonen's algorithm, tell how far two
places agree: the lowest point of the tree's Euler tour between two leaves is
their common length.  The longest Lyndon word at each place, in the order of words
and in its reverse, is the root of every run, which then extends both ways.

Trees are built only for stretches that can hold a run: each of its words lies in
three consecutive words that come again within a period.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words and so many periods.
MIN_WORDS = 6
MIN_PERIODS = 4
#: Bytes of text that are held as words at once.
PORTION = 2_000_000
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


class SuffixTree:
    """Common lengths of suffixes, by a suffix tree of ``words`` and an end mark."""

    def __init__(self, words: np.ndarray):
        text = (words + 1).tolist() + [0]
        self.size, wide = len(text), max(text) + 1
        begin, end, child = self._grown(text, wide)
        keys = np.fromiter(child.keys(), np.int64, len(child))
        order = np.argsort(keys)
        below = np.fromiter(child.values(), np.int64, len(child))[order].tolist()
        first = np.searchsorted(keys[order], np.arange(len(begin) + 1) * wide).tolist()
        self._toured(begin, end, below, first)

    def _grown(self, text: list[int], wide: int) -> tuple[list[int], list[int], dict[int, int]]:
        """Ukkonen's algorithm: where each node's edge begins and ends, and the child for each node and word."""
        size = self.size
        begin, end, link, child = [0], [0], [0], {}
        node = edge = length = waiting = 0
        for at, word in enumerate(text):
            waiting += 1
            made = 0
            while waiting:
                if not length:
                    edge = at
                key = node * wide + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(begin)
                    begin.append(at)
                    end.append(size)
                    link.append(0)
                    if made:
                        link[made] = node
                        made = 0
                else:
                    span = min(end[below], at + 1) - begin[below]
                    if length >= span:
                        node, edge, length = below, edge + span, length - span
                        continue
                    middle = begin[below] + length
                    if text[middle] == word:
                        if made:
                            link[made] = node
                        length += 1
                        break
                    inner = len(begin)
                    begin += [begin[below], at]
                    end += [middle, size]
                    link += [0, 0]
                    child[key] = inner
                    child[inner * wide + word] = inner + 1
                    child[inner * wide + text[middle]] = below
                    begin[below] = middle
                    if made:
                        link[made] = inner
                    made = inner
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1
        return begin, end, child

    def _toured(self, begin: list[int], end: list[int], below: list[int], first: list[int]) -> None:
        """The leaves in order, and the lowest point of the tour between neighbours."""
        suffixes, lowest, low = [], [], 0
        depth = [0] * len(begin)
        path = [(child, 0) for child in reversed(below[first[0]:first[1]])]
        while path:
            node, above = path.pop()
            if above < low:
                low = above
            depth[node] = here = above + end[node] - begin[node]
            if first[node] == first[node + 1]:
                suffixes.append(self.size - here)
                lowest.append(low)
                low = self.size
            else:
                path += [(child, here) for child in reversed(below[first[node]:first[node + 1]])]
        self.rank = np.empty(self.size, np.int64)
        self.rank[suffixes] = np.arange(self.size)
        # Row k has the lowest point of each 2**k neighbours.
        self.low = [np.array(lowest, np.int32)]
        while 2 << len(self.low) - 1 <= self.size:
            step, last = 1 << len(self.low) - 1, self.low[-1]
            self.low.append(np.minimum(last[:-step], last[step:]))

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many words the suffixes from ``left`` and from ``right`` share, for different places."""
        a, b = self.rank[left], self.rank[right]
        a, b = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((b - a).astype(float))[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            here = level == k
            row = self.low[k]
            found[here] = np.minimum(row[a[here]], row[b[here] - (1 << int(k))])
        return found


def next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each place the next one of lower rank, or the number of places."""
    values, found, open_ = rank.tolist(), [len(rank)] * len(rank), []
    for at, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            found[open_.pop()] = at
        open_.append(at)
    return np.array(found, np.int64)


def runs_of(words: np.ndarray) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs in a sequence of word numbers, by start."""
    size = len(words)
    tree = SuffixTree(words)
    rank = tree.rank[:size]
    starts = np.tile(np.arange(size), 2)
    ends = np.r_[next_smaller(rank), next_smaller(-rank)]
    roots = ends < size
    starts, ends = starts[roots], ends[roots]
    after = tree.common(starts, ends)
    del tree
    # What precedes two places is a pair of suffixes of the reversal.
    before = SuffixTree(words[::-1]).common(size - starts, size - ends)
    period = ends - starts
    length = before + period + after
    long = (length >= MIN_WORDS) & (length >= MIN_PERIODS * period)
    return np.unique(np.stack([(starts - before)[long], length[long], period[long]], 1), axis=0)


def stretches(words: np.ndarray, owner: np.ndarray) -> Iterator[tuple[int, int]]:
    """Begin and end of stretches that can hold a run, over all texts of a batch at once."""
    if len(words) < MIN_WORDS:
        return
    w = words.astype(np.uint64)
    triples = w[:-2] * MIXERS[0] ^ w[1:-1] * MIXERS[1] ^ w[2:] * MIXERS[2] ^ owner[:-2].astype(np.uint64) * MIXERS[3]
    triples ^= triples >> np.uint64(29)
    # Counts of a table that different triples may share are never too low.
    slots = (triples & np.uint64((1 << max(16, int(len(w)).bit_length() + 1)) - 1)).astype(np.int64)
    there = np.flatnonzero((np.bincount(slots)[slots] >= 3) & (owner[:-2] == owner[2:]))
    while len(there):
        # Triples that overlap or touch, in one text, make a stretch.
        breaks = (np.diff(there) > 3) | (owner[there[1:]] != owner[there[:-1]])
        part = np.r_[0, np.cumsum(breaks)]
        firsts = np.flatnonzero(np.r_[True, breaks])
        sizes = there[np.r_[firsts[1:] - 1, len(there) - 1]] + 3 - there[firsts]
        order = np.lexsort((there, triples[there], part))
        same = (np.diff(part[order]) == 0) & (triples[there[order]][1:] == triples[there[order]][:-1])
        near = same & (np.diff(there[order]) <= (sizes // MIN_PERIODS)[part[order]][1:])
        keep = np.zeros(len(there), bool)
        keep[order] = np.r_[near, False] | np.r_[False, near]
        keep &= (sizes >= MIN_WORDS)[part]
        if keep.all():
            for begin, size in zip(there[firsts].tolist(), sizes.tolist()):
                yield begin, begin + size
            return
        there = there[keep]


def portions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of rows whose second columns have about :data:`PORTION` bytes, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // PORTION)) + 1
        for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)]):
            yield batch.slice(begin, end - begin)


def collapsed_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, runs, text)`` for every row of ``docs(doc_id, text)``.

    ``runs`` has the start, length and period of all runs in words, and ``text``
    the words that are left when each run keeps its first period, joined by
    single spaces.  Null and empty texts have no runs and an empty text.
    Repeated rows and those without an id stay; an empty table gives an empty
    result; other columns are ignored.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            texts = [(text.as_py() or b"").split() for text in batch.column(1)]
            counts = np.array([len(words) for words in texts], np.int64)
            firsts = np.r_[0, np.cumsum(counts)]
            spelled = pa.array((word for words in texts for word in words), pa.binary())
            numbers = pc.dictionary_encode(spelled).indices.to_numpy()
            owner = np.repeat(np.arange(len(texts)), counts)
            found: dict[int, list[np.ndarray]] = {}
            for begin, end in stretches(numbers, owner):
                runs = runs_of(np.unique(numbers[begin:end], return_inverse=True)[1])
                if len(runs):
                    of = int(owner[begin])
                    found.setdefault(of, []).append(runs + [begin - firsts[of], 0, 0])
            lists: list[list[dict[str, int]]] = [[] for _ in texts]
            for of, parts in found.items():
                runs = np.vstack(parts)
                runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
                lists[of] = [dict(zip(("start", "length", "period"), row)) for row in runs.tolist()]
                dropped = np.zeros(len(texts[of]) + 1, np.int64)
                np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
                np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
                texts[of] = [texts[of][k] for k in np.flatnonzero(np.cumsum(dropped)[:-1] == 0)]
            kept = pa.array([b" ".join(words) for words in texts], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lists, kind), kept], ["doc_id", "runs", "text"])
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(run, "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string"))


def run_summary(docs: DataFrame) -> DataFrame:
    """How repetitive each of ``docs(doc_id, text)`` is, and what :func:`collapsed_runs` leaves, as digests.

    The run with the most periods is given with its start, length, period and
    thousandths of periods; ties go to the first.  Texts without runs have nulls there.
    """
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    written = F.array_join(F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    return collapsed_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(written, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
