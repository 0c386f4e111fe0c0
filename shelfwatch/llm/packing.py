"""Packing whole documents into training sequences with few gaps (best-two-fit).

A document becomes its token ids and one end id.  One that is longer than a
sequence is cut from the end into full pieces, so only its first piece can be
shorter.  Packing depends on lengths alone: the number of pieces of each length
(at most ``capacity`` numbers, whatever the corpus) goes to the driver, which
returns a list of sequence layouts with how often each is used.  Pieces find
their place by their rank among pieces of the same length, so no task sees more
than a slice of one length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.tables import corpus_table, saved

CAPACITY = 2048
VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}
#: Spaced words whose ids a worker remembers before it starts afresh.
REMEMBERED = 400_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Encoder:
    """Byte-level BPE ids as little-endian unsigned 32-bit numbers.

    A space before a word always begins a new token, so texts are encoded word
    by word and the ids of words already met are reused.
    """

    def __init__(self, folder: str):
        import tiktoken
        with open(os.path.join(folder, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        bpe = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)
        self._ids = lambda word: np.array(bpe.encode(word, allowed_special="all"), "<u4").tobytes()
        self._known: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        if "  " in text or "\0" in text:
            words = re.split(r"(?= \S)", text)
        else:
            words = text.replace(" ", "\0 ").split("\0")
        known = self._known
        if len(known) > REMEMBERED:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._ids(word)
        return b"".join(map(known.__getitem__, words))


def piece_bounds(n: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Start and length of each piece of ``n`` ids; only the first may be short."""
    start, length = 0, n % capacity or min(n, capacity)
    while start < n:
        yield start, length
        start, length = start + length, capacity


def cut_into_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: its place in the document, its length and the CRC-32
    of its ids.  A null or empty text is the end id alone."""
    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(tokenizer_dir)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + bytes(4)
                for k, (start, length) in enumerate(piece_bounds(len(ids) // 4, capacity)):
                    rows.append((doc_id, k, start, length, zlib.crc32(ids[4 * start:4 * (start + length)])))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


def best_two_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """Layouts ``(times used, lengths in order)`` that hold ``counts[length]`` pieces of each length.

    A sequence is filled with the longest piece that fits, again and again.
    Then its smallest piece makes way for the two unused pieces that fill its
    room best, if they fill more of it.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    layouts, sizes = [], np.arange(capacity + 1)
    while left.any():
        fits = np.maximum.accumulate(np.where(left > 0, sizes, 0))  # longest unused piece up to a size
        used: dict[int, int] = {}
        room = capacity
        free = left.copy()
        while length := int(fits[room]):
            n = min(room // length, int(free[length]))
            used[length] = used.get(length, 0) + n
            free[length] -= n
            room -= n * length
            if not free[length]:
                fits = np.maximum.accumulate(np.where(free > 0, sizes, 0))
        smallest = min(used)
        if room:
            gap = room + smallest
            one = sizes[1:gap][free[1:gap] > 0]
            two = fits[gap - one]
            alone = (two == one) & (free[one] < 2)
            two = np.where(alone, fits[np.maximum(one - 1, 0)], two)
            if len(one) and (best := int(np.argmax(np.where(two > 0, one + two, 0)))) is not None \
                    and two[best] and one[best] + two[best] > smallest:
                used[smallest] -= 1
                for length in (int(one[best]), int(two[best])):
                    used[length] = used.get(length, 0) + 1
        used = {length: n for length, n in used.items() if n}
        times = min(int(left[length]) // n for length, n in used.items())
        for length, n in used.items():
            left[length] -= times * n
        layouts.append((times, list(chain.from_iterable([length] * n for length, n in sorted(used.items(), reverse=True)))))
    return layouts


def places(layouts: list[tuple[int, list[int]]]) -> Iterator[tuple[int, int, int, int, int]]:
    """Runs ``(length, first rank, last rank, first sequence, offset)``: equally
    long pieces with consecutive ranks go to consecutive sequences."""
    rank: dict[int, int] = {}
    sequence = 0
    for times, lengths in layouts:
        offset = 0
        for length in lengths:
            first = rank.get(length, 0)
            rank[length] = first + times
            yield length, first, first + times - 1, sequence, offset
            offset += length
        sequence += times


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY,
                   slice_rows: int = 100_000) -> DataFrame:
    """Lay all documents out in sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.  Every input row is packed, repeated rows too; an
    empty table gives an empty result; other columns are ignored.
    ``slice_rows`` is about how many equally long pieces one task ranks.
    """
    spark = docs.sparkSession
    pieces = saved(cut_into_pieces(docs, tokenizer_dir, capacity), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slices = 64 + max(counts.values(), default=0) // slice_rows
    pieces = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (pieces.groupBy("length", "slice").count()
               .select("length", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")))
    within = Window.partitionBy("length", "slice").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = (pieces.withColumn("rank", F.row_number().over(within) - 1)
              .join(earlier, ["length", "slice"]).withColumn("rank", F.col("rank") + F.col("earlier")))
    # A few runs per length, so at most some thousands of rows whatever the corpus.
    runs = spark.createDataFrame(list(places(best_two_fit(counts, capacity))),
                                 "length long, first long, last long, sequence long, offset long")
    return (ranked.join(F.broadcast(runs), (ranked["length"] == runs["length"])
                        & F.col("rank").between(F.col("first"), F.col("last")))
            .select("doc_id", "piece", "start", ranked["length"], "ids_crc32",
                    (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset"))


def sequence_ids(docs: DataFrame, layout: DataFrame, tokenizer_dir: str) -> DataFrame:
    """The packed training data: ``(sequence_id, ids)`` with the token ids of every sequence of ``layout``."""
    encoders: list[Encoder] = []

    @F.udf("array<int>")
    def ids(text: str | None) -> list[int]:
        if not encoders:
            encoders.append(Encoder(tokenizer_dir))
        return np.frombuffer(encoders[0](text or "") + bytes(4), "<u4").tolist()

    parts = (layout.join(docs.select("doc_id", ids("text").alias("all")), "doc_id")
             .select("sequence_id", "offset", F.slice("all", F.col("start") + 1, F.col("length")).alias("part")))
    return (parts.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "part"))).alias("parts"))
            .select("sequence_id", F.flatten("parts.part").alias("ids")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` in sequences of 2,048 tokens of the 50k byte-level vocabulary."""
    return pack_documents(corpus_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
