"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Each different fingerprint is compared once, however many documents share it.
Two fingerprints that differ in at most ``radius`` bits agree fully in one of
``radius + 1`` bands, so only fingerprints with an equal band meet.  Those are
sorted by their number of set bits and cut into tiles; a tile pair is an
exclusive-or table with bit counts, skipped when the set bits already differ by
more than the radius.  A crowded band value is dealt over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.cells import dealt_cells, groups
from shelfwatch.llm.components import smallest_reachable
from shelfwatch.llm.tables import corpus_table, saved
from shelfwatch.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
TILE = 1024
#: Fingerprints with one band value that a single task compares with each other.
CROWD = 8192


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of UTF-8 ``text``: a bit is set if it is set in more than half of the shingles' hashes."""
    import xxhash
    tokens = text.lower().split()
    if not tokens:
        return 0
    shingles = zip(*(tokens[k:] for k in range(words))) if len(tokens) >= words else [tokens]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[k:k + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp)``, the fingerprint as a signed 64-bit number; null and empty texts have 0."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or b"", words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(run, "doc_id long, fp long"))


def near_pairs(prints: np.ndarray, radius: int, tile: int = TILE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within ``radius`` bits, tile pair by tile pair; ``prints`` ascend by set bits."""
    ones = np.bitwise_count(prints).astype(int)
    for i in range(0, len(prints), tile):
        rows = prints[i:i + tile]
        for j in range(i, len(prints), tile):
            if ones[j] - ones[min(i + tile, len(prints)) - 1] > radius:
                break
            left, right = np.nonzero(np.bitwise_count(rows[:, None] ^ prints[None, j:j + tile]) <= radius)
            yield left + i, right + j


def linked_prints(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that join all of ``prints(id, fp)`` within ``radius`` bits into groups.

    A task returns at most one link for each fingerprint that it has compared.
    """
    edges = [64 * k // (radius + 1) for k in range(radius + 2)]
    bands = F.array(*[F.struct(F.lit(k).alias("band"), F.shiftrightunsigned("fp", lo).bitwiseAND(
        F.lit((1 << (hi - lo)) - 1)).alias("bits")) for k, (lo, hi) in enumerate(zip(edges, edges[1:]))])
    rows = prints.select("id", "fp", F.inline(bands)).select("id", "fp", F.xxhash64("band", "bits").alias("key"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches):
            ids, fps = group["id"].to_numpy(), group["fp"].to_numpy().view(np.uint64)
            order = np.argsort(np.bitwise_count(fps), kind="stable")
            ids, label = ids[order], np.arange(len(ids))
            for left, right in near_pairs(fps[order], radius):
                apart = label[left] != label[right]
                if apart.any():
                    label = smallest_reachable(len(ids), np.r_[left[apart], np.arange(len(ids))], np.r_[right[apart], label])
            moved = label != np.arange(len(ids))
            if moved.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[label[moved]])], ["a", "b"])
    return dealt_cells(rows, "fp", CROWD).mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every document; ``component_id`` is the
    smallest doc_id that links of at most ``radius`` bits reach.

    Texts without words have fingerprint 0 and link like any other.  Repeated
    rows stay; an empty table gives an empty result; other columns are ignored.
    """
    prints = saved(fingerprints(docs, words), "fingerprints")
    firsts = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("id")), "first-fingerprints")
    groups = connected_components(linked_prints(firsts, radius))
    named = saved(firsts.join(groups, "id", "left")
                  .select("fp", F.coalesce("component", "id").alias("component_id")), "fingerprint-groups")
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of all ``documents``."""
    found = near_duplicates(corpus_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
