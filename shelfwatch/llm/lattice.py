"""Near-duplicate embeddings by hashing to points of the E8 lattice.

Every table projects a unit vector to eight random directions and rounds it to
the nearest lattice point.  A vector joins that cell and the nearest
neighbouring ones, and vectors that share a cell are compared by exact cosine.
Equal vectors are compared once, with their number as a weight.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.cells import dealt_cells, groups
from shelfwatch.llm.components import smallest_reachable
from shelfwatch.llm.tables import corpus_table, saved
from shelfwatch.operators.components import connected_components

MIN_COSINE = 0.98
TABLES = 4
NEIGHBOURS = 1
#: Projections are stretched by this before rounding; smaller means larger cells.
STRETCH = 0.7
CROWD = 4096
TILE = 512


def shortest_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8: from a lattice point to its neighbours."""
    whole = [[a if k == i else b if k == j else 0 for k in range(8)]
             for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    halves = [v for v in product((0.5, -0.5), repeat=8) if sum(v) % 2 == 0]
    return np.array([*whole, *halves])


def nearest_points(points: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row: whole numbers, or halves, with an even sum."""
    best = None
    for shift in (0.0, 0.5):
        moved = points - shift
        found = np.rint(moved)
        off = moved - found
        odd = np.flatnonzero(found.sum(1) % 2)
        worst = np.abs(off[odd]).argmax(1)
        found[odd, worst] += np.where(off[odd, worst] < 0, -1, 1)
        found += shift
        far = ((points - found) ** 2).sum(1)
        if best is None:
            best, least = found, far
        else:
            best = np.where((far < least)[:, None], found, best)
    return best


def cells_of(unit: np.ndarray, tables: int, neighbours: int, stretch: float) -> np.ndarray:
    """Hashed cells of unit vectors: ``1 + neighbours`` for each table."""
    random = np.random.default_rng(unit.shape[1])
    around, spread = shortest_vectors(), random.integers(1, 2**62, 8) | 1
    found = []
    for table in range(tables):
        points = unit @ random.standard_normal((unit.shape[1], 8)) * stretch
        home = nearest_points(points)
        closest = np.argsort(-(points - home) @ around.T, axis=1, kind="stable")[:, :neighbours]
        for cell in (home, *(home + around[closest[:, k]] for k in range(neighbours))):
            found.append((2 * cell).astype(np.int64) @ spread + table * 0x9E3779B97F4A7)
    return np.stack(found, 1)


def unit_rows(column: pa.Array) -> np.ndarray:
    """Equally long vectors scaled to length one, in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    values /= np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def linked_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, tables: int = TABLES,
                   neighbours: int = NEIGHBOURS, stretch: float = STRETCH) -> DataFrame:
    """Links among ``vectors(id, copies, label, embedding)``: rows ``(a, b, links)``.

    ``links`` add up to the number of vectors that ``a`` links to; ``a``-``b`` join
    all linked vectors into groups.
    """
    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("embedding")], int)
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                found = cells_of(unit_rows(part.column("embedding")), tables, neighbours, stretch)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(list(found), pa.list_(pa.int64()))], [*part.schema.names, "cells"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches):
            ids, copies, part = (group[c].to_numpy() for c in ("id", "copies", "part"))
            unit = unit_rows(group["embedding"].combine_chunks())
            cells = group["cells"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            here, across = group["key"][0].as_py(), group["across"][0].as_py()
            links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
            for i in range(0, len(ids), TILE):
                for j in range(i, len(ids), TILE):
                    left, right = np.nonzero(unit[i:i + TILE] @ unit[j:j + TILE].T >= min_cosine)
                    left, right = left + i, right + j
                    keep = (left < right) & ((part[left] != part[right]) | (not across))
                    left, right = left[keep], right[keep]
                    # Vectors can share several cells; the smallest one counts the pair.
                    both = (cells[left][:, :, None] == cells[right][:, None, :]).any(2)
                    first = np.where(both, cells[left], np.iinfo(np.int64).max).min(1) == here
                    left, right = left[first], right[first]
                    np.add.at(links, left, copies[right])
                    np.add.at(links, right, copies[left])
                    apart = label[left] != label[right]
                    if apart.any():
                        label = smallest_reachable(len(ids), np.r_[left[apart], np.arange(len(ids))],
                                                   np.r_[right[apart], label])
            some = links > 0
            if some.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[some]), pa.array(ids[label[some]]), pa.array(links[some])], ["a", "b", "links"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = vectors.mapInArrow(place, f"id long, copies long, label string, embedding {kind}, cells array<long>")
    # A cell belongs to one label and one vector length.
    apart = F.transform("cells", lambda c: F.xxhash64("label", F.size("embedding"), c))
    rows = (placed.withColumn("cells", apart).withColumn("key", F.explode(F.array_distinct("cells"))).drop("label"))
    return dealt_cells(rows, "id", CROWD).mapInArrow(compare, "a long, b long, links long")


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, tables: int = TABLES,
                 neighbours: int = NEIGHBOURS, stretch: float = STRETCH) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding, label)``.

    Vectors of equal label link at a cosine of ``min_cosine`` or more.  A vector
    that is null, all zero, or holds a null or non-finite number links with
    nothing, and neither does one without a label or an id.  Repeated rows count
    as vectors of their own; different vectors with one id share their links.
    Other columns are ignored.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0) & ~odd
    same = [F.when(valid, F.xxhash64(F.lit(k), "label", "embedding")).alias(f"same{k}") for k in (0, 1)]
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"), "embedding")
    members = saved(rows.select("vec_id", *same), "vector-copies")
    firsts = (members.filter("same0 is not null").groupBy("same0", "same1")
              .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    firsts = saved(firsts, "first-vectors")
    once = (rows.filter(valid).select(F.col("vec_id").alias("id"), *same, "label", "embedding")
            .dropDuplicates(["id", "same0", "same1"]).join(firsts, ["id", "same0", "same1"])
            .select("id", "copies", "label", "embedding"))
    links = saved(linked_vectors(once, min_cosine, tables, neighbours, stretch), "vector-links")
    named = saved(firsts.join(links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links")), "id", "left")
                  .join(connected_components(links), "id", "left")
                  .select("same0", "same1", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                          F.coalesce("component", "id").alias("component_id")), "vector-groups")
    component = F.coalesce("component_id", "vec_id")
    return (members.join(named, ["same0", "same1"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    component.alias("component_id"), (F.col("vec_id") == component).alias("kept")))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of all ``embeddings``."""
    return near_vectors(corpus_table(spark, folder, "embeddings"))
