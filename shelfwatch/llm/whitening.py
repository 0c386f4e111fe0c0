"""Whitened principal components of embeddings, from singular values of the centred vectors.

Tasks reduce their centred rows to small triangular factors by blockwise QR, and
the factors of all tasks to one.  That one is made bidiagonal by Householder
reflections; differential qd steps with shifts find its singular values and a
twisted factorisation the direction of the largest.  Each further direction comes
from what the earlier ones leave, so that equal singular values do no harm.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.tables import corpus_table, saved

COMPONENTS = 4
#: Steps for one unit of a vector entry; entries are rounded down to whole steps.
STEPS = 256
#: A singular value below this share of the largest counts as zero.
NOTHING = 1e-12
EPS = float(np.finfo(float).eps)
#: Squares below this, in a matrix with entries up to 1, are rounding errors.
VANISHED = 1e-200
RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def stepped(vectors: DataFrame) -> DataFrame:
    """``(vec_id, x)`` of usable vectors, in whole steps; shorter ones end in zeros."""
    odd = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = vectors.filter(F.col("embedding").isNotNull() & ~odd)
    longest = usable.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()[0]
    x = F.transform("embedding", lambda c: F.floor(STEPS * c.cast("double")).cast("long"))
    return usable.select(F.col("vec_id").cast("long"),
                         F.concat(x, F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("embedding"))).alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def triangular_factor(fit: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """R of a QR factorisation of all centred rows ``fit(x)``."""
    size = len(sums)

    def reduced(batches: Iterable[pa.RecordBatch], centred) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, size))
        for batch in batches:
            r = np.linalg.qr(np.vstack([r, centred(matrix(batch.column(0)))]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array(list(r), pa.list_(pa.float64()))], ["r"])

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(batches, lambda x: (n * x - sums) / n)

    def factors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(batches, lambda r: r)

    first = fit.select("x").mapInArrow(rows, "r array<double>")
    # The square root of the number of tasks reaches the driver, as factors of one row for each dimension.
    some = isqrt(max(1, fit.rdd.getNumPartitions()))
    left = first.repartition(some).mapInArrow(factors, "r array<double>").collect()
    return np.linalg.qr(np.array([row.r for row in left]).reshape(-1, size), mode="r")


def bidiagonal(matrix_: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(diagonal, above it, V)`` of the upper bidiagonal U'AV for a matrix A, by Householder reflections."""
    a = matrix_.astype(float)
    rows, columns = a.shape
    if rows < columns:
        a = np.vstack([a, np.zeros((columns - rows, columns))])
    v = np.eye(columns)

    def mirror(x: np.ndarray) -> np.ndarray | None:
        length = np.linalg.norm(x)
        if length == 0 or len(x) < 2:
            return None
        w = x.copy()
        w[0] += np.copysign(length, x[0])
        return w / np.linalg.norm(w)

    for k in range(columns):
        if (w := mirror(a[k:, k])) is not None:
            a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        if (w := mirror(a[k, k + 1:])) is not None:
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ w, w)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1)[:columns - 1].copy(), v


def qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One differential qd step; None if ``shift`` exceeds the least eigenvalue."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = q[0] - shift
    for k in range(len(e)):
        if d < 0:
            return None
        new_q[k] = d + e[k]
        ratio = q[k + 1] / new_q[k] if new_q[k] > 0 else 0.0
        new_e[k] = e[k] * ratio
        d = d * ratio - shift if new_q[k] > 0 else q[k + 1] - shift
    new_q[-1] = d
    return (new_q, new_e) if d >= 0 else None


def singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Singular values of an upper bidiagonal matrix, largest first, by qd steps with shifts."""
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if scale == 0:
        return np.zeros(len(diagonal))
    found: list[float] = []
    blocks = [((diagonal / scale) ** 2, (above / scale) ** 2, 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        while len(q) > 1:
            cuts = np.flatnonzero(e <= EPS * EPS * (shifted + np.minimum(q[:-1], q[1:])) + VANISHED)
            if len(cuts):
                k = int(cuts[-1])
                blocks.append((q[:k + 1], e[:k], shifted))
                q, e = q[k + 1:], e[k + 1:]
                continue
            # The smaller eigenvalue of the last two rows is close to the least one of all.
            half, last = (q[-2] + e[-1] + q[-1]) / 2, q[-2] * q[-1]
            shift = last / (half + np.sqrt(max(half * half - last, 0.0)))
            while (step := qd_step(q, e, shift)) is None:
                shift = shift / 4 if shift > EPS * q[-1] else 0.0
            q, e = step
            shifted += shift
        found += [shifted + value for value in q]
    return scale * np.sqrt(np.sort(found)[::-1])


def twisted_direction(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """The right singular vector of an upper bidiagonal matrix for its singular value ``value``."""
    main = diagonal ** 2 + np.r_[0, above ** 2] - value ** 2
    side = diagonal[:-1] * above
    tiny = EPS * EPS * value ** 2
    down, up = main.copy(), main.copy()
    for k in range(len(side)):
        down[k] = down[k] or tiny
        down[k + 1] -= side[k] ** 2 / down[k]
    for k in range(len(side) - 1, -1, -1):
        up[k + 1] = up[k + 1] or tiny
        up[k] -= side[k] ** 2 / up[k + 1]
    twist = int(np.argmin(np.abs(down + up - main)))
    z = np.zeros(len(main))
    z[twist] = 1.0
    for k in range(twist - 1, -1, -1):
        z[k] = -side[k] * z[k + 1] / down[k]
    for k in range(twist, len(side)):
        z[k + 1] = -side[k] * z[k] / up[k + 1]
    return z / np.linalg.norm(z)


def leading_directions(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of ``r`` and their right singular vectors, as columns."""
    values, found = [], np.zeros((r.shape[1], 0))
    for _ in range(min(most, r.shape[1])):
        rest = r - (r @ found) @ found.T
        diagonal, above, v = bidiagonal(rest)
        value = singular_values(diagonal, above)[0]
        if value <= NOTHING * (values[0] if values else 0):
            break
        direction = v @ twisted_direction(diagonal, above, value)
        direction -= found @ (found.T @ direction)
        values.append(value)
        found = np.column_stack([found, direction / np.linalg.norm(direction)])
    return np.array(values), found


@dataclass
class Whitening:
    """What turns vectors in whole steps into whitened components."""

    n: int
    sums: np.ndarray
    #: Directions over the standard deviation, as columns; fewer than components if the vectors don't vary further.
    scaled: np.ndarray
    explained: np.ndarray

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return ((self.n * x - self.sums) / self.n) @ self.scaled

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sums of squares of ``n * x - sums``; None for those beyond 64 bits."""
        away = self.n * x - self.sums
        if (away.astype(float) ** 2).sum(1).max(initial=0) < 2.0**62:
            return (away ** 2).sum(1).tolist()
        exact = (sum(v * v for v in row) for row in away.tolist())
        return [total if total < 2**63 else None for total in exact]


def fitted(fit: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of ``fit(x)``; None without rows."""
    def totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = matrix(batch.column(0)).sum(0)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(sums, pa.int64())], ["at", "total"])

    n = fit.count()
    if not n:
        return None
    found = fit.select("x").mapInArrow(totals, "at int, total long").groupBy("at").agg(F.sum("total").alias("total")).collect()
    sums = np.array([row.total for row in sorted(found)], np.int64)
    r = triangular_factor(fit, n, sums)
    values, directions = leading_directions(r, components)
    everything = float((r ** 2).sum())
    shares = np.r_[values ** 2 / everything if everything else values, np.zeros(min(components, len(sums)) - len(values))]
    return Whitening(n, sums, directions / (values / np.sqrt(n)), shares)


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``fit(x)`` is from the identity, at its worst entry."""
    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = model.whitened(matrix(batch.column(0)))
            found = (y.T @ y).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(range(len(found)), pa.int32()), pa.array(found)], ["at", "total"])

    found = fit.select("x").mapInArrow(products, "at int, total double").groupBy("at").agg(F.sum("total").alias("total")).collect()
    size = model.scaled.shape[1]
    covariance = np.array([row.total for row in sorted(found)]).reshape(size, size) / model.n
    return float(np.abs(covariance - np.eye(size)).max(initial=0))


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The first whitened components of ``vectors(vec_id, embedding)``, one row for each.

    Vectors that are null or hold a null or non-finite entry are left out.  Equal
    vectors count once in the fit, however many rows have them.  ``whitened`` is
    null, and ``explained`` 0, for components along which the vectors don't vary.
    Shorter vectors are taken to end in zeros.  Repeated rows and those without
    an id stay; an empty table gives an empty result; other columns are ignored.
    """
    rows = stepped(vectors)
    fit = saved(rows.select("x").distinct(), "different-vectors")
    model = fitted(fit, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], RESULT)
    error, size = identity_error(fit, model), len(model.explained)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1))
            known = model.whitened(x)
            values = np.full((len(x), size), np.nan)
            values[:, :known.shape[1]] = known
            each = np.repeat(np.arange(len(x)), size)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, size + 1), len(x)), pa.int32()),
                pa.array(np.full(len(each), model.n)), pa.array(model.deviations(x), pa.int64()).take(pa.array(each)),
                pa.array(values.ravel(), from_pandas=True), pa.array(np.tile(model.explained, len(x))),
                pa.array(np.full(len(each), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return rows.mapInArrow(run, RESULT)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of all ``embeddings``."""
    return whitened_components(corpus_table(spark, folder, "embeddings"))
