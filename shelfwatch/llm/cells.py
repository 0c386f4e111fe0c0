"""Comparing the rows of a cell with each other, however many fall into one.

A crowded cell is cut into parts.  Each pair of parts meets in a cell of its
own, so every pair of rows is compared in exactly one task and no task gets a
whole crowd.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dealt_cells(rows: DataFrame, id_column: str, crowd: int) -> DataFrame:
    """``rows`` (with a long ``key``) sorted by ``cell``, ready for :func:`groups`.

    ``across`` marks cells that hold two parts of a crowd: only rows with
    different ``part`` are to be compared there.
    """
    crowds = (rows.groupBy("key").count().filter(F.col("count") > crowd)
              .select("key", F.ceil(2 * F.col("count") / crowd).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    dealt = (rows.join(crowds, "key", "left")
             .withColumn("part", F.pmod(F.xxhash64(id_column), parts))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))))
    return (dealt.withColumn("cell", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")))
            .withColumn("across", F.col("part") != F.col("other")).drop("parts", "other")
            .repartition("cell").sortWithinPartitions("cell"))


def groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The cells of two rows or more, whole, from batches sorted by ``cell``."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("cell").to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if rest and rest[-1].column("cell")[-1].as_py() != keys[0]:
            cuts = np.r_[0, cuts]
        start = 0
        for end in cuts:
            if rest or end - start > 1:
                group = pa.Table.from_batches([*rest, batch.slice(start, end - start)])
                rest = []
                if group.num_rows > 1:
                    yield group
            start = end
        rest.append(batch.slice(start))
    if rest and sum(b.num_rows for b in rest) > 1:
        yield pa.Table.from_batches(rest)
