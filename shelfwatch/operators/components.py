"""Connected components of a link table, by alternating star contractions.

Each round points every node at the smallest neighbour it knows (a partial
aggregate and a join, so a hub's links are spread over tasks) and stops when no
link moves.  The number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.sources.files import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)`` that reaches a smaller
    one; ``component`` is the smallest id reachable.

    Links with a null end or equal ends are ignored; repeats count once.  An id
    that is its own component is not listed.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = saved(links.filter("a != b").select(high, low).distinct(), "links")
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = seen
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = (both.join(nearest, "a").filter(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct()
        nearest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(nearest, "a").filter(F.col("b") != F.col("low"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = saved(small.union(nearest).distinct(), "links")
