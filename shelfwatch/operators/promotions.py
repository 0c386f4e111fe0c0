"""Temporary price cuts in the observation history.

A cut ends at the first later price that reaches the regular one again, which no
window frame can express, so one pass in Arrow tasks finds it.  Rows are grouped
by SKU and a period of ``max_days``; each group also sees the periods before and
after its own, which hold every cut that can reach into it or out of it.  A group
has one row per capture time, however often the SKU was observed then.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.history import previous_in_order

MAX_DAYS = 30


def promotion_periods(history: DataFrame, max_days: int = MAX_DAYS) -> DataFrame:
    """Every time a SKU fell below its previous price and was back at it, or
    above, within ``max_days`` times 24 hours; cuts inside another are left out.

    The price at one time is the highest observed then.  ``observations`` counts
    history rows from the start up to the end, repeats included.
    """
    times = history.groupBy("SKU_ID", "created").agg(
        F.max("historical_price").alias("price"), F.count(F.lit(1)).alias("rows"))
    times = previous_in_order(times, "SKU_ID", ["created"], ["price"], F.date_trunc("hour", "created"))
    period = F.floor(F.unix_date(F.to_date("created")) / F.lit(max_days))
    point = F.struct("created", "price", F.coalesce("_prev.price", "price").alias("before"), "rows",
                     (F.col("period") == period).alias("own"))
    groups = (times.withColumn("period", F.explode(F.array(period - 1, period, period + 1)))
              .groupBy("SKU_ID", "period").agg(F.sort_array(F.collect_list(point)).alias("points"))
              .filter(F.exists("points", lambda p: p["own"] & (p["price"] < p["before"])))
              .select("SKU_ID", "points"))
    longest = max_days * 24 * 3600 * 1_000_000

    def cuts(points: Iterable[tuple[int, int, int, int, bool]]) -> Iterator[tuple[int, ...]]:
        still_open, ended, seen = [], [], 0
        for time, price, before, rows, own in points:
            while still_open and still_open[-1]["regular"] <= price:
                cut = still_open.pop()
                if still_open:
                    still_open[-1]["lowest"] = min(still_open[-1]["lowest"], cut["lowest"])
                if time - cut["start"] <= longest:
                    ended.append((cut["start"], time, cut["regular"], cut["lowest"], seen - cut["seen"], cut["own"]))
            if price < before:
                still_open.append({"start": time, "regular": before, "lowest": price, "seen": seen, "own": own})
            elif still_open:
                still_open[-1]["lowest"] = min(still_open[-1]["lowest"], price)
            seen += rows
        last_end = None
        for *cut, own in sorted(ended):
            if last_end is None or cut[0] >= last_end:
                last_end = cut[1]
                if own:
                    yield tuple(cut)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.string(), pa.timestamp("us"), pa.timestamp("us"), pa.int32(), pa.int32(), pa.int64())
        names = ["SKU_ID", "starts_at", "ends_at", "regular_price", "promo_price", "observations"]
        for batch in batches:
            skus, groups = batch.columns
            time, *others = groups.flatten().flatten()
            points = zip(time.cast(pa.int64()).to_pylist(), *(c.to_pylist() for c in others))
            found = [(sku, *cut) for sku, size in zip(skus.to_pylist(), groups.value_lengths().to_pylist())
                     for cut in cuts(list(islice(points, size)))]
            columns = zip(*found) if found else [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    found = groups.mapInArrow(find, "SKU_ID string, starts_at timestamp_ntz, ends_at timestamp_ntz, "
                                    "regular_price int, promo_price int, observations bigint")
    saving = (F.col("regular_price") - F.col("promo_price")).cast("double")
    return found.select("SKU_ID", "starts_at", "ends_at", "regular_price", "promo_price",
                        (F.try_divide(saving, F.col("regular_price")) * 100.0).alias("discount_pct"), "observations")


# DuckDB oracle for the default length.
PROMOTIONS_SQL = f"""
WITH t AS (SELECT SKU_ID, created, max(historical_price) AS price, count(*) AS n FROM sku_history GROUP BY 1, 2),
p AS (SELECT *, lag(price) OVER (PARTITION BY SKU_ID ORDER BY created) AS regular FROM t),
e AS (SELECT p.SKU_ID, p.created AS starts_at, p.regular, min(t.created) AS ends_at
      FROM p JOIN t ON t.SKU_ID = p.SKU_ID AND t.created > p.created AND t.price >= p.regular
      WHERE p.price < p.regular GROUP BY ALL),
v AS (SELECT * FROM e WHERE ends_at <= starts_at + INTERVAL {24 * MAX_DAYS} HOUR),
o AS (SELECT * FROM v WHERE NOT EXISTS (SELECT 1 FROM v w WHERE w.SKU_ID = v.SKU_ID
                                        AND w.starts_at < v.starts_at AND w.ends_at > v.starts_at))
SELECT o.SKU_ID, o.starts_at, o.ends_at, o.regular AS regular_price, min(t.price) AS promo_price,
       CAST(o.regular - min(t.price) AS DOUBLE) / NULLIF(o.regular, 0) * 100 AS discount_pct,
       CAST(sum(t.n) AS BIGINT) AS observations
FROM o JOIN t ON t.SKU_ID = o.SKU_ID AND t.created >= o.starts_at AND t.created < o.ends_at
GROUP BY o.SKU_ID, o.starts_at, o.ends_at, o.regular
"""
