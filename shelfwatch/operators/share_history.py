"""What history says about shares of a market and about promotions.

Both need a SKU's last observation at many times.  It is taken from one row per
SKU and month, or per SKU and capture time, never from a join of every
observation with every later time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions import revenue_index, revenue_proportion, year_month
from shelfwatch.operators.history import LATEST_ORDER
from shelfwatch.operators.promotions import MAX_DAYS, PROMOTIONS_SQL, promotion_periods


def market_share_history(history: DataFrame, sku: DataFrame) -> DataFrame:
    """The market share report as it would have been at the end of every month.

    There is a report for each month with an observation.  It covers all SKUs seen
    by then, at their latest price and review count, under the keyword of their
    stored row with the lowest id; SKUs that aren't stored are left out.
    """
    month = year_month("created")
    # Calendar months, so a short list however large the history.
    reports = history.select(F.array_sort(F.collect_set(month))).scalar()
    latest = (history.groupBy("SKU_ID", month.alias("_month"))
              .agg(F.max(F.struct(*LATEST_ORDER)).alias("_seen")))
    stored = (sku.groupBy("SKU_ID").agg(F.min(F.struct("id", "KeyWord", "Product")).alias("_row"))
              .select("SKU_ID", "_row.KeyWord", "_row.Product"))
    in_order = Window.partitionBy("SKU_ID").orderBy("_month")
    # An observation counts until the next month that has one.
    facts = (latest.join(stored, "SKU_ID").withColumn("_next", F.lead("_month").over(in_order))
             .withColumn("_reports", reports)
             .withColumn("YearMonth", F.explode(F.filter("_reports", lambda m: (m >= F.col("_month")) & (
                 F.col("_next").isNull() | (m < F.col("_next"))))))
             .select("YearMonth", "KeyWord", "SKU_ID", "Product",
                     F.coalesce("_seen.historical_ratings", F.lit(0)).alias("Ratings"),
                     F.col("_seen.historical_price").alias("Price"))
             .withColumn("RevenueIndex", revenue_index("Ratings", "Price")))
    totals = facts.groupBy("YearMonth", "KeyWord").agg(F.sum("RevenueIndex").cast("bigint").alias("TotalRevenue"))
    shares = (facts.join(totals, ["YearMonth", "KeyWord"])
              .withColumn("Proportion", revenue_proportion("RevenueIndex", "TotalRevenue")))
    # Once seen, a SKU is in every later report, so its row before is from the report before.
    before = F.lag("Proportion").over(Window.partitionBy("SKU_ID").orderBy("YearMonth"))
    return shares.select("YearMonth", "KeyWord", "SKU_ID", "Product", "Ratings", "Price", "RevenueIndex", "TotalRevenue",
                         "Proportion", before.alias("PreviousProportion"))


def latest_at(points: DataFrame, times: DataFrame, key: str, value: str) -> DataFrame:
    """``times(key, at, ...)`` with ``value``: that of the last of ``points(key,
    at, value)`` at or before ``at``, the highest if there are several, else NULL.

    A key's rows are ordered within days, and each day starts from the last point
    of the days before, so no task has to order all rows of a busy key.
    """
    others = [c for c in times.columns if c not in (key, "at")]
    point = F.struct("at", value)
    rows = (points.filter(F.col(value).isNotNull()).select(key, "at", point.alias("_point"))
            .unionByName(times.select(key, "at", F.struct(*others).alias("_asked")), allowMissingColumns=True)
            .withColumn("_day", F.to_date("at")))
    days = rows.groupBy(key, "_day").agg(F.max("_point").alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(key, "_day", F.max("_last").over(earlier).alias("_carried"))
    # The range takes in all rows of the same time.
    upto = Window.partitionBy(key, "_day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.join(carried, [key, "_day"])
            .withColumn("_found", F.coalesce(F.max("_point").over(upto), "_carried"))
            .filter(F.col("_asked").isNotNull())
            .select(key, "at", "_asked.*", F.col(f"_found.{value}").alias(value)))


def promotion_effect(history: DataFrame, max_days: int = MAX_DAYS) -> DataFrame:
    """Reviews that a SKU gained during each promotion and in an equally long
    time before it, and the change in revenue with reviews standing for sales."""
    cuts = promotion_periods(history, max_days).select("SKU_ID", "starts_at", "ends_at", "regular_price", "promo_price")
    times = {"before": F.col("starts_at") - (F.col("ends_at") - F.col("starts_at")),
             "start": F.col("starts_at"), "end": F.col("ends_at")}
    asked = (cuts.withColumn("_time", F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), at.alias("at")) for name, at in times.items()])))
        .select("*", "_time.*").drop("_time"))
    counts = history.select("SKU_ID", F.col("created").alias("at"), F.col("historical_ratings").cast("bigint").alias("count"))
    found = latest_at(counts.groupBy("SKU_ID", "at").agg(F.max("count").alias("count")), asked, "SKU_ID", "count")

    def at(name: str) -> Column:
        return F.max(F.when(F.col("name") == name, F.col("count"))).alias(name)

    during, before = F.col("end") - F.col("start"), F.col("start") - F.col("before")
    return (found.groupBy("SKU_ID", "starts_at", "ends_at", "regular_price", "promo_price").agg(*map(at, times))
            .select("SKU_ID", "starts_at", "ends_at", "regular_price", "promo_price",
                    before.alias("reviews_before"), during.alias("reviews_during"),
                    (during * F.col("promo_price") - before * F.col("regular_price")).alias("revenue_change")))


# DuckDB oracles.
SHARE_HISTORY_SQL = """
WITH m AS (SELECT DISTINCT date_trunc('month', created) AS m FROM sku_history),
k AS (SELECT SKU_ID, arg_min(KeyWord, id) AS KeyWord, arg_min(Product, id) AS Product FROM sku_catalog GROUP BY 1),
o AS (SELECT m.m, h.SKU_ID, h.historical_price AS Price, coalesce(h.historical_ratings, 0) AS Ratings
      FROM m JOIN sku_history h ON h.created < m.m + INTERVAL 1 MONTH
      QUALIFY row_number() OVER (PARTITION BY m.m, h.SKU_ID ORDER BY created DESC, historical_price DESC NULLS LAST,
                                 historical_ratings DESC NULLS LAST, historical_stars DESC NULLS LAST) = 1),
r AS (SELECT m, KeyWord, SKU_ID, Product, Ratings, Price, CAST(Ratings AS BIGINT) * Price AS RevenueIndex,
             CAST(sum(CAST(Ratings AS BIGINT) * Price) OVER (PARTITION BY m, KeyWord) AS BIGINT) AS TotalRevenue
      FROM o JOIN k USING (SKU_ID)),
p AS (SELECT *, CAST(RevenueIndex AS DOUBLE) / NULLIF(TotalRevenue, 0) * 100 AS Proportion,
             (SELECT max(b.m) FROM m b WHERE b.m < r.m) AS previous FROM r)
SELECT strftime(p.m, '%Y_%m') AS YearMonth, p.KeyWord, p.SKU_ID, p.Product, p.Ratings, p.Price, p.RevenueIndex,
       p.TotalRevenue, p.Proportion, b.Proportion AS PreviousProportion
FROM p LEFT JOIN p b ON b.SKU_ID = p.SKU_ID AND b.m = p.previous
"""

PROMOTION_EFFECT_SQL = f"""
WITH cuts AS ({PROMOTIONS_SQL}),
c AS (SELECT SKU_ID, created, max(historical_ratings) AS n FROM sku_history WHERE historical_ratings IS NOT NULL GROUP BY 1, 2),
x AS (SELECT SKU_ID, starts_at, ends_at, regular_price, promo_price,
             (SELECT arg_max(n, created) FROM c WHERE c.SKU_ID = u.SKU_ID AND created <= starts_at - (ends_at - starts_at)) AS b,
             (SELECT arg_max(n, created) FROM c WHERE c.SKU_ID = u.SKU_ID AND created <= starts_at) AS s,
             (SELECT arg_max(n, created) FROM c WHERE c.SKU_ID = u.SKU_ID AND created <= ends_at) AS e
      FROM cuts u)
SELECT SKU_ID, starts_at, ends_at, regular_price, promo_price, CAST(s - b AS BIGINT) AS reviews_before,
       CAST(e - s AS BIGINT) AS reviews_during,
       CAST(e - s AS BIGINT) * promo_price - CAST(s - b AS BIGINT) * regular_price AS revenue_change
FROM x
"""
