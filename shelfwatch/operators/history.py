"""Analytics over the observation history and the listing stream.

Ordered per-SKU questions (previous price, runs of equal price) would
normally use a window partitioned by SKU, which sends all of one SKU's rows
through one task.  The catalog has SKUs present in a large share of all
observations, so :func:`previous_in_order` splits each SKU's rows into
time slices, orders within a (SKU, slice) window, and carries the last row of
the previous slice in from a per-(SKU, slice) aggregate.  That aggregate has
one row per slice, so even the busiest SKU contributes only as many rows as it
has slices, and the join with it shares the window's partitioning.

Latest-value questions use ``max`` over a struct, which aggregates partially
on the map side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions import couple_rating_nulls, year_month
from shelfwatch.operators.normalize import LISTINGS_CTE_SQL
from shelfwatch.operators.reports import lower_median

# Order of observations that decides the latest one: largest wins, NULLs lowest.
LATEST_ORDER = ("created", "historical_price", "historical_ratings", "historical_stars")


def _ts(value: _dt.datetime | str | Column) -> Column:
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def previous_in_order(df: DataFrame, key: str, order_cols: list[str], values: list[str],
                      slice_col: Column, descending: bool = False) -> DataFrame:
    """Add ``_prev``: the struct of ``values`` of the previous row of the same
    ``key`` by ``order_cols`` (the next row when ``descending``), or NULL.

    ``slice_col`` must not decrease along the order (an hour of the order time,
    for example); it splits each key's rows into slices that are ordered
    independently.
    """
    b = df.withColumn("_slice", slice_col)
    order_struct = F.struct(*[F.col(c) for c in order_cols])
    value_struct = F.struct(*[F.col(c) for c in values])
    pick = F.min if descending else F.max
    edge = b.groupBy(key, "_slice").agg(pick(F.struct(order_struct.alias("o"), value_struct.alias("v"))).alias("_e"))
    slice_order = F.col("_slice").desc() if descending else F.col("_slice").asc()
    carry = edge.select(key, "_slice",
                        F.lag(F.col("_e.v")).over(Window.partitionBy(key).orderBy(slice_order)).alias("_carry"))
    row_order = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    within = Window.partitionBy(key, "_slice").orderBy(*row_order)
    return (b.join(carry, [key, "_slice"])
            .withColumn("_prev", F.coalesce(F.lag(value_struct).over(within), F.col("_carry")))
            .drop("_carry"))


def _hour(c: str) -> Column:
    return F.date_trunc("hour", F.col(c))


def price_change_events(history: DataFrame) -> DataFrame:
    """Every observation whose price differs from the SKU's previous
    observation by (created, id), with the relative change in percent."""
    h = history.select("SKU_ID", "created", "id", "historical_price")
    p = previous_in_order(h, "SKU_ID", ["created", "id"], ["historical_price"], _hour("created"))
    old = F.col("_prev.historical_price")
    return (p.filter(old.isNotNull() & (old != F.col("historical_price")))
            .select("SKU_ID", "created", old.alias("old_price"),
                    F.col("historical_price").alias("new_price"),
                    (F.try_divide((F.col("historical_price") - old).cast("double"), old)
                     * F.lit(100.0)).alias("change_pct")))


def price_validity_intervals(history: DataFrame) -> DataFrame:
    """Runs of equal consecutive prices per SKU by (created, id), with the
    first observation time, the next run's first time (NULL for the last run)
    and the number of observations."""
    h = history.select("SKU_ID", "created", "id", "historical_price")
    p = previous_in_order(h, "SKU_ID", ["created", "id"], ["historical_price"], _hour("created"))
    starts = F.when(p["_prev"].isNull() | (F.col("_prev.historical_price") != F.col("historical_price")),
                    F.struct("created", "id"))
    p = p.withColumn("_start_here", starts)
    # Start of the run a row belongs to: the latest run start at or before it,
    # found within the row's slice or carried from earlier slices.
    slice_max = p.groupBy("SKU_ID", "_slice").agg(F.max("_start_here").alias("_m"))
    earlier = Window.partitionBy("SKU_ID").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slice_max.select("SKU_ID", "_slice", F.max("_m").over(earlier).alias("_carry"))
    upto = (Window.partitionBy("SKU_ID", "_slice").orderBy("created", "id")
            .rowsBetween(Window.unboundedPreceding, 0))
    runs = (p.join(carried, ["SKU_ID", "_slice"])
            .withColumn("_start", F.coalesce(F.max("_start_here").over(upto), F.col("_carry"))))
    intervals = (runs.groupBy("SKU_ID", "_start")
                 .agg(F.min("historical_price").alias("Price"), F.count(F.lit(1)).alias("observations"))
                 .select("SKU_ID", "Price", F.col("_start.created").alias("valid_from"),
                         F.col("_start.id").alias("_start_id"), "observations"))
    nxt = previous_in_order(intervals, "SKU_ID", ["valid_from", "_start_id"], ["valid_from"],
                            _hour("valid_from"), descending=True)
    return nxt.select("SKU_ID", "Price", "valid_from", F.col("_prev.valid_from").alias("valid_to"),
                      "observations")


def _latest(history: DataFrame) -> DataFrame:
    return history.groupBy("SKU_ID").agg(
        F.max(F.struct(*LATEST_ORDER)).alias("w"), F.min("created").alias("_first"))


def rebuild_current_from_history(history: DataFrame) -> DataFrame:
    """Current price and rating per SKU recomputed from the whole history:
    the latest observation by (created, price, count, stars) wins; Stars is
    NULL when its count is NULL; ``created`` is the first observation."""
    return _latest(history).select(
        "SKU_ID", F.col("w.historical_price").alias("Price"),
        F.col("w.historical_ratings").alias("Ratings"),
        couple_rating_nulls(F.col("w.historical_ratings"), F.col("w.historical_stars")).alias("Stars"),
        F.col("_first").alias("created"), F.col("w.created").alias("updated"))


def catalog_as_of(history: DataFrame, as_of: _dt.datetime | str | Column) -> DataFrame:
    """Each SKU's price and review count as they stood at ``as_of``."""
    return (_latest(history.filter(F.col("created") <= _ts(as_of)))
            .select("SKU_ID", F.col("w.historical_price").alias("Price"),
                    F.col("w.historical_ratings").alias("Ratings"),
                    F.col("w.created").alias("observed_at")))


def _observations(history: DataFrame, listings: DataFrame) -> DataFrame:
    return (history.select("SKU_ID", F.col("created").alias("t"))
            .unionByName(listings.select("SKU_ID", F.col("Created").alias("t"))))


def new_skus_per_month(history: DataFrame, sku: DataFrame, listings: DataFrame) -> DataFrame:
    """SKUs first seen per (KeyWord, YearMonth).  The first time is the
    earliest history or listing time; the keyword is that of the lowest-id
    stored row, else of the earliest listing row (smallest KeyWord on ties)."""
    first_seen = _observations(history, listings).groupBy("SKU_ID").agg(F.min("t").alias("first_t"))
    stored_kw = (sku.groupBy("SKU_ID").agg(F.min(F.struct("id", "KeyWord")).alias("s"))
                 .select("SKU_ID", F.col("s.KeyWord").alias("_stored")))
    listed_kw = (listings.groupBy("SKU_ID").agg(F.min(F.struct("Created", "KeyWord")).alias("l"))
                 .select("SKU_ID", F.col("l.KeyWord").alias("_listed")))
    return (first_seen.join(stored_kw, "SKU_ID", "left").join(listed_kw, "SKU_ID", "left")
            .groupBy(F.coalesce("_stored", "_listed").alias("KeyWord"),
                     year_month("first_t").alias("YearMonth"))
            .agg(F.count(F.lit(1)).alias("new_skus")))


def latest_observation_time(history: DataFrame, listings: DataFrame) -> Column:
    """Scalar subquery: the latest observation time in history and listings."""
    return _observations(history, listings).select(F.max("t")).scalar()


def stale_skus(sku: DataFrame, history: DataFrame, listings: DataFrame,
               as_of: _dt.datetime | str | Column, days: int = 30) -> DataFrame:
    """Stored SKUs not observed in the ``days`` before ``as_of`` (or never),
    with their last observation time."""
    last = _observations(history, listings).groupBy("SKU_ID").agg(F.max("t").alias("last_seen"))
    cutoff = _ts(as_of) - F.make_interval(days=F.lit(int(days)))
    return (sku.select("SKU_ID").distinct().join(last, "SKU_ID", "left")
            .filter(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff)))


def conflicting_price_observations(listings: DataFrame) -> DataFrame:
    """(SKU_ID, Created) snapshots listing a SKU at more than one price."""
    return (listings.groupBy("SKU_ID", "Created")
            .agg(F.count_distinct("Price").alias("prices"), F.min("Price").alias("min_price"),
                 F.max("Price").alias("max_price"), F.count(F.lit(1)).alias("rows"))
            .filter(F.col("prices") > 1))


def sku_keyword_conflicts(listings: DataFrame, sku: DataFrame) -> DataFrame:
    """SKUs seen under more than one keyword in listings and stored rows,
    with the keyword of the lowest-id stored row."""
    pairs = listings.select("SKU_ID", "KeyWord").unionByName(sku.select("SKU_ID", "KeyWord"))
    many = (pairs.groupBy("SKU_ID").agg(F.count_distinct("KeyWord").alias("keywords"))
            .filter(F.col("keywords") > 1))
    stored = (sku.groupBy("SKU_ID").agg(F.min(F.struct("id", "KeyWord")).alias("s"))
              .select("SKU_ID", F.col("s.KeyWord").alias("stored_keyword")))
    return many.join(stored, "SKU_ID", "left")



def _sku_keyword(sku: DataFrame) -> DataFrame:
    """Keyword of each SKU_ID: that of its lowest-id stored row."""
    return (sku.groupBy("SKU_ID").agg(F.min(F.struct("id", "KeyWord")).alias("s"))
            .select("SKU_ID", F.col("s.KeyWord").alias("KeyWord")))


def price_volatility_by_keyword(history: DataFrame, sku: DataFrame) -> DataFrame:
    """Per keyword and month of observation: observations, SKUs observed, SKUs
    whose price changed at least once, their share, and the mean absolute
    change in percent over the month's price changes."""
    obs = (history.select("SKU_ID", year_month("created").alias("YearMonth"))
           .groupBy("SKU_ID", "YearMonth").agg(F.count(F.lit(1)).alias("_n")))
    changes = (price_change_events(history)
               .select("SKU_ID", year_month("created").alias("YearMonth"),
                       F.abs("change_pct").alias("_abs"))
               .groupBy("SKU_ID", "YearMonth")
               .agg(F.count(F.lit(1)).alias("_changes"), F.sum("_abs").alias("_abs_sum"),
                    F.count("_abs").alias("_abs_n")))
    per_sku = obs.join(changes, ["SKU_ID", "YearMonth"], "left").join(_sku_keyword(sku), "SKU_ID", "left")
    return (per_sku.groupBy("KeyWord", "YearMonth")
            .agg(F.sum("_n").alias("observations"), F.count(F.lit(1)).alias("skus"),
                 F.count("_changes").alias("skus_changed"),
                 F.sum("_changes").alias("_c"), F.sum("_abs_sum").alias("_s"), F.sum("_abs_n").alias("_k"))
            .select("KeyWord", "YearMonth", "observations", "skus", "skus_changed",
                    (F.col("skus_changed") / F.col("skus")).alias("changed_share"),
                    F.try_divide(F.col("_s"), F.col("_k")).alias("mean_abs_change_pct")))


def rating_trend(history: DataFrame) -> DataFrame:
    """Per SKU_ID: review count at its first and at its latest observation
    that has a count (by created, then id), and the growth between them."""
    counted = F.col("historical_ratings").isNotNull()
    point = F.struct("created", "id", "historical_ratings")
    per_sku = history.groupBy("SKU_ID").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min(F.when(counted, point)).alias("_first"),
        F.max(F.when(counted, point)).alias("_last"))
    return per_sku.select(
        "SKU_ID", "observations",
        F.col("_first.created").alias("first_counted"),
        F.col("_first.historical_ratings").alias("first_ratings"),
        F.col("_last.created").alias("last_counted"),
        F.col("_last.historical_ratings").alias("last_ratings"),
        (F.col("_last.historical_ratings").cast("bigint") - F.col("_first.historical_ratings")).alias("growth"))



def keyword_price_index(history: DataFrame, sku: DataFrame) -> DataFrame:
    """A monthly price index per keyword: the lower median observed price of
    each month, and that median as a percentage of the keyword's first
    month's median.  Medians come from (keyword, month, price) histograms, so
    a dominant keyword is never sorted whole in one task; the index pass sees
    one row per keyword and month."""
    obs = (history.select("SKU_ID", year_month("created").alias("YearMonth"),
                          F.col("historical_price").alias("Price"))
           .join(_sku_keyword(sku), "SKU_ID", "left"))
    counts = obs.groupBy("KeyWord", "YearMonth").agg(F.count(F.lit(1)).alias("observations"))
    medians = lower_median(obs, ["KeyWord", "YearMonth"], "Price", "median_price")
    first = Window.partitionBy("KeyWord").orderBy("YearMonth")
    return (counts.join(medians, ["KeyWord", "YearMonth"])
            .withColumn("_base", F.first("median_price").over(first))
            .select("KeyWord", "YearMonth", "observations", "median_price",
                    (F.try_divide(F.col("median_price").cast("double"), F.col("_base"))
                     * F.lit(100.0)).alias("price_index")))


# ------------------------------------------------------------ DuckDB oracles
#
# The history analytics stated in SQL over the stored tables and
# ``raw_listings``, with the jobs' default parameters.

PRICE_CHANGES_SQL = """
SELECT SKU_ID, created, prev AS old_price, historical_price AS new_price,
       CAST(historical_price - prev AS DOUBLE) / NULLIF(prev, 0) * 100 AS change_pct
FROM (SELECT *, lag(historical_price) OVER (PARTITION BY SKU_ID ORDER BY created, id) AS prev
      FROM sku_history) x
WHERE prev IS NOT NULL AND prev <> historical_price
"""

PRICE_INTERVALS_SQL = """
WITH f AS (SELECT *, CASE WHEN lag(historical_price) OVER w IS NULL
                            OR lag(historical_price) OVER w <> historical_price THEN 1 ELSE 0 END AS chg
           FROM sku_history WINDOW w AS (PARTITION BY SKU_ID ORDER BY created, id)),
g AS (SELECT *, sum(chg) OVER (PARTITION BY SKU_ID ORDER BY created, id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM f),
i AS (SELECT SKU_ID, grp, min(historical_price) AS Price, min(created) AS valid_from,
             count(*) AS observations FROM g GROUP BY SKU_ID, grp)
SELECT SKU_ID, Price, valid_from, lead(valid_from) OVER (PARTITION BY SKU_ID ORDER BY grp) AS valid_to,
       observations
FROM i
"""

_LATEST_ORDER_SQL = ("created DESC, historical_price DESC, historical_ratings DESC NULLS LAST, "
                     "historical_stars DESC NULLS LAST")

CURRENT_FROM_HISTORY_SQL = f"""
SELECT SKU_ID, historical_price AS Price, historical_ratings AS Ratings,
       CASE WHEN historical_ratings IS NOT NULL THEN historical_stars END AS Stars,
       first_created AS created, created AS updated
FROM (SELECT *, row_number() OVER (PARTITION BY SKU_ID ORDER BY {_LATEST_ORDER_SQL}) AS rn,
             min(created) OVER (PARTITION BY SKU_ID) AS first_created
      FROM sku_history) x
WHERE rn = 1
"""

CATALOG_AS_OF_SQL = f"""
SELECT SKU_ID, historical_price AS Price, historical_ratings AS Ratings, created AS observed_at
FROM (SELECT *, row_number() OVER (PARTITION BY SKU_ID ORDER BY {_LATEST_ORDER_SQL}) AS rn
      FROM sku_history WHERE created <= (SELECT max(updated) FROM sku_prices)) x
WHERE rn = 1
"""

_OBSERVATIONS_CTE = """obs AS (SELECT SKU_ID, created AS t FROM sku_history
                UNION ALL SELECT SKU_ID, Created AS t FROM listings)"""

NEW_SKUS_PER_MONTH_SQL = f"""{LISTINGS_CTE_SQL}, {_OBSERVATIONS_CTE},
first_seen AS (SELECT SKU_ID, min(t) AS first_t FROM obs GROUP BY SKU_ID),
stored AS (SELECT SKU_ID, arg_min(KeyWord, id) AS kw FROM sku_catalog GROUP BY SKU_ID),
listed AS (SELECT SKU_ID, KeyWord AS kw FROM (
             SELECT SKU_ID, KeyWord, row_number() OVER (PARTITION BY SKU_ID ORDER BY Created, KeyWord) AS rn
             FROM listings) x WHERE rn = 1)
SELECT coalesce(s.kw, l.kw) AS KeyWord, strftime(f.first_t, '%Y_%m') AS YearMonth, count(*) AS new_skus
FROM first_seen f LEFT JOIN stored s ON s.SKU_ID = f.SKU_ID LEFT JOIN listed l ON l.SKU_ID = f.SKU_ID
GROUP BY 1, 2
"""

STALE_SKUS_SQL = f"""{LISTINGS_CTE_SQL}, {_OBSERVATIONS_CTE},
last AS (SELECT SKU_ID, max(t) AS last_seen FROM obs GROUP BY SKU_ID)
SELECT s.SKU_ID, l.last_seen
FROM (SELECT DISTINCT SKU_ID FROM sku_catalog) s LEFT JOIN last l ON l.SKU_ID = s.SKU_ID
WHERE l.last_seen IS NULL OR l.last_seen < (SELECT max(t) FROM obs) - INTERVAL 30 DAY
"""

PRICE_CONFLICTS_SQL = f"""{LISTINGS_CTE_SQL}
SELECT SKU_ID, Created, count(DISTINCT Price) AS prices, min(Price) AS min_price, max(Price) AS max_price,
       count(*) AS "rows"
FROM listings GROUP BY SKU_ID, Created HAVING count(DISTINCT Price) > 1
"""

KEYWORD_CONFLICTS_SQL = f"""{LISTINGS_CTE_SQL},
pairs AS (SELECT SKU_ID, KeyWord FROM listings UNION ALL SELECT SKU_ID, KeyWord FROM sku_catalog),
many AS (SELECT SKU_ID, count(DISTINCT KeyWord) AS keywords FROM pairs GROUP BY SKU_ID
         HAVING count(DISTINCT KeyWord) > 1)
SELECT m.SKU_ID, m.keywords, (SELECT arg_min(KeyWord, id) FROM sku_catalog s WHERE s.SKU_ID = m.SKU_ID)
       AS stored_keyword
FROM many m
"""

PRICE_VOLATILITY_SQL = """
WITH ch AS (SELECT SKU_ID, created, abs(CAST(historical_price - prev AS DOUBLE) / NULLIF(prev, 0) * 100) AS a
            FROM (SELECT *, lag(historical_price) OVER (PARTITION BY SKU_ID ORDER BY created, id) AS prev
                  FROM sku_history) x
            WHERE prev IS NOT NULL AND prev <> historical_price),
kw AS (SELECT SKU_ID, arg_min(KeyWord, id) AS KeyWord FROM sku_catalog GROUP BY SKU_ID),
obs AS (SELECT SKU_ID, strftime(created, '%Y_%m') AS YearMonth, count(*) AS n FROM sku_history GROUP BY 1, 2),
chm AS (SELECT SKU_ID, strftime(created, '%Y_%m') AS YearMonth, count(*) AS c, sum(a) AS s, count(a) AS k
        FROM ch GROUP BY 1, 2)
SELECT kw.KeyWord, o.YearMonth, sum(o.n) AS observations, count(*) AS skus, count(chm.c) AS skus_changed,
       CAST(count(chm.c) AS DOUBLE) / count(*) AS changed_share,
       sum(chm.s) / NULLIF(sum(chm.k), 0) AS mean_abs_change_pct
FROM obs o LEFT JOIN chm ON chm.SKU_ID = o.SKU_ID AND chm.YearMonth = o.YearMonth
LEFT JOIN kw ON kw.SKU_ID = o.SKU_ID
GROUP BY 1, 2
"""

RATING_TREND_SQL = """
WITH c AS (SELECT * FROM sku_history WHERE historical_ratings IS NOT NULL),
f AS (SELECT SKU_ID, arg_min(historical_ratings, (created, id)) AS fr, min(created) AS fc,
             arg_max(historical_ratings, (created, id)) AS lr, max(created) AS lc FROM c GROUP BY SKU_ID),
n AS (SELECT SKU_ID, count(*) AS observations FROM sku_history GROUP BY SKU_ID)
SELECT n.SKU_ID, n.observations, f.fc AS first_counted, f.fr AS first_ratings, f.lc AS last_counted,
       f.lr AS last_ratings, CAST(f.lr AS BIGINT) - f.fr AS growth
FROM n LEFT JOIN f ON f.SKU_ID = n.SKU_ID
"""

KEYWORD_PRICE_INDEX_SQL = """
WITH kw AS (SELECT SKU_ID, arg_min(KeyWord, id) AS KeyWord FROM sku_catalog GROUP BY SKU_ID),
obs AS (SELECT kw.KeyWord, strftime(h.created, '%Y_%m') AS YearMonth, h.historical_price AS Price
        FROM sku_history h LEFT JOIN kw ON kw.SKU_ID = h.SKU_ID),
ranked AS (SELECT KeyWord, YearMonth, Price,
                  row_number() OVER (PARTITION BY KeyWord, YearMonth ORDER BY Price) AS rn,
                  count(*) OVER (PARTITION BY KeyWord, YearMonth) AS n FROM obs),
med AS (SELECT KeyWord, YearMonth, n AS observations, Price AS median_price
        FROM ranked WHERE rn = (n - 1) // 2 + 1)
SELECT KeyWord, YearMonth, observations, median_price,
       CAST(median_price AS DOUBLE)
         / NULLIF(first_value(median_price) OVER (PARTITION BY KeyWord ORDER BY YearMonth), 0) * 100
         AS price_index
FROM med
"""
