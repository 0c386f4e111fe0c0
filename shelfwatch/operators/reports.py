"""Reports over the catalog and over typed listings.

Aggregates whose groups are few and large (price tiles, keywords) are
computed with ``groupBy`` (partial aggregation on the map side) and joined
back, instead of a window partitioned by the group, which would send a whole
group through one task.  Joins back onto small aggregates are left to
adaptive execution, which broadcasts them when their measured size is small
and falls back to a shuffle join otherwise; the only explicit broadcast is the
price-tile table, which holds at most four rows.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions import price_range_label, revenue_index, revenue_proportion
from shelfwatch.operators.normalize import LISTINGS_CTE_SQL
from shelfwatch.schemas import LISTING_COLUMNS

# Tie-break after Price for quartiles: SKU_ID, then the remaining columns.
_TILE_TIE_BREAK = ["SKU_ID"] + [c for c in LISTING_COLUMNS if c not in ("Price", "SKU_ID")]


# ------------------------------------------------------------ market share

def join_sku_facts(sku: DataFrame, ratings: DataFrame, prices: DataFrame) -> DataFrame:
    """Each stored SKU row with its rating and price rows (inner joins on
    ``id = fk_sku_id``; several matches give every combination)."""
    s = sku.select("id", "KeyWord", "SKU_ID", "Product")
    r = ratings.select(F.col("fk_sku_id").alias("id"), "Ratings")
    p = prices.select(F.col("fk_sku_id").alias("id"), "Price")
    return s.join(r, "id").join(p, "id").select("KeyWord", "SKU_ID", "Product", "Ratings", "Price")


def dedupe_sku_price(facts: DataFrame) -> DataFrame:
    """One fact row per (SKU_ID, Price), NULL review counts read as 0: the
    highest Ratings, then the smallest KeyWord, then Product."""
    return (facts.withColumn("Ratings", F.coalesce("Ratings", F.lit(0)))
            .groupBy("SKU_ID", "Price")
            .agg(F.min(F.struct((-F.col("Ratings").cast("bigint")).alias("neg"),
                                "KeyWord", "Product")).alias("b"))
            .select("b.KeyWord", "SKU_ID", "b.Product",
                    (-F.col("b.neg")).cast("int").alias("Ratings"), "Price"))


def run_time(run_ts: _dt.datetime | str | Column) -> Column:
    """A report time (datetime, ISO text or column) as a zone-less timestamp column."""
    if isinstance(run_ts, Column):
        return run_ts.cast("timestamp_ntz")
    if isinstance(run_ts, str):
        run_ts = _dt.datetime.fromisoformat(run_ts)
    return F.lit(run_ts).cast("timestamp_ntz")


def catalog_version(tables: list[DataFrame], stamp: Column) -> str:
    """A name for the contents of ``tables`` and a time, the same for rows in any order."""
    parts = [table.select(F.lit(k).alias("table"), F.xxhash64(*table.columns).cast("decimal(38,0)").alias("row"))
             for k, table in enumerate(tables)]
    sums = reduce(DataFrame.union, parts).groupBy("table").agg(F.count("*").alias("rows"), F.sum("row").alias("total"))
    told = sums.agg(F.array_sort(F.collect_list(F.concat_ws(" ", "table", "rows", "total"))).alias("told"))
    return "v" + told.select(F.sha2(F.concat_ws(" ", "told", stamp.cast("string")), 256)).first()[0][:32]


def market_share(sku: DataFrame, ratings: DataFrame, prices: DataFrame,
                 run_ts: _dt.datetime | str | Column) -> DataFrame:
    """Each SKU's percentage of its keyword's revenue index (review count x
    price), over the whole stored catalog, stamped with ``run_ts``."""
    facts = dedupe_sku_price(join_sku_facts(sku, ratings, prices))
    facts = facts.withColumn("RevenueIndex", revenue_index("Ratings", "Price"))
    totals = facts.groupBy("KeyWord").agg(F.sum("RevenueIndex").cast("bigint").alias("TotalRevenue"))
    return (facts.join(totals, "KeyWord")
            .select("KeyWord", "SKU_ID", "Product", "Ratings", "Price", "RevenueIndex",
                    "TotalRevenue",
                    revenue_proportion("RevenueIndex", "TotalRevenue").alias("Proportion"),
                    run_time(run_ts).alias("Created")))


def keyword_total_revenue(sku: DataFrame, ratings: DataFrame, prices: DataFrame) -> DataFrame:
    """Per keyword: deduplicated fact rows and their total revenue index."""
    facts = dedupe_sku_price(join_sku_facts(sku, ratings, prices))
    return facts.groupBy("KeyWord").agg(
        F.count(F.lit(1)).alias("skus"),
        F.sum(revenue_index("Ratings", "Price")).cast("bigint").alias("TotalRevenue"))


def brand_share_by_keyword(sku: DataFrame, brand: DataFrame, ratings: DataFrame,
                           prices: DataFrame) -> DataFrame:
    """Each brand's percentage of its keyword's revenue index.  The brand of
    a SKU_ID is that of its lowest-id SKU row."""
    facts = dedupe_sku_price(join_sku_facts(sku, ratings, prices))
    sku_brand = (sku.groupBy("SKU_ID").agg(F.min(F.struct("id", "fk_brand_id")).alias("s"))
                 .select("SKU_ID", F.col("s.fk_brand_id").alias("fk_brand_id")))
    names = brand.select(F.col("id").alias("fk_brand_id"), "Brand")
    per_brand = (facts.join(sku_brand, "SKU_ID", "left").join(names, "fk_brand_id", "left")
                 .groupBy("KeyWord", "Brand")
                 .agg(F.count(F.lit(1)).alias("skus"),
                      F.sum(revenue_index("Ratings", "Price")).cast("bigint").alias("revenue")))
    totals = per_brand.groupBy("KeyWord").agg(F.sum("revenue").alias("_total"))
    return (per_brand.join(totals, "KeyWord")
            .select("KeyWord", "Brand", "skus", "revenue",
                    revenue_proportion("revenue", "_total").alias("share")))


# ------------------------------------------------------------- price bands

def price_quartile(listings: DataFrame, tile_by: tuple[str, ...] = ("Product", "Created")) -> DataFrame:
    """Listings with ``Partition``: quartile 1-4 by ascending Price among rows
    with equal ``tile_by`` values; the first ``n mod 4`` tiles hold one extra
    row; ties are ordered by SKU_ID and then the remaining columns."""
    order = [F.col("Price")] + [F.col(c).asc_nulls_first() for c in _TILE_TIE_BREAK]
    w = Window.partitionBy(*tile_by).orderBy(*order)
    return listings.withColumn("Partition", F.ntile(4).over(w))


def _tile_bands(tiled: DataFrame, stats_by: tuple[str, ...]) -> DataFrame:
    """One row per ``stats_by`` values and tile number of ``tiled`` with the band
    that :func:`price_bands` gives its rows, and its lowest and highest price."""
    tiles = (tiled.groupBy(*stats_by, "Partition")
             .agg(F.min("Price").alias("MinPrice"), F.max("Price").alias("MaxPrice"),
                  F.count(F.lit(1)).alias("TotalProductsInRange"),
                  F.sum(F.col("Price").cast("bigint")).alias("_sum"))
             .withColumn("PriceRange", price_range_label("MinPrice", "MaxPrice")))
    total, rows = F.col("_sum"), F.col("TotalProductsInRange")
    if not stats_by:
        label = Window.partitionBy("PriceRange")
        total, rows = F.sum(total).over(label), F.sum(rows).over(label)
    return tiles.withColumn("AveragePriceInRange", total.cast("double") / rows).drop("_sum")


def price_bands(listings: DataFrame, tile_by: tuple[str, ...] = ("Product", "Created"),
                stats_by: tuple[str, ...] = ()) -> DataFrame:
    """Listings with their price quartile and the tile's price band.

    With the default ``stats_by=()`` the band of a tile number spans the
    whole input: ``PriceRange`` is ``"<min> - <max>"`` of its prices,
    ``TotalProductsInRange`` its row count, and ``AveragePriceInRange`` the
    mean price of all rows whose band has the same label, so tiles with equal
    labels are pooled.  With ``stats_by`` (for example ``("KeyWord",)``) the
    band is computed per those columns and tile, and the average is that
    tile's own mean.
    """
    # Both sides order whole listings, so that they share one scan and one shuffle.
    tiled = price_quartile(listings, tile_by)
    tiles = _tile_bands(tiled, stats_by)
    # Without stats_by there are at most four tiles.
    joined = tiled.join(tiles if stats_by else F.broadcast(tiles), [*stats_by, "Partition"])
    return joined.select(*listings.columns, "Partition", "PriceRange", "TotalProductsInRange", "AveragePriceInRange")


def price_bands_by_keyword(listings: DataFrame) -> DataFrame:
    """Quartiles per (KeyWord, Created) snapshot with bands per keyword."""
    return price_bands(listings, tile_by=("KeyWord", "Created"), stats_by=("KeyWord",))


def band_stats(listings: DataFrame) -> DataFrame:
    """Per tile number of :func:`price_bands` (quartiles within product and
    snapshot): lowest and highest price, label, row count and the pooled
    average over equal labels.  At most four rows."""
    # Rows of equal price can trade places without changing a band, so only the price is sorted.
    tile = F.ntile(4).over(Window.partitionBy("Product", "Created").orderBy("Price"))
    tiled = listings.select("Product", "Created", "Price", tile.alias("Partition"))
    return _tile_bands(tiled, ()).select(
        "Partition", "MinPrice", "MaxPrice", "PriceRange", "TotalProductsInRange", "AveragePriceInRange")


def fill_missing_ratings(facts: DataFrame) -> DataFrame:
    """Fact rows with a NULL review count read as 0, as the revenue report does."""
    return facts.withColumn("Ratings", F.coalesce("Ratings", F.lit(0)))


def revenue_index_rows(sku: DataFrame, ratings: DataFrame, prices: DataFrame) -> DataFrame:
    """Deduplicated fact rows with ``RevenueIndex = Ratings x Price`` (64-bit)."""
    facts = dedupe_sku_price(join_sku_facts(sku, ratings, prices))
    return facts.withColumn("RevenueIndex", revenue_index("Ratings", "Price"))


def first_row_per_brand(listings: DataFrame) -> DataFrame:
    """One row per brand label: its earliest listing by (Created, SKU_ID,
    then the remaining columns), found by aggregation rather than a window
    over each brand's rows."""
    order = ["Created", "SKU_ID"] + [c for c in LISTING_COLUMNS if c not in ("Created", "SKU_ID", "Brand")]
    return (listings.groupBy("Brand").agg(F.min(F.struct(*order)).alias("r"))
            .select("Brand", "r.Created", "r.SKU_ID", "r.KeyWord", "r.Product", "r.Price"))


# -------------------------------------------------------- price statistics

def with_running_count(counts: DataFrame, group_cols: list[str], value: str = "Price") -> DataFrame:
    """``counts`` of values (``_n``) with the rows up to each value (``_upto``) and in its group (``_all``)."""
    group = Window.partitionBy(*group_cols)
    upto = F.sum("_n").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    return counts.withColumn("_upto", upto).withColumn("_all", F.sum("_n").over(group))


def holds_lower_median() -> Column:
    """Whether the lower median is among the rows of a value, by its running count."""
    middle = F.floor((F.col("_all") - 1) / 2) + 1
    return (F.col("_upto") >= middle) & (F.col("_upto") - F.col("_n") < middle)


def lower_median(df: DataFrame, group_cols: list[str], value: str, alias: str) -> DataFrame:
    """Exact lower median of an int column per group.

    Rows are first collapsed to a (group, value) histogram with partial
    aggregation, so the ordered pass works on distinct values rather than on
    rows, and a group holding a large share of the data stays one histogram.
    """
    hist = df.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_n"))
    return (with_running_count(hist, group_cols, value).filter(holds_lower_median())
            .select(*group_cols, F.col(value).alias(alias)))


def keyword_month_price_stats(listings: DataFrame) -> DataFrame:
    """Exact price statistics per (KeyWord, YearMonth): listings, distinct
    SKUs, min, max, mean and lower median price."""
    keys = ["KeyWord", "YearMonth"]
    # The listings are read once and counted by SKU and price; a SKU counts with its lowest price.
    cells = listings.groupBy(*keys, "SKU_ID", "Price").agg(F.count(F.lit(1)).alias("_n"))
    lowest = F.min("Price").over(Window.partitionBy(*keys, "SKU_ID"))
    prices = (cells.withColumn("_sku", (F.col("Price") == lowest).cast("bigint"))
              .groupBy(*keys, "Price").agg(F.sum("_n").alias("_n"), F.sum("_sku").alias("_skus")))
    return with_running_count(prices, keys).groupBy(*keys).agg(
        F.sum("_n").alias("listings"), F.sum("_skus").alias("skus"),
        F.min("Price").alias("min_price"), F.max("Price").alias("max_price"),
        (F.sum(F.col("Price") * F.col("_n")).cast("double") / F.sum("_n")).alias("avg_price"),
        F.max(F.when(holds_lower_median(), F.col("Price"))).alias("median_price"))


def brand_price_position(listings: DataFrame) -> DataFrame:
    """Per keyword, month and brand label: listings, the brand's lower median
    price, the keyword's lower median price that month, and the brand's
    median as a percentage of the keyword's.  Both medians come from price
    histograms, so large keywords and brands are never sorted whole."""
    month = ["KeyWord", "YearMonth"]
    brand = [*month, "Brand"]
    counts = listings.groupBy(*brand).agg(F.count(F.lit(1)).alias("listings"))
    return (counts.join(lower_median(listings, brand, "Price", "brand_median"), brand)
            .join(lower_median(listings, month, "Price", "keyword_median"), month)
            .select(*brand, "listings", "brand_median", "keyword_median",
                    (F.try_divide(F.col("brand_median").cast("double"), F.col("keyword_median"))
                     * F.lit(100.0)).alias("relative_price")))


def approx_price_quartiles(history: DataFrame, sku: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of observed prices per keyword (the keyword of
    each history row's SKU row).  ``accuracy`` bounds the rank error by
    ``n / accuracy``; the sketch aggregates partially on the map side."""
    kw = sku.select(F.col("id").alias("fk_sku_id"), "KeyWord")
    q = F.percentile_approx("historical_price", [0.25, 0.5, 0.75], accuracy)
    return (history.select("fk_sku_id", "historical_price").join(kw, "fk_sku_id")
            .groupBy("KeyWord").agg(q.alias("_q"))
            .select("KeyWord", *[F.col("_q")[i].cast("int").alias(f"q{i + 1}") for i in range(3)]))


def approx_distinct_skus(listings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct SKU_IDs per (KeyWord, YearMonth) with a
    HyperLogLog++ sketch of relative standard deviation ``rsd``."""
    return listings.groupBy("KeyWord", "YearMonth").agg(
        F.approx_count_distinct("SKU_ID", rsd).alias("skus"))


# ------------------------------------------------------------ DuckDB oracles
#
# The reports stated in SQL over the stored tables and ``raw_listings``.

_FACTS_CTE = """facts AS (
  SELECT s.KeyWord, s.SKU_ID, s.Product, r.Ratings, p.Price
  FROM sku_catalog s JOIN sku_ratings r ON r.fk_sku_id = s.id JOIN sku_prices p ON p.fk_sku_id = s.id)"""

_DEDUPED_CTE = """deduped AS (
  SELECT KeyWord, SKU_ID, Product, Ratings, Price FROM (
    SELECT KeyWord, SKU_ID, Product, coalesce(Ratings, 0) AS Ratings, Price,
           row_number() OVER (PARTITION BY SKU_ID, Price
                              ORDER BY coalesce(Ratings, 0) DESC, KeyWord, Product) AS rn
    FROM facts) x
  WHERE rn = 1)"""

SKU_FACTS_SQL = f"WITH {_FACTS_CTE} SELECT * FROM facts"

DEDUPED_FACTS_SQL = f"WITH {_FACTS_CTE}, {_DEDUPED_CTE} SELECT * FROM deduped"

# Report time: the latest update of the stored current tables.
_RUN_TS = ("(SELECT greatest((SELECT max(updated) FROM sku_prices), "
           "(SELECT max(updated) FROM sku_ratings)))")

MARKET_SHARE_SQL = f"""WITH {_FACTS_CTE}, {_DEDUPED_CTE},
idx AS (SELECT *, CAST(Ratings AS BIGINT) * Price AS RevenueIndex FROM deduped),
tot AS (SELECT KeyWord, CAST(sum(RevenueIndex) AS BIGINT) AS TotalRevenue FROM idx GROUP BY KeyWord)
SELECT i.KeyWord, i.SKU_ID, i.Product, i.Ratings, i.Price, i.RevenueIndex, t.TotalRevenue,
       CAST(i.RevenueIndex AS DOUBLE) / NULLIF(t.TotalRevenue, 0) * 100 AS Proportion,
       {_RUN_TS} AS Created
FROM idx i JOIN tot t ON t.KeyWord = i.KeyWord
"""

KEYWORD_REVENUE_SQL = f"""WITH {_FACTS_CTE}, {_DEDUPED_CTE}
SELECT KeyWord, count(*) AS skus, CAST(sum(CAST(Ratings AS BIGINT) * Price) AS BIGINT) AS TotalRevenue
FROM deduped GROUP BY KeyWord
"""

BRAND_SHARE_SQL = f"""WITH {_FACTS_CTE}, {_DEDUPED_CTE},
sb AS (SELECT SKU_ID, arg_min(fk_brand_id, id) AS fk_brand_id FROM sku_catalog GROUP BY SKU_ID),
pb AS (SELECT d.KeyWord, b.Brand, count(*) AS skus,
              CAST(sum(CAST(d.Ratings AS BIGINT) * d.Price) AS BIGINT) AS revenue
       FROM deduped d LEFT JOIN sb ON sb.SKU_ID = d.SKU_ID LEFT JOIN brand_catalog b ON b.id = sb.fk_brand_id
       GROUP BY d.KeyWord, b.Brand),
tot AS (SELECT KeyWord, sum(revenue) AS total FROM pb GROUP BY KeyWord)
SELECT pb.KeyWord, pb.Brand, pb.skus, pb.revenue,
       CAST(pb.revenue AS DOUBLE) / NULLIF(CAST(tot.total AS BIGINT), 0) * 100 AS share
FROM pb JOIN tot ON tot.KeyWord = pb.KeyWord
"""

_TILE_ORDER_SQL = ("Price, SKU_ID, KeyWord, Brand, Product, Ratings NULLS FIRST, Stars NULLS FIRST, "
                   "YearMonth, Created, url, img_url, BaseSize NULLS FIRST, source")

PRICE_QUARTILES_SQL = f"""{LISTINGS_CTE_SQL}
SELECT SKU_ID, Product, Created, Price,
       ntile(4) OVER (PARTITION BY Product, Created ORDER BY {_TILE_ORDER_SQL}) AS "Partition"
FROM listings
"""

PRICE_BANDS_SQL = f"""{LISTINGS_CTE_SQL},
t AS (SELECT *, ntile(4) OVER (PARTITION BY Product, Created ORDER BY {_TILE_ORDER_SQL}) AS "Partition"
      FROM listings),
s AS (SELECT "Partition", CAST(min(Price) AS VARCHAR) || ' - ' || CAST(max(Price) AS VARCHAR) AS PriceRange,
             count(*) AS n, sum(Price) AS total FROM t GROUP BY "Partition"),
a AS (SELECT PriceRange, CAST(sum(total) AS DOUBLE) / sum(n) AS avg_price FROM s GROUP BY PriceRange)
SELECT t.*, s.PriceRange, s.n AS TotalProductsInRange, a.avg_price AS AveragePriceInRange
FROM t JOIN s ON s."Partition" = t."Partition" JOIN a ON a.PriceRange = s.PriceRange
"""

PRICE_BANDS_BY_KEYWORD_SQL = f"""{LISTINGS_CTE_SQL},
t AS (SELECT *, ntile(4) OVER (PARTITION BY KeyWord, Created ORDER BY {_TILE_ORDER_SQL}) AS "Partition"
      FROM listings),
s AS (SELECT KeyWord, "Partition",
             CAST(min(Price) AS VARCHAR) || ' - ' || CAST(max(Price) AS VARCHAR) AS PriceRange,
             count(*) AS n, CAST(sum(Price) AS DOUBLE) / count(*) AS avg_price
      FROM t GROUP BY KeyWord, "Partition")
SELECT t.*, s.PriceRange, s.n AS TotalProductsInRange, s.avg_price AS AveragePriceInRange
FROM t JOIN s ON s.KeyWord = t.KeyWord AND s."Partition" = t."Partition"
"""

KEYWORD_MONTH_STATS_SQL = f"""{LISTINGS_CTE_SQL},
ranked AS (SELECT KeyWord, YearMonth, Price,
                  row_number() OVER (PARTITION BY KeyWord, YearMonth ORDER BY Price) AS rn,
                  count(*) OVER (PARTITION BY KeyWord, YearMonth) AS n
           FROM listings),
med AS (SELECT KeyWord, YearMonth, Price AS median_price FROM ranked WHERE rn = (n - 1) // 2 + 1)
SELECT l.KeyWord, l.YearMonth, count(*) AS listings, count(DISTINCT l.SKU_ID) AS skus,
       min(l.Price) AS min_price, max(l.Price) AS max_price,
       CAST(sum(l.Price) AS DOUBLE) / count(*) AS avg_price, any_value(m.median_price) AS median_price
FROM listings l JOIN med m ON m.KeyWord = l.KeyWord AND m.YearMonth = l.YearMonth
GROUP BY l.KeyWord, l.YearMonth
"""

BAND_STATS_SQL = f"""{LISTINGS_CTE_SQL},
t AS (SELECT *, ntile(4) OVER (PARTITION BY Product, Created ORDER BY {_TILE_ORDER_SQL}) AS "Partition"
      FROM listings),
s AS (SELECT "Partition", min(Price) AS MinPrice, max(Price) AS MaxPrice,
             CAST(min(Price) AS VARCHAR) || ' - ' || CAST(max(Price) AS VARCHAR) AS PriceRange,
             count(*) AS TotalProductsInRange, sum(Price) AS total FROM t GROUP BY "Partition")
SELECT s."Partition", s.MinPrice, s.MaxPrice, s.PriceRange, s.TotalProductsInRange,
       CAST(sum(s.total) OVER (PARTITION BY s.PriceRange) AS DOUBLE)
         / sum(s.TotalProductsInRange) OVER (PARTITION BY s.PriceRange) AS AveragePriceInRange
FROM s
"""

FILLED_FACTS_SQL = f"""WITH {_FACTS_CTE}
SELECT KeyWord, SKU_ID, Product, coalesce(Ratings, 0) AS Ratings, Price FROM facts
"""

REVENUE_INDEX_SQL = f"""WITH {_FACTS_CTE}, {_DEDUPED_CTE}
SELECT *, CAST(Ratings AS BIGINT) * Price AS RevenueIndex FROM deduped
"""

FIRST_ROW_PER_BRAND_SQL = f"""{LISTINGS_CTE_SQL}
SELECT Brand, Created, SKU_ID, KeyWord, Product, Price FROM (
  SELECT *, row_number() OVER (PARTITION BY Brand ORDER BY Created, SKU_ID, KeyWord, Product, Price,
         Ratings NULLS FIRST, Stars NULLS FIRST, YearMonth, url, img_url, BaseSize NULLS FIRST, source) AS rn
  FROM listings) x
WHERE rn = 1
"""

BRAND_PRICE_POSITION_SQL = f"""{LISTINGS_CTE_SQL},
rb AS (SELECT KeyWord, YearMonth, Brand, Price,
              row_number() OVER (PARTITION BY KeyWord, YearMonth, Brand ORDER BY Price) AS rn,
              count(*) OVER (PARTITION BY KeyWord, YearMonth, Brand) AS n FROM listings),
b AS (SELECT KeyWord, YearMonth, Brand, n AS listings, Price AS brand_median FROM rb WHERE rn = (n - 1) // 2 + 1),
rk AS (SELECT KeyWord, YearMonth, Price,
              row_number() OVER (PARTITION BY KeyWord, YearMonth ORDER BY Price) AS rn,
              count(*) OVER (PARTITION BY KeyWord, YearMonth) AS n FROM listings),
k AS (SELECT KeyWord, YearMonth, Price AS keyword_median FROM rk WHERE rn = (n - 1) // 2 + 1)
SELECT b.KeyWord, b.YearMonth, b.Brand, b.listings, b.brand_median, k.keyword_median,
       CAST(b.brand_median AS DOUBLE) / NULLIF(k.keyword_median, 0) * 100 AS relative_price
FROM b JOIN k ON k.KeyWord = b.KeyWord AND k.YearMonth = b.YearMonth
"""
