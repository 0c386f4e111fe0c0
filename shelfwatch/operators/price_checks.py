"""Prices compared across pack sizes, and listings whose price looks misread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.normalize import TYPED_RECORDS_SQL, type_records
from shelfwatch.operators.reports import lower_median

# How many of each unit make a kilogram or a litre.
UNITS_PER_KG = {"mg": 1_000_000, "g": 1000, "kg": 1}
UNITS_PER_LITRE = {"ml": 1000, "cl": 100, "l": 1}
# An optional pack count, a number with its decimals, and the unit, without white space.
PACK_SIZE = r"^(?:([0-9]+)x)?([0-9]+)(?:[.,]([0-9]+))?(mg|g|kg|ml|cl|l)$"

SUSPECT_FACTOR = 5


def pack_quantity(size: Column) -> tuple[Column, Column, Column]:
    """``(unit, amount, parts)`` of a pack size text such as ``6 x 50 cl``: it
    holds ``amount / parts`` of ``unit`` (``kg`` or ``L``).  Both are whole
    numbers, so quotients of equal prices are equal.  NULL if it can't be read
    or is nothing."""
    text = F.lower(F.regexp_replace(size, r"(?U)\s", ""))
    count, whole, decimals, name = (F.regexp_extract(text, PACK_SIZE, k) for k in range(1, 5))
    amount = F.concat(whole, decimals).try_cast("double") * F.when(count == "", 1.0).otherwise(count.try_cast("double"))
    per_unit = F.create_map(*[F.lit(v) for kv in {**UNITS_PER_KG, **UNITS_PER_LITRE}.items() for v in kv])
    unit = F.when(name.isin(*UNITS_PER_KG), "kg").when(name.isin(*UNITS_PER_LITRE), "L")
    there = amount > 0
    return F.when(there, unit), F.when(there, amount), per_unit[name] * F.pow(F.lit(10.0), F.length(decimals))


def unit_price_ranking(sku: DataFrame, prices: DataFrame) -> DataFrame:
    """Each stored price with its price per kilogram or litre and its rank among
    the rows of the same keyword and unit, cheapest first; equal prices share a
    rank.  Rows whose pack size can't be read stay, without these values.

    Ranks come from the number of rows at each different unit price, so a
    dominant keyword is never sorted row by row in one task.
    """
    unit, amount, parts = pack_quantity(F.col("BaseSize"))
    rows = (prices.select(F.col("id").alias("price_id"), "Price", "fk_sku_id")
            .join(sku.select(F.col("id").alias("fk_sku_id"), "SKU_ID", "KeyWord", "Product", "BaseSize"), "fk_sku_id")
            .select("price_id", "SKU_ID", "KeyWord", "Product", "BaseSize", "Price", unit.alias("unit"),
                    (amount / parts).alias("quantity"), (F.col("Price") * parts / amount).alias("unit_price")))
    group = ["KeyWord", "unit"]
    cheaper = Window.partitionBy(*group).orderBy("unit_price").rowsBetween(Window.unboundedPreceding, -1)
    ranks = (rows.filter("unit is not null").groupBy(*group, "unit_price").agg(F.count(F.lit(1)).alias("_n"))
             .select(*group, "unit_price", (F.coalesce(F.sum("_n").over(cheaper), F.lit(0)) + 1).alias("price_rank")))
    return rows.join(ranks, [*group, "unit_price"], "left").select(*rows.columns, "price_rank")


def suspect_prices(raw: DataFrame, history: DataFrame, factor: float = SUSPECT_FACTOR) -> DataFrame:
    """Valid listings priced at more than ``factor`` times the SKU's usual price,
    or at less than that part of it, as when the displayed text lacks its cents.

    The usual price is the lower median of the SKU's stored observations and
    valid listings, repeats included.
    """
    listings = (type_records(raw, keep_raw=True).filter("reason is null")
                .select("batch_id", "SKU_ID", F.col("raw_Price").alias("price_text"), "Price", "Created"))
    seen = history.select("SKU_ID", F.col("historical_price").alias("Price")).unionByName(listings.select("SKU_ID", "Price"))
    price, usual = F.col("Price").cast("bigint"), F.col("usual_price").cast("bigint")
    return (listings.join(lower_median(seen, ["SKU_ID"], "Price", "usual_price"), "SKU_ID")
            .filter((price > usual * F.lit(factor)) | (price * F.lit(factor) < usual))
            .select("batch_id", "SKU_ID", "price_text", "Price", "usual_price", "Created"))


# ------------------------------------------------------------ DuckDB oracles

UNIT_PRICES_SQL = r"""
WITH s AS (SELECT p.id AS price_id, s.SKU_ID, s.KeyWord, s.Product, s.BaseSize, p.Price,
                  lower(regexp_replace(s.BaseSize, '[\s\p{Z}]', '', 'g')) AS size
           FROM sku_prices p JOIN sku_catalog s ON s.id = p.fk_sku_id),
m AS (SELECT *, regexp_extract(size, '^(?:([0-9]+)x)?([0-9]+(?:[.,][0-9]+)?)(mg|g|kg|ml|cl|l)$', ['n', 'v', 'u']) AS m FROM s),
q AS (SELECT * EXCLUDE (m, size),
             CASE WHEN m.u IN ('mg', 'g', 'kg') THEN 'kg' WHEN m.u IN ('ml', 'cl', 'l') THEN 'L' END AS unit,
             CAST(coalesce(TRY_CAST(m.n AS BIGINT), 1) * TRY_CAST(replace(m.v, ',', '.') AS DECIMAL(18, 6)) AS DOUBLE)
               / CASE m.u WHEN 'mg' THEN 1000000 WHEN 'g' THEN 1000 WHEN 'ml' THEN 1000 WHEN 'cl' THEN 100 ELSE 1 END AS quantity
      FROM m),
u AS (SELECT * REPLACE (CASE WHEN quantity > 0 THEN unit END AS unit, NULLIF(quantity, 0) AS quantity),
             Price / NULLIF(quantity, 0) AS unit_price FROM q)
SELECT *, CASE WHEN unit IS NOT NULL THEN rank() OVER (PARTITION BY KeyWord, unit ORDER BY round(unit_price, 6)) END AS price_rank FROM u
"""

SUSPECT_PRICES_SQL = f"""
WITH typed AS ({TYPED_RECORDS_SQL}), listings AS (SELECT * FROM typed WHERE reason IS NULL),
seen AS (SELECT SKU_ID, historical_price AS Price FROM sku_history UNION ALL SELECT SKU_ID, Price FROM listings),
usual AS (SELECT SKU_ID, quantile_disc(Price, 0.5) AS usual_price FROM seen GROUP BY SKU_ID)
SELECT l.batch_id, l.SKU_ID, l.raw_price AS price_text, l.Price, u.usual_price, l.Created
FROM listings l JOIN usual u ON u.SKU_ID = l.SKU_ID
WHERE l.Price > {SUSPECT_FACTOR} * CAST(u.usual_price AS BIGINT) OR CAST(l.Price AS BIGINT) * {SUSPECT_FACTOR} < u.usual_price
"""
