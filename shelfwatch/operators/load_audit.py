"""What each delivery batch did, or will do, to the stored catalog.

The state that a batch meets is the latest of the stored row and the winners of
all earlier batches, because an older winner never replaces a newer one.  So all
batches are judged in one pass over the winners, one row per SKU and batch,
instead of being loaded one after another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions import couple_rating_nulls
from shelfwatch.operators.keys import absent
from shelfwatch.operators.normalize import TYPED_RECORDS_SQL, type_records

ALERT_PERCENT = 10


def _winners(listings: DataFrame) -> DataFrame:
    """The observation of each SKU that a batch may make current, ``won``."""
    won = F.max(F.struct("Created", "Price", "Ratings", "Stars"))
    return listings.groupBy("SKU_ID", "batch_id").agg(won.alias("won"))


def _met(winners: DataFrame, stored: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Winners with ``old``: the time and ``values`` of the current row that each meets, NULL if there is none.

    ``values`` says how the current table keeps a winner.  Of several stored
    rows of a SKU the one with the lowest id counts.
    """
    kept = stored.groupBy("SKU_ID").agg(F.min(F.struct("id", "updated", *values)).alias("kept"))
    first = kept.select("SKU_ID", F.lit(None).cast("bigint").alias("batch_id"), F.lit(None).cast(winners.schema["won"].dataType).alias("won"),
                        F.struct(F.col("kept.updated").alias("at"), F.lit(None).cast("bigint").alias("batch_id"),
                                 *[F.col(f"kept.{v}").alias(v) for v in values]).alias("state"))
    later = winners.select("SKU_ID", "batch_id", "won", F.struct(
        F.col("won.Created").alias("at"), "batch_id", *[c.alias(v) for v, c in values.items()]).alias("state"))
    before = Window.partitionBy("SKU_ID").orderBy(F.col("batch_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return (first.unionByName(later).withColumn("old", F.max("state").over(before))
            .filter("won is not null").drop("state"))


def load_price_alerts(raw: DataFrame, prices: DataFrame, percent: float = ALERT_PERCENT) -> DataFrame:
    """SKUs whose current price a delivery batch moves by more than ``percent``,
    with the price before and after; batches count in ``batch_id`` order."""
    listings = type_records(raw).filter("reason is null")
    met = _met(_winners(listings), prices, {"Price": F.col("won.Price")}).filter(F.col("won.Created") >= F.col("old.at"))
    old, new = F.col("old.Price").cast("bigint"), F.col("won.Price").cast("bigint")
    return met.filter(F.abs(new - old) * 100 > F.abs(old) * F.lit(percent)).select(
        "batch_id", "SKU_ID", F.col("old.Price").alias("old_price"), F.col("won.Price").alias("new_price"),
        (F.try_divide((new - old).cast("double"), old) * 100.0).alias("change_pct"),
        F.col("old.at").alias("old_updated"), F.col("won.Created").alias("observed_at"))


def load_report(raw: DataFrame, brand: DataFrame, sku: DataFrame, prices: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per delivery batch, loaded in ``batch_id`` order: its records, those
    rejected, the brands, SKUs and prices it adds, the prices and ratings it
    changes, and the SKUs for which it comes too late."""
    typed = type_records(raw)
    listings = typed.filter("reason is null")
    records = typed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("records"), F.count("reason").alias("rejected"))

    def added(stored: DataFrame, key: str, name: str) -> DataFrame:
        first = listings.groupBy(key).agg(F.min("batch_id").alias("batch_id"))
        return absent(first, stored, key).groupBy("batch_id").agg(F.count(F.lit(1)).alias(name))

    winners = _winners(listings)
    in_time = F.col("won.Created") >= F.col("old.at")
    price_steps = _met(winners, prices, {"Price": F.col("won.Price")}).groupBy("batch_id").agg(
        F.count_if(F.col("old").isNull()).alias("new_prices"),
        F.count_if(in_time & (F.col("won.Price") != F.col("old.Price"))).alias("changed_prices"),
        F.count_if(~in_time).alias("late_skus"))
    kept = {"Ratings": F.col("won.Ratings"), "Stars": couple_rating_nulls(F.col("won.Ratings"), F.col("won.Stars"))}
    other = ~F.struct(*kept.values()).eqNullSafe(F.struct("old.Ratings", "old.Stars"))
    rating_steps = _met(winners, ratings, kept).groupBy("batch_id").agg(F.count_if(in_time & other).alias("changed_ratings"))
    parts = (added(brand, "Brand", "new_brands"), added(sku, "SKU_ID", "new_skus"), price_steps, rating_steps)
    report = records
    for part in parts:
        report = report.join(part, "batch_id", "left")
    counts = ("records", "rejected", "new_brands", "new_skus", "new_prices", "changed_prices", "changed_ratings", "late_skus")
    return report.select("batch_id", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts])


# ------------------------------------------------------------ DuckDB oracles
#
# Each winner looks up the state it meets by itself.

_STEPS_SQL = f"""
WITH typed AS ({TYPED_RECORDS_SQL}), listings AS (SELECT * FROM typed WHERE reason IS NULL),
won AS (SELECT * FROM listings QUALIFY row_number() OVER (
          PARTITION BY SKU_ID, batch_id
          ORDER BY Created DESC, Price DESC, Ratings DESC NULLS LAST, Stars DESC NULLS LAST) = 1),
kept AS (SELECT batch_id, SKU_ID, Created AS t, Price, Ratings, CASE WHEN Ratings IS NOT NULL THEN Stars END AS Stars FROM won),
price_rows AS (SELECT -1 AS batch_id, SKU_ID, arg_min(updated, id) AS t, arg_min(Price, id) AS Price FROM sku_prices GROUP BY SKU_ID
               UNION ALL SELECT batch_id, SKU_ID, t, Price FROM kept),
price_steps AS (SELECT k.batch_id, k.SKU_ID, k.t, k.Price, o.t AS old_t, o.Price AS old_price
                FROM kept k LEFT JOIN price_rows o ON o.SKU_ID = k.SKU_ID AND o.batch_id < k.batch_id
                QUALIFY row_number() OVER (PARTITION BY k.SKU_ID, k.batch_id ORDER BY o.t DESC NULLS LAST, o.batch_id DESC) = 1)"""

PRICE_ALERTS_SQL = f"""{_STEPS_SQL}
SELECT batch_id, SKU_ID, old_price, Price AS new_price, CAST(Price - old_price AS DOUBLE) / NULLIF(old_price, 0) * 100 AS change_pct,
       old_t AS old_updated, t AS observed_at
FROM price_steps WHERE t >= old_t AND abs(CAST(Price AS BIGINT) - old_price) * 100 > {ALERT_PERCENT} * CAST(old_price AS BIGINT)
"""

LOAD_REPORT_SQL = f"""{_STEPS_SQL},
rating_rows AS (SELECT -1 AS batch_id, SKU_ID, updated AS t, Ratings, Stars FROM sku_ratings
                QUALIFY row_number() OVER (PARTITION BY SKU_ID ORDER BY id) = 1
                UNION ALL SELECT batch_id, SKU_ID, t, Ratings, Stars FROM kept),
rating_steps AS (SELECT k.*, o.t AS old_t, o.Ratings AS old_ratings, o.Stars AS old_stars
                 FROM kept k LEFT JOIN rating_rows o ON o.SKU_ID = k.SKU_ID AND o.batch_id < k.batch_id
                 QUALIFY row_number() OVER (PARTITION BY k.SKU_ID, k.batch_id ORDER BY o.t DESC NULLS LAST, o.batch_id DESC) = 1),
first_brand AS (SELECT Brand, min(batch_id) AS batch_id FROM listings WHERE Brand NOT IN (SELECT Brand FROM brand_catalog) GROUP BY 1),
first_sku AS (SELECT SKU_ID, min(batch_id) AS batch_id FROM listings WHERE SKU_ID NOT IN (SELECT SKU_ID FROM sku_catalog) GROUP BY 1)
SELECT b.batch_id, count(*) AS records, count(reason) AS rejected,
       (SELECT count(*) FROM first_brand f WHERE f.batch_id = b.batch_id) AS new_brands,
       (SELECT count(*) FROM first_sku f WHERE f.batch_id = b.batch_id) AS new_skus,
       (SELECT count(*) FROM price_steps s WHERE s.batch_id = b.batch_id AND old_t IS NULL) AS new_prices,
       (SELECT count(*) FROM price_steps s WHERE s.batch_id = b.batch_id AND t >= old_t AND s.Price <> old_price) AS changed_prices,
       (SELECT count(*) FROM rating_steps s WHERE s.batch_id = b.batch_id AND t >= old_t
          AND (s.Ratings IS DISTINCT FROM old_ratings OR s.Stars IS DISTINCT FROM old_stars)) AS changed_ratings,
       (SELECT count(*) FROM price_steps s WHERE s.batch_id = b.batch_id AND t < old_t) AS late_skus
FROM typed b GROUP BY b.batch_id
"""
