"""Incremental loads of the catalog: brands, SKUs, current prices, current
ratings and observation history.

Every load is a pure function from the stored table and a listing batch to
the whole table after the load.  A batch may hold several delivery batches
(``batch_id``); the result is the same as loading them one after another in
``batch_id`` order, computed in one set-based pass:

* a new brand or SKU is ranked by (first delivery batch, earliest time within
  it, key), which is exactly the order sequential loads would number them in;
* a current value is replaced only by an observation at least as new as the
  stored ``updated``, so after any number of batches it equals the greatest
  (Created, batch_id, Price, Ratings, Stars) observation when that one is not
  older than the stored row, and the stored row otherwise.

Winners are chosen with ``max``/``min`` over structs, which Spark aggregates
partially on the map side, so a SKU present in a large share of all rows
costs one partial row per task rather than one overloaded task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import couple_rating_nulls
from shelfwatch.operators.keys import absent, dense_rank_ids, lowest_id_per_key, max_id
from shelfwatch.operators.normalize import LISTINGS_CTE_SQL
from shelfwatch.schemas import LISTING_COLUMNS

# Order of the row a new SKU keeps: smallest first, NULLs lowest.
SKU_FIRST_ROW_ORDER = ("Created", "KeyWord", "Brand", "Product", "url", "img_url", "BaseSize", "source")
# Order of the observation that becomes current: largest wins, NULLs lowest.
CURRENT_ORDER = ("Created", "batch_id", "Price", "Ratings", "Stars")
# Order among the history rows one batch appends.
HISTORY_ORDER = ("created", "SKU_ID", "fk_sku_id", "historical_price", "historical_ratings",
                 "historical_stars")


def with_batch(listings: DataFrame) -> DataFrame:
    """Listings with a ``batch_id`` column; a batch without one is batch 0."""
    if "batch_id" in listings.columns:
        return listings
    return listings.withColumn("batch_id", F.lit(0).cast("bigint"))


# ---------------------------------------------------------------- membership

def anti_join_new_brands(listings: DataFrame, brand: DataFrame) -> DataFrame:
    """Listings whose brand label matches no stored brand exactly."""
    return listings.join(brand.select("Brand"), "Brand", "left_anti").select(*_cols(listings))


def anti_join_new_skus(listings: DataFrame, sku: DataFrame) -> DataFrame:
    """Listings whose SKU_ID matches no stored SKU exactly."""
    return listings.join(sku.select("SKU_ID"), "SKU_ID", "left_anti").select(*_cols(listings))


def _split(listings: DataFrame, current: DataFrame) -> DataFrame:
    known = current.select("SKU_ID").distinct().withColumn("_known", F.lit(True))
    return (listings.join(known, "SKU_ID", "left")
            .select(*_cols(listings),
                    F.when(F.col("_known"), F.lit("update")).otherwise(F.lit("insert")).alias("action")))


def split_price_changes(listings: DataFrame, prices: DataFrame) -> DataFrame:
    """Listings tagged ``update`` when the SKU has a stored price row, else ``insert``."""
    return _split(listings, prices)


def split_rating_changes(listings: DataFrame, ratings: DataFrame) -> DataFrame:
    """Listings tagged ``update`` when the SKU has a stored ratings row, else ``insert``."""
    return _split(listings, ratings)


def _cols(df: DataFrame) -> list[str]:
    return [c for c in LISTING_COLUMNS if c in df.columns] + [
        c for c in df.columns if c not in LISTING_COLUMNS]


# ------------------------------------------------------------------- brands

def _base(table: DataFrame, id_base: Column | int | None) -> Column:
    """Ids continue after ``id_base`` when given (a stored running maximum),
    otherwise after the table's largest id."""
    if id_base is None:
        return max_id(table)
    return id_base if isinstance(id_base, Column) else F.lit(int(id_base)).cast("bigint")


def new_brands(listings: DataFrame, brand: DataFrame, id_base: Column | int | None = None) -> DataFrame:
    """Brand rows to insert: names absent from the brand table, numbered after
    its maximum id by (first delivery batch, earliest Created in it, Brand)."""
    first = (with_batch(listings).groupBy("Brand")
             .agg(F.min(F.struct("batch_id", "Created")).alias("_f")))
    fresh = absent(first, brand, "Brand").select("Brand", "_f.batch_id", "_f.Created")
    return (dense_rank_ids(fresh, ["batch_id", "Created", "Brand"], base=_base(brand, id_base))
            .select("id", "Brand", "batch_id"))


def load_brands(listings: DataFrame, brand: DataFrame) -> DataFrame:
    """The whole brand table after adding the batch's unseen names."""
    return brand.select("id", "Brand").unionByName(new_brands(listings, brand).drop("batch_id"))


# --------------------------------------------------------------------- SKUs

def new_skus(listings: DataFrame, sku: DataFrame, brand_after: DataFrame,
             id_base: Column | int | None = None) -> DataFrame:
    """SKU rows to insert.  A new SKU keeps its first delivery batch's row
    with the smallest (Created, KeyWord, Brand, Product, url, img_url,
    BaseSize, source); ``fk_brand_id`` is the lowest id of that exact brand
    name in ``brand_after`` (the brand table once the batch's brands are in)."""
    first = (with_batch(listings).groupBy("SKU_ID")
             .agg(F.min(F.struct("batch_id", *SKU_FIRST_ROW_ORDER)).alias("_r")))
    first = absent(first, sku, "SKU_ID").select("SKU_ID", "_r.*")
    with_brand = first.join(lowest_id_per_key(brand_after, "Brand", alias="fk_brand_id"), "Brand", "left")
    ids = dense_rank_ids(with_brand, ["batch_id", "Created", "SKU_ID"], base=_base(sku, id_base))
    return ids.select("id", "fk_brand_id", "SKU_ID", "KeyWord", "Product", "url", "img_url",
                      "BaseSize", "source", "Created", "batch_id")


def load_skus(listings: DataFrame, sku: DataFrame, brand_after: DataFrame) -> DataFrame:
    """The whole SKU table after adding SKUs first seen in the batch; stored
    rows, duplicates included, are unchanged."""
    cols = ["id", "fk_brand_id", "SKU_ID", "KeyWord", "Product", "url", "img_url",
            "BaseSize", "source", "Created"]
    return sku.select(*cols).unionByName(new_skus(listings, sku, brand_after).select(*cols))


# ------------------------------------------------------- current-state tables

def batch_winners(listings: DataFrame) -> DataFrame:
    """Per SKU_ID: the observation that ends up current (``w``) and the first
    delivery batch with its earliest Created (``f``)."""
    return (with_batch(listings).groupBy("SKU_ID").agg(
        F.max(F.struct(*CURRENT_ORDER)).alias("w"),
        F.min(F.struct("batch_id", "Created")).alias("f")))


def sku_id_lookup(sku: DataFrame) -> DataFrame:
    """``SKU_ID`` to the lowest id of its SKU rows, as ``fk_sku_id``."""
    return lowest_id_per_key(sku, "SKU_ID", alias="fk_sku_id")


def state_values(name: str) -> dict[str, Column]:
    """The value columns of ``sku_prices`` or ``sku_ratings``, taken from a winner ``w``."""
    if name == "sku_prices":
        return {"Price": F.col("w.Price")}
    return {"Ratings": F.col("w.Ratings"), "Stars": couple_rating_nulls(F.col("w.Ratings"), F.col("w.Stars"))}


def _upsert(listings: DataFrame, current: DataFrame, sku_after: DataFrame,
            values: dict[str, object], winners: DataFrame | None = None,
            sku_ids: DataFrame | None = None,
            id_base: Column | int | None = None) -> tuple[DataFrame, DataFrame]:
    """Shared upsert: returns (updated stored rows, inserted rows)."""
    win = batch_winners(listings) if winners is None else winners
    value_names = list(values)
    stored = current.join(win, "SKU_ID", "left")
    take = F.col("w").isNotNull() & (F.col("w.Created") >= F.col("updated"))
    kept = stored.select(
        "id", "SKU_ID",
        *[F.when(take, values[v]).otherwise(F.col(v)).alias(v) for v in value_names],
        "created",
        F.when(take, F.col("w.Created")).otherwise(F.col("updated")).alias("updated"),
        "fk_sku_id",
    )
    fresh = (win.join(current.select("SKU_ID"), "SKU_ID", "left_anti")
             .join(sku_id_lookup(sku_after) if sku_ids is None else sku_ids, "SKU_ID", "left")
             .select("SKU_ID", *[values[v].alias(v) for v in value_names],
                     F.col("f.Created").alias("created"), F.col("w.Created").alias("updated"),
                     "fk_sku_id", F.col("f.batch_id").alias("batch_id")))
    inserted = (dense_rank_ids(fresh, ["batch_id", "created", "SKU_ID"], base=_base(current, id_base))
                .select("id", "SKU_ID", *value_names, "created", "updated", "fk_sku_id", "batch_id"))
    return kept, inserted


def price_changes(listings: DataFrame, prices: DataFrame, sku_after: DataFrame,
                  winners: DataFrame | None = None, sku_ids: DataFrame | None = None,
                  id_base: Column | int | None = None):
    """(stored price rows after the batch, inserted price rows).  ``winners``
    (:func:`batch_winners`) and ``sku_ids`` (:func:`sku_id_lookup`) may be
    passed in when several loads share them."""
    return _upsert(listings, prices, sku_after, state_values("sku_prices"), winners, sku_ids, id_base)


def rating_changes(listings: DataFrame, ratings: DataFrame, sku_after: DataFrame,
                   winners: DataFrame | None = None, sku_ids: DataFrame | None = None,
                   id_base: Column | int | None = None):
    """(stored ratings rows after the batch, inserted ratings rows).  A NULL
    review count overwrites the stored one and forces Stars to NULL."""
    return _upsert(listings, ratings, sku_after, state_values("sku_ratings"), winners, sku_ids, id_base)


def upsert_prices(listings: DataFrame, prices: DataFrame, sku_after: DataFrame,
                  winners: DataFrame | None = None, sku_ids: DataFrame | None = None,
                  id_base: Column | int | None = None) -> DataFrame:
    """The whole price table after the batch: a known SKU takes the winning
    price and time when that time is not older than its ``updated`` (even if
    the price is unchanged); an unknown SKU gets a new row; others stay."""
    kept, inserted = price_changes(listings, prices, sku_after, winners, sku_ids, id_base)
    return kept.unionByName(inserted.drop("batch_id"))


def upsert_ratings(listings: DataFrame, ratings: DataFrame, sku_after: DataFrame,
                   winners: DataFrame | None = None, sku_ids: DataFrame | None = None,
                   id_base: Column | int | None = None) -> DataFrame:
    """The whole ratings table after the batch, by the same rules as prices."""
    kept, inserted = rating_changes(listings, ratings, sku_after, winners, sku_ids, id_base)
    return kept.unionByName(inserted.drop("batch_id"))


# ------------------------------------------------------------ changed rows only
#
# A store that keeps only what each load changes also keeps why a row is as it
# is: ``won`` is the observation whose values it has and ``first`` the one that
# made it.  Comparing with these, not with times alone, gives the same values in
# whatever order deliveries, or parts of one, are loaded.  Rows that were there
# before the first load have neither.

def sku_changes(listings: DataFrame, sku: DataFrame, brand_after: DataFrame, id_base: Column | int) -> DataFrame:
    """SKU rows to write: new ones, and stored ones of which an earlier delivery
    turns up only now.  ``sku`` has the column ``first``."""
    rows = (with_batch(listings).groupBy("SKU_ID").agg(F.min(F.struct("batch_id", *SKU_FIRST_ROW_ORDER)).alias("_r"))
            .withColumn("Brand", F.col("_r.Brand"))
            .join(lowest_id_per_key(brand_after, "Brand", alias="_brand"), "Brand", "left").drop("Brand"))
    fields = ["_r.KeyWord", "_r.Product", "_r.url", "_r.img_url", "_r.BaseSize", "_r.source", "_r.Created"]
    earlier = (rows.join(sku.select("id", "SKU_ID", "first"), "SKU_ID").filter(F.col("_r") < F.col("first"))
               .select("id", F.col("_brand").alias("fk_brand_id"), "SKU_ID", *fields, F.col("_r").alias("first")))
    fresh = absent(rows, sku, "SKU_ID").select(
        F.col("_brand").alias("fk_brand_id"), "SKU_ID", *fields, F.col("_r").alias("first"), F.col("_r.batch_id").alias("_b"))
    numbered = dense_rank_ids(fresh, ["_b", "Created", "SKU_ID"], base=_base(sku, id_base))
    return earlier.unionByName(numbered.select(*earlier.columns))


def state_changes(current: DataFrame, winners: DataFrame, sku_ids: DataFrame, values: dict[str, Column],
                  id_base: Column | int) -> DataFrame:
    """Price or ratings rows to write: stored ones that a winner changes, and new
    ones.  ``current`` has the columns ``won`` and ``first``."""
    newer = F.when(F.col("won").isNull(), F.col("w.Created") >= F.col("updated")).otherwise(F.col("w") > F.col("won"))
    earlier = F.coalesce(F.col("f") < F.col("first"), F.lit(False))

    def pick(condition: Column, new: Column, old: str) -> Column:
        return F.when(condition, new).otherwise(F.col(old)).alias(old)

    changed = current.join(winners, "SKU_ID").filter(newer | earlier).select(
        "id", "SKU_ID", *[pick(newer, value, name) for name, value in values.items()],
        pick(earlier, F.col("f.Created"), "created"), pick(newer, F.col("w.Created"), "updated"), "fk_sku_id",
        pick(newer, F.col("w"), "won"), pick(earlier, F.col("f"), "first"))
    fresh = absent(winners, current, "SKU_ID").join(sku_ids, "SKU_ID", "left").select(
        "SKU_ID", *[value.alias(name) for name, value in values.items()], F.col("f.Created").alias("created"),
        F.col("w.Created").alias("updated"), "fk_sku_id", F.col("w").alias("won"), F.col("f").alias("first"),
        F.col("f.batch_id").alias("_b"))
    numbered = dense_rank_ids(fresh, ["_b", "created", "SKU_ID"], base=_base(current, id_base))
    return changed.unionByName(numbered.select(*changed.columns))


# ------------------------------------------------------------------ history

def new_history(listings: DataFrame, history: DataFrame, sku_after: DataFrame,
                sku_ids: DataFrame | None = None, id_base: Column | int | None = None) -> DataFrame:
    """History rows for every listing of the batch, repeats included, with
    ids after the stored maximum by (batch, created, then the other columns)."""
    rows = (with_batch(listings)
            .join(sku_id_lookup(sku_after) if sku_ids is None else sku_ids, "SKU_ID", "left")
            .select("batch_id", "SKU_ID", "fk_sku_id",
                    F.col("Price").alias("historical_price"),
                    F.col("Ratings").alias("historical_ratings"),
                    F.col("Stars").alias("historical_stars"),
                    F.col("Created").alias("created")))
    ids = dense_rank_ids(rows, ["batch_id", *HISTORY_ORDER], base=_base(history, id_base))
    return ids.select("id", "SKU_ID", "fk_sku_id", "historical_price", "historical_ratings",
                      "historical_stars", "created", "batch_id")


def append_history(listings: DataFrame, history: DataFrame, sku_after: DataFrame) -> DataFrame:
    """The whole history after appending the batch; grows by the batch size."""
    cols = ["id", "SKU_ID", "fk_sku_id", "historical_price", "historical_ratings",
            "historical_stars", "created"]
    return history.select(*cols).unionByName(new_history(listings, history, sku_after).select(*cols))


# ----------------------------------------------------------------- overview

CATALOG_VIEW_COLUMNS = (
    "sku_id", "SKU_ID", "fk_brand_id", "Brand", "KeyWord", "Product", "Created", "Price",
    "price_updated", "Ratings", "Stars", "ratings_updated", "history_rows",
)


def catalog_view(brand: DataFrame, sku: DataFrame, prices: DataFrame, ratings: DataFrame,
                 history: DataFrame) -> DataFrame:
    """One row per SKU_ID (its lowest-id SKU row) with brand name, first
    values, current price and rating with their ``updated`` times (NULL when
    absent) and the number of history rows for that SKU_ID."""
    first = (sku.groupBy("SKU_ID")
             .agg(F.min(F.struct("id", "fk_brand_id", "KeyWord", "Product", "Created")).alias("s"))
             .select("SKU_ID", F.col("s.id").alias("_sku_id"), "s.fk_brand_id", "s.KeyWord",
                     "s.Product", "s.Created"))
    names = brand.select(F.col("id").alias("fk_brand_id"), "Brand")
    price = (prices.groupBy(F.col("SKU_ID").alias("_kp"))
             .agg(F.min(F.struct("id", "Price", "updated")).alias("p"))
             .select("_kp", "p.Price", F.col("p.updated").alias("price_updated")))
    rating = (ratings.groupBy(F.col("SKU_ID").alias("_kr"))
              .agg(F.min(F.struct("id", "Ratings", "Stars", "updated")).alias("r"))
              .select("_kr", "r.Ratings", "r.Stars", F.col("r.updated").alias("ratings_updated")))
    counts = history.groupBy(F.col("SKU_ID").alias("_kh")).agg(F.count(F.lit(1)).alias("_n"))
    joined = (first.join(names, "fk_brand_id", "left")
              .join(price, F.col("SKU_ID") == F.col("_kp"), "left")
              .join(rating, F.col("SKU_ID") == F.col("_kr"), "left")
              .join(counts, F.col("SKU_ID") == F.col("_kh"), "left"))
    return (joined.select("_sku_id", *CATALOG_VIEW_COLUMNS[1:-1],
                          F.coalesce("_n", F.lit(0)).cast("bigint"))
            # sku_id and SKU_ID differ only in case, so name them by position.
            .toDF(*CATALOG_VIEW_COLUMNS))


# ------------------------------------------------------------ DuckDB oracles
#
# The loads of one batch (all valid listings of ``raw_listings``) stated in
# SQL over the stored tables; tests compare the Spark loads with them.

NEW_BRAND_LISTINGS_SQL = f"""{LISTINGS_CTE_SQL}
SELECT l.* FROM listings l WHERE NOT EXISTS (SELECT 1 FROM brand_catalog b WHERE b.Brand = l.Brand)
"""

NEW_SKU_LISTINGS_SQL = f"""{LISTINGS_CTE_SQL}
SELECT l.* FROM listings l WHERE NOT EXISTS (SELECT 1 FROM sku_catalog s WHERE s.SKU_ID = l.SKU_ID)
"""

PRICE_ACTIONS_SQL = f"""{LISTINGS_CTE_SQL}
SELECT l.*, CASE WHEN EXISTS (SELECT 1 FROM sku_prices p WHERE p.SKU_ID = l.SKU_ID)
                 THEN 'update' ELSE 'insert' END AS action
FROM listings l
"""

RATING_ACTIONS_SQL = f"""{LISTINGS_CTE_SQL}
SELECT l.*, CASE WHEN EXISTS (SELECT 1 FROM sku_ratings r WHERE r.SKU_ID = l.SKU_ID)
                 THEN 'update' ELSE 'insert' END AS action
FROM listings l
"""

_BRANDS_AFTER_CTE = """brands_after AS (
  SELECT id, Brand FROM brand_catalog
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM brand_catalog)
           + row_number() OVER (ORDER BY first_created, Brand) AS id, Brand
  FROM (SELECT Brand, min(Created) AS first_created FROM listings l
        WHERE NOT EXISTS (SELECT 1 FROM brand_catalog b WHERE b.Brand = l.Brand)
        GROUP BY Brand) nb)"""

_SKUS_AFTER_CTE = """skus_after AS (
  SELECT id, fk_brand_id, SKU_ID, KeyWord, Product, url, img_url, BaseSize, source, Created
  FROM sku_catalog
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM sku_catalog)
           + row_number() OVER (ORDER BY f.Created, f.SKU_ID) AS id,
         (SELECT min(b.id) FROM brands_after b WHERE b.Brand = f.Brand) AS fk_brand_id,
         f.SKU_ID, f.KeyWord, f.Product, f.url, f.img_url, f.BaseSize, f.source, f.Created
  FROM (SELECT * FROM (
          SELECT l.*, row_number() OVER (PARTITION BY SKU_ID ORDER BY Created, KeyWord, Brand,
                   Product, url, img_url, BaseSize NULLS FIRST, source) AS rn
          FROM listings l
          WHERE NOT EXISTS (SELECT 1 FROM sku_catalog s WHERE s.SKU_ID = l.SKU_ID)) x
        WHERE rn = 1) f)"""

_WINNERS_CTE = """winners AS (
  SELECT SKU_ID, Price, Ratings, Stars, Created, first_created FROM (
    SELECT l.*, min(Created) OVER (PARTITION BY SKU_ID) AS first_created,
           row_number() OVER (PARTITION BY SKU_ID ORDER BY Created DESC, Price DESC,
                              Ratings DESC NULLS LAST, Stars DESC NULLS LAST) AS rn
    FROM listings l) x
  WHERE rn = 1)"""

BRANDS_AFTER_LOAD_SQL = f"{LISTINGS_CTE_SQL}, {_BRANDS_AFTER_CTE} SELECT * FROM brands_after"

SKUS_AFTER_LOAD_SQL = f"{LISTINGS_CTE_SQL}, {_BRANDS_AFTER_CTE}, {_SKUS_AFTER_CTE} SELECT * FROM skus_after"

PRICES_AFTER_LOAD_SQL = f"""{LISTINGS_CTE_SQL}, {_BRANDS_AFTER_CTE}, {_SKUS_AFTER_CTE}, {_WINNERS_CTE}
SELECT p.id, p.SKU_ID,
       CASE WHEN w.SKU_ID IS NOT NULL AND w.Created >= p.updated THEN w.Price ELSE p.Price END AS Price,
       p.created,
       CASE WHEN w.SKU_ID IS NOT NULL AND w.Created >= p.updated THEN w.Created ELSE p.updated END AS updated,
       p.fk_sku_id
FROM sku_prices p LEFT JOIN winners w ON w.SKU_ID = p.SKU_ID
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM sku_prices)
         + row_number() OVER (ORDER BY w.first_created, w.SKU_ID) AS id,
       w.SKU_ID, w.Price, w.first_created AS created, w.Created AS updated,
       (SELECT min(s.id) FROM skus_after s WHERE s.SKU_ID = w.SKU_ID) AS fk_sku_id
FROM winners w WHERE NOT EXISTS (SELECT 1 FROM sku_prices p WHERE p.SKU_ID = w.SKU_ID)
"""

RATINGS_AFTER_LOAD_SQL = f"""{LISTINGS_CTE_SQL}, {_BRANDS_AFTER_CTE}, {_SKUS_AFTER_CTE}, {_WINNERS_CTE}
SELECT r.id, r.SKU_ID,
       CASE WHEN w.SKU_ID IS NOT NULL AND w.Created >= r.updated THEN w.Ratings ELSE r.Ratings END AS Ratings,
       CASE WHEN w.SKU_ID IS NOT NULL AND w.Created >= r.updated
            THEN CASE WHEN w.Ratings IS NOT NULL THEN w.Stars END ELSE r.Stars END AS Stars,
       r.created,
       CASE WHEN w.SKU_ID IS NOT NULL AND w.Created >= r.updated THEN w.Created ELSE r.updated END AS updated,
       r.fk_sku_id
FROM sku_ratings r LEFT JOIN winners w ON w.SKU_ID = r.SKU_ID
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM sku_ratings)
         + row_number() OVER (ORDER BY w.first_created, w.SKU_ID) AS id,
       w.SKU_ID, w.Ratings, CASE WHEN w.Ratings IS NOT NULL THEN w.Stars END AS Stars,
       w.first_created AS created, w.Created AS updated,
       (SELECT min(s.id) FROM skus_after s WHERE s.SKU_ID = w.SKU_ID) AS fk_sku_id
FROM winners w WHERE NOT EXISTS (SELECT 1 FROM sku_ratings r WHERE r.SKU_ID = w.SKU_ID)
"""

HISTORY_AFTER_LOAD_SQL = f"""{LISTINGS_CTE_SQL}, {_BRANDS_AFTER_CTE}, {_SKUS_AFTER_CTE}
SELECT id, SKU_ID, fk_sku_id, historical_price, historical_ratings, historical_stars, created
FROM sku_history
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM sku_history)
         + row_number() OVER (ORDER BY created, SKU_ID, fk_sku_id, historical_price,
                              historical_ratings NULLS FIRST, historical_stars NULLS FIRST) AS id,
       SKU_ID, fk_sku_id, historical_price, historical_ratings, historical_stars, created
FROM (SELECT l.SKU_ID, (SELECT min(s.id) FROM skus_after s WHERE s.SKU_ID = l.SKU_ID) AS fk_sku_id,
             l.Price AS historical_price, l.Ratings AS historical_ratings,
             l.Stars AS historical_stars, l.Created AS created
      FROM listings l) n
"""
