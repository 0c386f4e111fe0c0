"""Schemas of the raw records, typed listings and the stored catalog.

Column names follow the catalog's own spelling (``KeyWord``, ``SKU_ID``,
``Create`` for raw snapshot text, ``Created`` once typed).  Surrogate ids are
64-bit and times are zone-less (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve keys of a raw listing record, in delivery order.
RAW_FIELDS = (
    "KeyWord", "Brand", "SKU_ID", "Product", "Price", "Ratings", "Stars",
    "Create", "url", "img_url", "BaseSize", "source",
)

RAW_RECORD = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_FIELDS])

# Raw records as delivered: the delivery batch plus twelve text fields.
RAW_LISTINGS = T.StructType(
    [T.StructField("batch_id", T.LongType(), False)] + list(RAW_RECORD.fields)
)

# The 13 typed listing columns, in their canonical order.
LISTING_COLUMNS = (
    "KeyWord", "SKU_ID", "Brand", "Product", "Price", "Ratings", "Stars",
    "YearMonth", "Created", "url", "img_url", "BaseSize", "source",
)

LISTINGS = T.StructType([
    T.StructField("KeyWord", T.StringType(), False),
    T.StructField("SKU_ID", T.StringType(), False),
    T.StructField("Brand", T.StringType(), False),
    T.StructField("Product", T.StringType(), False),
    T.StructField("Price", T.IntegerType(), False),
    T.StructField("Ratings", T.IntegerType(), True),
    T.StructField("Stars", T.StringType(), True),
    T.StructField("YearMonth", T.StringType(), False),
    T.StructField("Created", T.TimestampNTZType(), False),
    T.StructField("url", T.StringType(), False),
    T.StructField("img_url", T.StringType(), False),
    T.StructField("BaseSize", T.StringType(), True),
    T.StructField("source", T.StringType(), False),
])

RESULT_PAGES = T.StructType([
    T.StructField("page_id", T.LongType(), False),
    T.StructField("KeyWord", T.StringType(), False),
    T.StructField("brand_index", T.IntegerType(), False),
    T.StructField("fetched_at", T.TimestampNTZType(), False),
    T.StructField("html", T.StringType(), True),
])

BRAND = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("Brand", T.StringType(), False),
])

SKU = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("fk_brand_id", T.LongType(), False),
    T.StructField("SKU_ID", T.StringType(), False),
    T.StructField("KeyWord", T.StringType(), False),
    T.StructField("Product", T.StringType(), False),
    T.StructField("url", T.StringType(), False),
    T.StructField("img_url", T.StringType(), False),
    T.StructField("BaseSize", T.StringType(), True),
    T.StructField("source", T.StringType(), False),
    T.StructField("Created", T.TimestampNTZType(), False),
])

PRICES = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("SKU_ID", T.StringType(), False),
    T.StructField("Price", T.IntegerType(), False),
    T.StructField("created", T.TimestampNTZType(), False),
    T.StructField("updated", T.TimestampNTZType(), False),
    T.StructField("fk_sku_id", T.LongType(), False),
])

RATINGS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("SKU_ID", T.StringType(), False),
    T.StructField("Ratings", T.IntegerType(), True),
    T.StructField("Stars", T.StringType(), True),
    T.StructField("created", T.TimestampNTZType(), False),
    T.StructField("updated", T.TimestampNTZType(), False),
    T.StructField("fk_sku_id", T.LongType(), False),
])

HISTORY = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("SKU_ID", T.StringType(), False),
    T.StructField("fk_sku_id", T.LongType(), False),
    T.StructField("historical_price", T.IntegerType(), False),
    T.StructField("historical_ratings", T.IntegerType(), True),
    T.StructField("historical_stars", T.StringType(), True),
    T.StructField("created", T.TimestampNTZType(), False),
])

MARKET_SHARE = T.StructType([
    T.StructField("KeyWord", T.StringType(), True),
    T.StructField("SKU_ID", T.StringType(), True),
    T.StructField("Product", T.StringType(), True),
    T.StructField("Ratings", T.IntegerType(), True),
    T.StructField("Price", T.IntegerType(), True),
    T.StructField("RevenueIndex", T.LongType(), True),
    T.StructField("TotalRevenue", T.LongType(), True),
    T.StructField("Proportion", T.DoubleType(), True),
    T.StructField("Created", T.TimestampNTZType(), True),
])

# Stored catalog tables by the names used in a table folder.
CATALOG_TABLES = {
    "brand_catalog": BRAND,
    "sku_catalog": SKU,
    "sku_prices": PRICES,
    "sku_ratings": RATINGS,
    "sku_history": HISTORY,
}

TABLE_SCHEMAS = dict(CATALOG_TABLES, raw_listings=RAW_LISTINGS, result_pages=RESULT_PAGES)
