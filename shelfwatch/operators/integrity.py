"""Key and reference checks over the stored catalog.

Each check is one aggregate (a count over an anti or inner join, or a
difference of counts); the nine results are unioned into a single table with
one row per check, so every check appears even when it finds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKS = (
    "sku_dup_business_key", "brand_dup_name", "sku_missing_brand", "price_missing_sku",
    "rating_missing_sku", "history_missing_sku", "sku_without_price", "sku_without_rating",
    "price_sku_id_mismatch",
)


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
        F.lit(name).alias("check"), "violations")


def _surplus(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.agg((F.count(F.lit(1)) - F.count_distinct(key)).cast("bigint").alias("violations")).select(
        F.lit(name).alias("check"), "violations")


def catalog_integrity_check(brand: DataFrame, sku: DataFrame, prices: DataFrame,
                            ratings: DataFrame, history: DataFrame) -> DataFrame:
    """One row per check with its number of violations:

    * ``sku_dup_business_key``: surplus SKU rows per repeated SKU_ID;
    * ``brand_dup_name``: surplus brand rows per repeated name;
    * ``sku_missing_brand``: SKU rows whose brand id has no brand row;
    * ``price_missing_sku``, ``rating_missing_sku``, ``history_missing_sku``:
      rows whose SKU id has no SKU row;
    * ``sku_without_price``, ``sku_without_rating``: SKU rows no price or
      rating row refers to;
    * ``price_sku_id_mismatch``: price rows whose SKU_ID differs from that of
      the SKU row they refer to.
    """
    sku_ids = sku.select(F.col("id").alias("fk_sku_id")).distinct()
    brand_ids = brand.select(F.col("id").alias("fk_brand_id")).distinct()
    parts = [
        _surplus(sku, "SKU_ID", "sku_dup_business_key"),
        _surplus(brand, "Brand", "brand_dup_name"),
        _count(sku.join(brand_ids, "fk_brand_id", "left_anti"), "sku_missing_brand"),
        _count(prices.join(sku_ids, "fk_sku_id", "left_anti"), "price_missing_sku"),
        _count(ratings.join(sku_ids, "fk_sku_id", "left_anti"), "rating_missing_sku"),
        _count(history.select("fk_sku_id").join(sku_ids, "fk_sku_id", "left_anti"), "history_missing_sku"),
        _count(sku.select(F.col("id").alias("fk_sku_id"))
               .join(prices.select("fk_sku_id"), "fk_sku_id", "left_anti"), "sku_without_price"),
        _count(sku.select(F.col("id").alias("fk_sku_id"))
               .join(ratings.select("fk_sku_id"), "fk_sku_id", "left_anti"), "sku_without_rating"),
        _count(prices.select("fk_sku_id", F.col("SKU_ID").alias("_price_sku"))
               .join(sku.select(F.col("id").alias("fk_sku_id"), "SKU_ID"), "fk_sku_id")
               .filter(F.col("_price_sku") != F.col("SKU_ID")), "price_sku_id_mismatch"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB oracle: the nine checks in SQL over the stored tables.
INTEGRITY_CHECKS_SQL = """
SELECT 'sku_dup_business_key' AS "check", count(*) - count(DISTINCT SKU_ID) AS violations FROM sku_catalog
UNION ALL SELECT 'brand_dup_name', count(*) - count(DISTINCT Brand) FROM brand_catalog
UNION ALL SELECT 'sku_missing_brand', count(*) FROM sku_catalog s
  WHERE NOT EXISTS (SELECT 1 FROM brand_catalog b WHERE b.id = s.fk_brand_id)
UNION ALL SELECT 'price_missing_sku', count(*) FROM sku_prices p
  WHERE NOT EXISTS (SELECT 1 FROM sku_catalog s WHERE s.id = p.fk_sku_id)
UNION ALL SELECT 'rating_missing_sku', count(*) FROM sku_ratings r
  WHERE NOT EXISTS (SELECT 1 FROM sku_catalog s WHERE s.id = r.fk_sku_id)
UNION ALL SELECT 'history_missing_sku', count(*) FROM sku_history h
  WHERE NOT EXISTS (SELECT 1 FROM sku_catalog s WHERE s.id = h.fk_sku_id)
UNION ALL SELECT 'sku_without_price', count(*) FROM sku_catalog s
  WHERE NOT EXISTS (SELECT 1 FROM sku_prices p WHERE p.fk_sku_id = s.id)
UNION ALL SELECT 'sku_without_rating', count(*) FROM sku_catalog s
  WHERE NOT EXISTS (SELECT 1 FROM sku_ratings r WHERE r.fk_sku_id = s.id)
UNION ALL SELECT 'price_sku_id_mismatch', count(*) FROM sku_prices p JOIN sku_catalog s ON s.id = p.fk_sku_id
  WHERE s.SKU_ID <> p.SKU_ID
"""
