"""Merging brands and SKUs that the catalog stores more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.schemas import CATALOG_TABLES


def brand_name(brand: Column | str) -> Column:
    """A brand label without the white space around it, no-break spaces and line breaks included."""
    return F.regexp_replace(brand, r"(?U)^\s+|\s+\z", "")


def _merge(table: DataFrame, name: Column) -> tuple[DataFrame, DataFrame]:
    """Rows with the lowest id of each ``name``, and ``(merged, kept)`` ids of the others."""
    row = F.struct("id", *[c for c in table.columns if c != "id"])
    groups = table.groupBy(name.alias("_name")).agg(F.min(row).alias("row"))
    ids = (table.select(F.col("id").alias("merged"), name.alias("_name"))
           .join(groups.select("_name", F.col("row.id").alias("kept")), "_name")
           .filter("merged != kept").select("merged", "kept"))
    return groups.select("row.*").select(*table.columns), ids


def _repoint(table: DataFrame, reference: str, ids: DataFrame) -> DataFrame:
    """``table`` with references to merged rows replaced; only merged ids take part in the join."""
    return (table.join(ids, table[reference] == ids["merged"], "left")
            .withColumn(reference, F.coalesce("kept", reference)).select(*table.columns))


def _latest_row(table: DataFrame, sku: DataFrame) -> DataFrame:
    """The row updated last, then with the highest id, of each SKU; rows that refer to none stay."""
    known = sku.select(F.col("id").alias("fk_sku_id"))
    order = F.struct("updated", "id", *[c for c in table.columns if c not in ("updated", "id")])
    latest = table.join(known, "fk_sku_id", "left_semi").groupBy("fk_sku_id").agg(F.max(order).alias("row"))
    return latest.select("row.*").select(*table.columns).unionByName(
        table.join(known, "fk_sku_id", "left_anti").select(*table.columns))


def repaired_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five catalog tables with each brand and SKU once.

    Brands are equal by :func:`brand_name`, SKUs by their exact SKU_ID.  The row
    with the lowest id stays and takes over all references.  A SKU keeps one
    price and one ratings row, the latest; history keeps every row.
    """
    tables = {name: tables[name].select(*schema.names) for name, schema in CATALOG_TABLES.items()}
    brand, brand_ids = _merge(tables["brand_catalog"], brand_name("Brand"))
    sku, sku_ids = _merge(tables["sku_catalog"], F.col("SKU_ID"))
    moved = {name: _repoint(tables[name], "fk_sku_id", sku_ids) for name in ("sku_prices", "sku_ratings", "sku_history")}
    return {"brand_catalog": brand, "sku_catalog": _repoint(sku, "fk_brand_id", brand_ids),
            "sku_prices": _latest_row(moved["sku_prices"], sku), "sku_ratings": _latest_row(moved["sku_ratings"], sku),
            "sku_history": moved["sku_history"]}


def repair_summary(before: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per SKU of the repaired ``tables`` with its brand, current values,
    history rows and ``merged_rows``, its rows in ``before``, the SKU table as it was."""
    merged = before.groupBy("SKU_ID").agg(F.count(F.lit(1)).alias("merged_rows"))
    seen = tables["sku_history"].groupBy(F.col("fk_sku_id").alias("id")).agg(F.count(F.lit(1)).alias("history_rows"))
    return (tables["sku_catalog"].select("id", "SKU_ID", "fk_brand_id", "KeyWord", "Product").join(merged, "SKU_ID")
            .join(tables["brand_catalog"].select(F.col("id").alias("fk_brand_id"), "Brand"), "fk_brand_id", "left")
            .join(tables["sku_prices"].select(F.col("fk_sku_id").alias("id"), "Price"), "id", "left")
            .join(tables["sku_ratings"].select(F.col("fk_sku_id").alias("id"), "Ratings", "Stars"), "id", "left")
            .join(seen, "id", "left")
            .select("id", "SKU_ID", "fk_brand_id", "Brand", "KeyWord", "Product", "merged_rows", "Price", "Ratings",
                    "Stars", F.coalesce("history_rows", F.lit(0).cast("bigint")).alias("history_rows")))


# DuckDB oracle of the summary.
REPAIRED_SKUS_SQL = r"""
WITH b AS (SELECT *, min(id) OVER (PARTITION BY regexp_replace(Brand, '^[\s\p{Z}\x0b\x{85}]+|[\s\p{Z}\x0b\x{85}]+$', '', 'g')) AS kept FROM brand_catalog),
s AS (SELECT *, min(id) OVER (PARTITION BY SKU_ID) AS kept, count(*) OVER (PARTITION BY SKU_ID) AS merged_rows FROM sku_catalog),
p AS (SELECT s.kept, arg_max(Price, (updated, p.id)) AS Price FROM sku_prices p JOIN s ON s.id = p.fk_sku_id GROUP BY 1),
r AS (SELECT s.kept, max((updated, r.id, Ratings, Stars)) AS m FROM sku_ratings r JOIN s ON s.id = r.fk_sku_id GROUP BY 1),
h AS (SELECT s.kept, count(*) AS n FROM sku_history h JOIN s ON s.id = h.fk_sku_id GROUP BY 1)
SELECT s.id, s.SKU_ID, coalesce(b.kept, s.fk_brand_id) AS fk_brand_id, k.Brand, s.KeyWord, s.Product, s.merged_rows, p.Price,
       m[3] AS Ratings, m[4] AS Stars, coalesce(h.n, 0) AS history_rows
FROM s LEFT JOIN b ON b.id = s.fk_brand_id LEFT JOIN brand_catalog k ON k.id = b.kept
LEFT JOIN p ON p.kept = s.id LEFT JOIN r ON r.kept = s.id LEFT JOIN h ON h.kept = s.id
WHERE s.id = s.kept
"""
