"""What was captured of each keyword's brands, and when products were missing from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.extract import BRAND_NOT_FOUND, dedupe_page_captures, parse_pages
from shelfwatch.operators.normalize import LISTINGS_CTE_SQL
from shelfwatch.operators.repair import brand_name

#: Captures in a row that a SKU must miss to count as unavailable.
MISSES = 3


def availability_gaps(listings: DataFrame, misses: int = MISSES) -> DataFrame:
    """Every time a SKU was missing from at least ``misses`` captures in a row of
    a brand it had been listed under.

    A brand's captures are numbered in time order.  The numbers of two captures
    that have the SKU tell how many lie between them, so missed captures are
    counted without a row for each.  A SKU counts as present if any brand of the
    keyword lists it at that time.
    """
    seen = listings.select(F.lower(brand_name("KeyWord")).alias("KeyWord"), brand_name("Brand").alias("Brand"),
                           "SKU_ID", "Created").distinct()
    branded = seen.filter(F.col("Brand") != BRAND_NOT_FOUND)
    brand = Window.partitionBy("KeyWord", "Brand")
    captures = (branded.select("KeyWord", "Brand", "Created").distinct()
                .select("*", F.row_number().over(brand.orderBy("Created")).alias("_number"),
                        F.lead("Created").over(brand.orderBy("Created")).alias("_following"),
                        F.count(F.lit(1)).over(brand).alias("_captures")))
    members = branded.groupBy("KeyWord", "Brand", "SKU_ID").agg(F.min("Created").alias("_first"))
    present = (seen.select("KeyWord", "SKU_ID", "Created").distinct().join(members, ["KeyWord", "SKU_ID"])
               .filter(F.col("Created") >= F.col("_first")).join(captures, ["KeyWord", "Brand", "Created"]))
    order = Window.partitionBy("KeyWord", "Brand", "SKU_ID").orderBy("_number")
    upto = F.coalesce(F.lead("_number").over(order), F.col("_captures") + 1)
    return (present.select("KeyWord", "Brand", "SKU_ID", F.col("_following").alias("missing_from"),
                           F.lead("Created").over(order).alias("returned_at"),
                           (upto - F.col("_number") - 1).cast("bigint").alias("missed"))
            .filter(F.col("missed") >= max(1, misses)))


def capture_coverage(pages: DataFrame) -> DataFrame:
    """For every brand that a keyword's pages offer as a filter: how often it was
    captured, how often to the last page, and when it was last complete and last
    offered.  A capture stored under several page ids counts once."""
    copies = dedupe_page_captures(pages).filter("duplicate").select("page_id", F.lit(True).alias("_copy"))
    parsed = (parse_pages(pages.select("page_id", "KeyWord", "brand_index", "fetched_at", "html"))
              .select("page_id", "KeyWord", "fetched_at", "complete",
                      F.transform("brand_labels", brand_name).alias("_labels"), "brand_index")
              .join(copies, "page_id", "left").filter("_copy is null"))
    offered = parsed.select("KeyWord", "fetched_at", "complete", F.get("_labels", F.col("brand_index")).alias("_ticked"),
                            F.explode(F.array_distinct("_labels")).alias("Brand"))
    ticked = F.col("_ticked") == F.col("Brand")
    whole = ticked & F.col("complete")
    return offered.groupBy("KeyWord", "Brand").agg(
        F.count_if(ticked).alias("captures"), F.count_if(whole).alias("complete_captures"),
        F.max(F.when(whole, F.col("fetched_at"))).alias("last_complete"), F.max("fetched_at").alias("last_offered"))


# DuckDB oracle for the default number of misses: each missed capture has a row.
_TRIMMED = r"regexp_replace({}, '^[\s\p{{Z}}\x0b\x{{85}}]+|[\s\p{{Z}}\x0b\x{{85}}]+$', '', 'g')"
AVAILABILITY_GAPS_SQL = f"""{LISTINGS_CTE_SQL},
l AS (SELECT DISTINCT lower({_TRIMMED.format("KeyWord")}) AS k, {_TRIMMED.format("Brand")} AS b, SKU_ID AS s, Created AS t FROM listings),
c AS (SELECT *, row_number() OVER (PARTITION BY k, b ORDER BY t) AS n FROM (SELECT DISTINCT k, b, t FROM l WHERE b <> '{BRAND_NOT_FOUND}')),
m AS (SELECT k, b, s, min(t) AS t0 FROM l WHERE b <> '{BRAND_NOT_FOUND}' GROUP BY ALL),
x AS (SELECT m.k, m.b, m.s, c.t, c.n FROM m JOIN c ON c.k = m.k AND c.b = m.b AND c.t > m.t0
      WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.k = m.k AND l.t = c.t AND l.s = m.s)),
g AS (SELECT *, n - row_number() OVER (PARTITION BY k, b, s ORDER BY n) AS series FROM x),
r AS (SELECT k, b, s, min(t) AS missing_from, max(n) AS last, count(*) AS missed FROM g GROUP BY k, b, s, series HAVING count(*) >= {MISSES})
SELECT r.k AS KeyWord, r.b AS Brand, r.s AS SKU_ID, missing_from, c.t AS returned_at, missed
FROM r LEFT JOIN c ON c.k = r.k AND c.b = r.b AND c.n = r.last + 1
"""
