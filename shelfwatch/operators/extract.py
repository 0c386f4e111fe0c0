"""Listing extraction from stored result pages.

The card pass (:mod:`shelfwatch.operators.html_cards`) selects raw text and
attributes per card inside ``mapInArrow``; this module turns that into the
listing fields with column expressions.  One page row carries its cards as an
array, so per-page counts use array functions and need no shuffle, and
``inline`` turns the array into one row per card.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions import edge_trim, format_snapshot_time
from shelfwatch.operators import html_cards
from shelfwatch.operators.html_cards import PAGE_FIELDS_SCHEMA, card_pass
from shelfwatch.sources.tables import spread

# The card pass needs only the standard library and pyarrow, so it is shipped
# to the Python workers with each task instead of requiring this package to be
# installed on every executor.
cloudpickle.register_pickle_by_value(html_cards)

# Site origin that relative product links are resolved against.
DEFAULT_BASE_URL = "https://www.shop.example.test"
# Label used when a page has no brand filter or no label at the ticked index.
BRAND_NOT_FOUND = "Not Found"
# Provenance written on every extracted record.
SOURCE = "scrapping"

# Reading a page takes far longer than moving it, so pages are spread over a few
# tasks for each core: with hardly more tasks than cores, most cores would wait for the last.
TASKS_PER_CORE = 4

_REVIEW_COUNT = r"\((\d+)\)"
_STARS_AFTER_LAST_DE = r".*de\s*(.*)"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Run the card pass: one row per page with its page columns (except
    ``html``), ``brand_labels``, ``brand_options``, ``complete`` and
    ``cards``."""
    kept = [f for f in pages.schema.fields if f.name != "html"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return spread(pages, per_core=TASKS_PER_CORE).mapInArrow(card_pass, f"{schema}, {PAGE_FIELDS_SCHEMA}")


# ------------------------------------------------------ field expressions

def review_count(rating_text: Column) -> Column:
    """Digits of the first parenthesised integer, or NULL."""
    return F.nullif(F.regexp_extract(edge_trim(rating_text), _REVIEW_COUNT, 1), F.lit(""))


def stars(stars_text: Column) -> Column:
    """Text after the last ``de`` (and following white space) with ``" sur "``
    written ``/``; NULL when there is no ``de``."""
    t = edge_trim(stars_text)
    return F.when(t.contains("de"),
                  F.replace(F.regexp_extract(t, _STARS_AFTER_LAST_DE, 1), F.lit(" sur "), F.lit("/")))


def product_url(href: Column, base_url: str = DEFAULT_BASE_URL) -> Column:
    """Absolute product link; NULL when the card has no link."""
    return F.concat(F.lit(base_url), href)


def card_columns(card: Column, base_url: str = DEFAULT_BASE_URL) -> dict[str, Column]:
    """Listing fields of one card struct of the card pass."""
    return {
        "SKU_ID": card["sku_id"],
        "Product": edge_trim(card["title"]),
        "Price": edge_trim(card["price_text"]),
        "Ratings": review_count(card["rating_text"]),
        "Stars": stars(card["stars_text"]),
        "url": product_url(card["href"], base_url),
        "img_url": card["img_src"],
        "BaseSize": card["size_text"],
    }


def brand_label(labels: Column, index: Column) -> Column:
    """Untrimmed label at the 0-based brand index, or ``Not Found``."""
    return F.coalesce(F.get(labels, index), F.lit(BRAND_NOT_FOUND))


def page_status(complete: Column) -> Column:
    """``End`` for a complete capture, ``Continue`` otherwise."""
    return F.when(complete, F.lit("End")).otherwise(F.lit("Continue"))


# ------------------------------------------------------------------ jobs

def card_rows(parsed: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One row per card: page columns, ``position`` and the card fields."""
    page_cols = [c for c in parsed.columns if c not in ("cards",)]
    exploded = parsed.select(*page_cols, F.inline("cards"))
    card = F.struct(*[F.col(c) for c in ("sku_id", "title", "href", "price_text", "rating_text",
                                         "stars_text", "img_src", "size_text")])
    fields = card_columns(card, base_url)
    return exploded.select(*page_cols, "position", *[v.alias(k) for k, v in fields.items()])


def extract_field(pages: DataFrame, field: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """``page_id, position`` and one listing field per card."""
    return card_rows(parse_pages(pages.select("page_id", "html")), base_url).select(
        "page_id", "position", field)


def extract_brand_facet(pages: DataFrame) -> DataFrame:
    """The ticked brand filter's label per page."""
    parsed = parse_pages(pages.select("page_id", "brand_index", "html"))
    return parsed.select("page_id", brand_label(F.col("brand_labels"), F.col("brand_index")).alias("Brand"))


def count_brand_facets(pages: DataFrame, override: int | None = None) -> DataFrame:
    """Brand filter options per page, or ``override`` for every page."""
    parsed = parse_pages(pages.select("page_id", "html"))
    count = F.col("brand_options") if override is None else F.lit(int(override))
    return parsed.select("page_id", count.cast("int").alias("brand_count"))


def flag_last_page(pages: DataFrame) -> DataFrame:
    """``End`` or ``Continue`` per page by its progress bar."""
    parsed = parse_pages(pages.select("page_id", "html"))
    return parsed.select("page_id", page_status(F.col("complete")).alias("status"))


ASSEMBLED_COLUMNS = ("page_id", "position", "KeyWord", "Brand", "SKU_ID", "Product", "Price",
                     "Ratings", "Stars", "Create", "url", "img_url", "BaseSize", "source")


def assemble_listings(pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Raw listing records, one per card, with the page's keyword, ticked
    brand label, capture time as snapshot text and ``source``."""
    parsed = parse_pages(pages.select("page_id", "KeyWord", "brand_index", "fetched_at", "html"))
    return assemble_parsed(parsed, base_url)


def assemble_parsed(parsed: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """:func:`assemble_listings` over pages already through the card pass
    (with ``KeyWord``, ``brand_index`` and ``fetched_at``)."""
    rows = card_rows(parsed, base_url)
    return rows.select(
        "page_id", "position", "KeyWord",
        brand_label(F.col("brand_labels"), F.col("brand_index")).alias("Brand"),
        "SKU_ID", "Product", "Price", "Ratings", "Stars",
        format_snapshot_time("fetched_at").alias("Create"),
        "url", "img_url", "BaseSize", F.lit(SOURCE).alias("source"))


def capture_quality_report(pages: DataFrame) -> DataFrame:
    """Per page: completeness, brand label, card count and the number of
    cards lacking price, name, link, review count or pack size."""
    return capture_quality_parsed(parse_pages(pages.select("page_id", "brand_index", "html")))


def capture_quality_parsed(parsed: DataFrame) -> DataFrame:
    """:func:`capture_quality_report` over pages already through the card pass."""
    def missing(pred) -> Column:
        return F.size(F.filter("cards", pred)).cast("int")

    return parsed.select(
        "page_id",
        page_status(F.col("complete")).alias("status"),
        brand_label(F.col("brand_labels"), F.col("brand_index")).alias("brand"),
        F.size("cards").cast("int").alias("cards"),
        missing(lambda c: c["price_text"].isNull()).alias("no_price"),
        missing(lambda c: c["title"].isNull()).alias("no_name"),
        missing(lambda c: c["href"].isNull()).alias("no_url"),
        missing(lambda c: review_count(c["rating_text"]).isNull()).alias("no_rating"),
        missing(lambda c: c["size_text"].isNull()).alias("no_size"),
    )


def sponsored_card_share(pages: DataFrame) -> DataFrame:
    """Per keyword: its cards, those of SKUs that have cards under more than half
    of all keywords, and their percentage.  Keywords without cards stay."""
    keywords = pages.groupBy("KeyWord").agg(F.count(F.lit(1)).alias("_pages"))
    half = pages.select(F.count_distinct("KeyWord") / 2).scalar()
    per_sku = (card_rows(parse_pages(pages.select("KeyWord", "html"))).groupBy("KeyWord", "SKU_ID")
               .agg(F.count(F.lit(1)).alias("_n")))
    # One row per keyword and SKU is left, so a SKU's window holds no more rows than there are keywords.
    sponsored = F.col("SKU_ID").isNotNull() & (F.count(F.lit(1)).over(Window.partitionBy("SKU_ID")) > half)
    cards = (per_sku.withColumn("_sponsored", sponsored).groupBy("KeyWord")
             .agg(F.sum("_n").alias("cards"), F.sum(F.when(F.col("_sponsored"), F.col("_n"))).alias("sponsored_cards")))
    counts = [F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("cards", "sponsored_cards")]
    return (keywords.join(cards, "KeyWord", "left").select("KeyWord", *counts)
            .withColumn("share", F.try_divide(F.col("sponsored_cards") * 100.0, F.col("cards"))))


def dedupe_page_captures(pages: DataFrame) -> DataFrame:
    """Per page, the smallest page_id of its capture: pages with equal
    keyword, brand index, capture time and html (NULL equal to NULL) are one
    capture.  Pages are grouped by a SHA-256 digest and the length of the
    html instead of the text itself, so no page body is shuffled."""
    keyed = pages.select(
        "page_id", "KeyWord", "brand_index", "fetched_at",
        F.coalesce(F.sha2("html", 256), F.lit("")).alias("_digest"),
        F.coalesce(F.length("html"), F.lit(-1)).alias("_len"))
    keys = ["KeyWord", "brand_index", "fetched_at", "_digest", "_len"]
    kept = keyed.groupBy(*keys).agg(F.min("page_id").alias("kept_page_id"))
    return (keyed.join(kept, keys)
            .select("page_id", "kept_page_id",
                    (F.col("page_id") != F.col("kept_page_id")).alias("duplicate")))


# DuckDB oracle for capture deduplication over the table ``result_pages``.
PAGE_CAPTURES_SQL = """
SELECT page_id, kept_page_id, page_id <> kept_page_id AS duplicate
FROM (SELECT page_id, min(page_id) OVER (PARTITION BY KeyWord, brand_index, fetched_at, html) AS kept_page_id
      FROM result_pages) x
"""
