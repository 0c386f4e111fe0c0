"""Named jobs over a table folder.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns the result as a lazy DataFrame.
The folder holds ``raw_listings`` (delivered raw records), ``result_pages``
(stored search-result pages) and the stored catalog: ``brand_catalog``,
``sku_catalog``, ``sku_prices``, ``sku_ratings`` and ``sku_history``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.functions import (
    couple_rating_nulls,
    format_snapshot_time,
    parse_price,
    parse_review_count,
    parse_snapshot_time,
    review_count_rejected,
)
from shelfwatch.operators import catalog as cat
from shelfwatch.operators import (
    captures,
    extract,
    history,
    integrity,
    keys,
    load_audit,
    normalize,
    price_checks,
    promotions,
    repair,
    reports,
    share_history,
    titles,
)
from shelfwatch.plans.catalog_load import read_catalog
from shelfwatch.schemas import MARKET_SHARE
from shelfwatch.session import fresh_dir
from shelfwatch.sources.catalog_store import CatalogStore
from shelfwatch.sources.files import append_table, read_catalog_table, saved
from shelfwatch.sources.tables import ingest_raw_records, read_table, table_path
from shelfwatch.streaming import catalog_stream


def _raw(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "raw_listings")


def _listings(spark: SparkSession, d: str) -> DataFrame:
    return normalize.normalize_listings(_raw(spark, d))


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def catalog_run_time(spark: SparkSession, d: str) -> Column:
    """Default report time: the latest ``updated`` of the stored current
    price and ratings tables, so a rerun over the same catalog gives the same
    rows."""
    def latest(name: str) -> Column:
        return _t(spark, d, name).select(F.max("updated")).scalar()
    return F.greatest(latest("sku_prices"), latest("sku_ratings"))


# ------------------------------------------------------------ raw records

def ingest_raw_records_job(spark: SparkSession, d: str) -> DataFrame:
    """Delivered raw listing records read with the fixed all-text schema."""
    return ingest_raw_records(spark, table_path(d, "raw_listings"))


def parse_price_job(spark: SparkSession, d: str) -> DataFrame:
    """Each raw price text with its digits-only integer value."""
    return _raw(spark, d).select(F.col("Price").alias("raw"), parse_price("Price").alias("price"))


def parse_review_count_job(spark: SparkSession, d: str) -> DataFrame:
    """Each raw review count text with its integer value and a rejected flag."""
    return _raw(spark, d).select(F.col("Ratings").alias("raw"),
                                 parse_review_count("Ratings").alias("ratings"),
                                 review_count_rejected("Ratings").alias("rejected"))


def parse_snapshot_time_job(spark: SparkSession, d: str) -> DataFrame:
    """Each raw snapshot text with its zone-less timestamp (NULL if invalid)."""
    return _raw(spark, d).select(F.col("Create").alias("raw"),
                                 parse_snapshot_time("Create").alias("created"))


def format_snapshot_time_job(spark: SparkSession, d: str) -> DataFrame:
    """Each stored page's capture time as snapshot text."""
    return _t(spark, d, "result_pages").select(
        "page_id", "fetched_at", format_snapshot_time("fetched_at").alias("create"))


def derive_year_month_job(spark: SparkSession, d: str) -> DataFrame:
    """Snapshot time and its yyyy_MM label for every valid listing."""
    return _listings(spark, d).select("Created", "YearMonth")


def normalize_listings_job(spark: SparkSession, d: str) -> DataFrame:
    """Valid raw listing records typed into the 13 listing columns."""
    return _listings(spark, d)


def validate_listings_job(spark: SparkSession, d: str) -> DataFrame:
    """Rejected raw listing records with the first failed rule."""
    return normalize.validate_listings(_raw(spark, d))


def reject_reason_summary_job(spark: SparkSession, d: str) -> DataFrame:
    """Rejected record counts per delivery batch and reason."""
    return normalize.reject_reason_summary(_raw(spark, d))


def count_listings_job(spark: SparkSession, d: str) -> DataFrame:
    """Records per snapshot, repeats counted."""
    return normalize.count_listings(_listings(spark, d))


def distinct_brands_job(spark: SparkSession, d: str) -> DataFrame:
    """Distinct brand labels of the valid listings."""
    return normalize.distinct_brands(_listings(spark, d))


def distinct_insert_rows_job(spark: SparkSession, d: str) -> DataFrame:
    """Insert rows of the valid listings with exact repeats removed."""
    return normalize.distinct_insert_rows(_listings(spark, d))


# ------------------------------------------------------ keys and membership

def anti_join_new_brands_job(spark: SparkSession, d: str) -> DataFrame:
    """Valid listings whose brand is not stored yet."""
    return cat.anti_join_new_brands(_listings(spark, d), _t(spark, d, "brand_catalog"))


def anti_join_new_skus_job(spark: SparkSession, d: str) -> DataFrame:
    """Valid listings whose SKU is not stored yet."""
    return cat.anti_join_new_skus(_listings(spark, d), _t(spark, d, "sku_catalog"))


def split_price_changes_job(spark: SparkSession, d: str) -> DataFrame:
    """Valid listings tagged update or insert against the price table."""
    return cat.split_price_changes(_listings(spark, d), _t(spark, d, "sku_prices"))


def split_rating_changes_job(spark: SparkSession, d: str) -> DataFrame:
    """Valid listings tagged update or insert against the ratings table."""
    return cat.split_rating_changes(_listings(spark, d), _t(spark, d, "sku_ratings"))


def lookup_brand_id_job(spark: SparkSession, d: str) -> DataFrame:
    """Valid listings with the id of their stored brand."""
    return (keys.lookup_brand_id(_listings(spark, d), _t(spark, d, "brand_catalog"))
            .select("SKU_ID", "Brand", "Created", "fk_brand_id"))


def lookup_sku_id_job(spark: SparkSession, d: str) -> DataFrame:
    """Valid listings with the id of their stored SKU."""
    return (keys.lookup_sku_id(_listings(spark, d), _t(spark, d, "sku_catalog"))
            .select("SKU_ID", "Created", "Price", "fk_sku_id"))


def assign_surrogate_ids_job(spark: SparkSession, d: str) -> DataFrame:
    """Ids for the SKUs new to the stored catalog."""
    return keys.assign_surrogate_ids(_listings(spark, d), _t(spark, d, "sku_catalog")).select(
        "SKU_ID", "first_created", "id")


def couple_rating_nulls_job(spark: SparkSession, d: str) -> DataFrame:
    """Stored ratings with Stars NULL wherever the review count is NULL."""
    return _t(spark, d, "sku_ratings").select(
        "id", "Ratings", couple_rating_nulls("Ratings", "Stars").alias("Stars"))


# ----------------------------------------------------------- single loads

def _after_load(spark: SparkSession, d: str, name: str) -> DataFrame:
    """One catalog table, read back after all valid listings were loaded as one
    batch into a copy of the stored catalog.  The loads go together, because
    prices, ratings and history refer to the brands and SKUs that the batch adds."""
    store = _new_store(spark, d)
    store.load(_listings(spark, d))
    return store.read().tables()[name]


def load_brands_job(spark: SparkSession, d: str) -> DataFrame:
    """The brand table after loading all valid listings as one batch."""
    return _after_load(spark, d, "brand_catalog")


def load_skus_job(spark: SparkSession, d: str) -> DataFrame:
    """The SKU table after loading all valid listings as one batch."""
    return _after_load(spark, d, "sku_catalog")


def upsert_prices_job(spark: SparkSession, d: str) -> DataFrame:
    """The price table after upserting all valid listings as one batch."""
    return _after_load(spark, d, "sku_prices")


def upsert_ratings_job(spark: SparkSession, d: str) -> DataFrame:
    """The ratings table after upserting all valid listings as one batch."""
    return _after_load(spark, d, "sku_ratings")


def append_history_job(spark: SparkSession, d: str) -> DataFrame:
    """The history, stored by month, after appending all valid listings as one batch."""
    return _after_load(spark, d, "sku_history")


# ------------------------------------------------------------------ reports

def join_sku_facts_job(spark: SparkSession, d: str) -> DataFrame:
    """Stored SKUs joined to their rating and price rows."""
    return reports.join_sku_facts(_t(spark, d, "sku_catalog"), _t(spark, d, "sku_ratings"),
                                  _t(spark, d, "sku_prices"))


def dedupe_sku_price_job(spark: SparkSession, d: str) -> DataFrame:
    """One fact row per (SKU_ID, Price)."""
    return reports.dedupe_sku_price(join_sku_facts_job(spark, d))


def market_share_job(spark: SparkSession, d: str,
                     run_ts: _dt.datetime | str | Column | None = None,
                     report_table: str | None = None) -> DataFrame:
    """Each SKU's share of its keyword's revenue index over the stored
    catalog.  The run is appended to the Parquet report table
    ``report_table`` (a new one below the scratch folder by default), unless it
    holds a run of that time over the same catalog already, and returned as read
    back from it."""
    stamp = reports.run_time(catalog_run_time(spark, d) if run_ts is None else run_ts)
    catalog = [_t(spark, d, name) for name in ("sku_catalog", "sku_ratings", "sku_prices")]
    version = reports.catalog_version(catalog, stamp)
    target = report_table or fresh_dir(spark, "market_share")
    run = reports.market_share(*catalog, stamp).withColumn("version", F.lit(version))
    run.limit(0).write.mode("append").partitionBy("version").parquet(target)
    schema = T.StructType([*MARKET_SHARE.fields, T.StructField("version", T.StringType())])

    def stored() -> DataFrame:
        return spark.read.schema(schema).parquet(target).filter(F.col("version") == version).drop("version")

    if stored().isEmpty():
        run.write.mode("append").partitionBy("version").parquet(target)
    return stored()


def keyword_total_revenue_job(spark: SparkSession, d: str) -> DataFrame:
    """Total revenue index per keyword over the stored catalog."""
    return reports.keyword_total_revenue(_t(spark, d, "sku_catalog"), _t(spark, d, "sku_ratings"),
                                         _t(spark, d, "sku_prices"))


def brand_share_by_keyword_job(spark: SparkSession, d: str) -> DataFrame:
    """Each brand's share of its keyword's revenue index."""
    return reports.brand_share_by_keyword(_t(spark, d, "sku_catalog"), _t(spark, d, "brand_catalog"),
                                          _t(spark, d, "sku_ratings"), _t(spark, d, "sku_prices"))


def price_quartile_job(spark: SparkSession, d: str) -> DataFrame:
    """Price quartile of each valid listing within product and snapshot."""
    return reports.price_quartile(_listings(spark, d)).select(
        "SKU_ID", "Product", "Created", "Price", "Partition")


def price_bands_job(spark: SparkSession, d: str) -> DataFrame:
    """Valid listings with price quartile and price band."""
    return reports.price_bands(_listings(spark, d))


def price_bands_by_keyword_job(spark: SparkSession, d: str) -> DataFrame:
    """Valid listings with quartiles per snapshot and bands per keyword."""
    return reports.price_bands_by_keyword(_listings(spark, d))


def band_stats_job(spark: SparkSession, d: str) -> DataFrame:
    """Per price tile: lowest and highest price, label, rows and pooled average."""
    return reports.band_stats(_listings(spark, d))


def fill_missing_ratings_job(spark: SparkSession, d: str) -> DataFrame:
    """Stored SKU facts with missing review counts read as 0."""
    return reports.fill_missing_ratings(join_sku_facts_job(spark, d))


def revenue_index_job(spark: SparkSession, d: str) -> DataFrame:
    """Deduplicated SKU facts with their revenue index."""
    return reports.revenue_index_rows(_t(spark, d, "sku_catalog"), _t(spark, d, "sku_ratings"),
                                      _t(spark, d, "sku_prices"))


def first_row_per_brand_job(spark: SparkSession, d: str) -> DataFrame:
    """The earliest valid listing of every brand label."""
    return reports.first_row_per_brand(_listings(spark, d))


def keyword_month_price_stats_job(spark: SparkSession, d: str) -> DataFrame:
    """Exact price statistics per keyword and month."""
    return reports.keyword_month_price_stats(_listings(spark, d))


def brand_price_position_job(spark: SparkSession, d: str) -> DataFrame:
    """Each brand's median price against its keyword's median, per month."""
    return reports.brand_price_position(_listings(spark, d))


def approx_price_quartiles_job(spark: SparkSession, d: str) -> DataFrame:
    """Approximate price quartiles per keyword over the stored history."""
    return reports.approx_price_quartiles(_t(spark, d, "sku_history"), _t(spark, d, "sku_catalog"))


def approx_distinct_skus_job(spark: SparkSession, d: str) -> DataFrame:
    """Approximate distinct SKUs per keyword and month."""
    return reports.approx_distinct_skus(_listings(spark, d))


# --------------------------------------------------------------- extraction

def _pages(spark: SparkSession, d: str) -> DataFrame:
    return _t(spark, d, "result_pages")


def extract_sku_ids_job(spark: SparkSession, d: str) -> DataFrame:
    """SKU id of every card of every stored page."""
    return extract.extract_field(_pages(spark, d), "SKU_ID")


def extract_product_names_job(spark: SparkSession, d: str) -> DataFrame:
    """Product title of every card."""
    return extract.extract_field(_pages(spark, d), "Product")


def extract_price_text_job(spark: SparkSession, d: str) -> DataFrame:
    """Displayed price text of every card."""
    return extract.extract_field(_pages(spark, d), "Price")


def extract_review_counts_job(spark: SparkSession, d: str) -> DataFrame:
    """Review count text of every card."""
    return extract.extract_field(_pages(spark, d), "Ratings")


def extract_stars_job(spark: SparkSession, d: str) -> DataFrame:
    """Star score text of every card."""
    return extract.extract_field(_pages(spark, d), "Stars")


def extract_product_urls_job(spark: SparkSession, d: str) -> DataFrame:
    """Absolute product link of every card."""
    return extract.extract_field(_pages(spark, d), "url")


def extract_image_urls_job(spark: SparkSession, d: str) -> DataFrame:
    """Image address of every card."""
    return extract.extract_field(_pages(spark, d), "img_url")


def extract_base_sizes_job(spark: SparkSession, d: str) -> DataFrame:
    """Pack size text of every card."""
    return extract.extract_field(_pages(spark, d), "BaseSize")


def extract_brand_facet_job(spark: SparkSession, d: str) -> DataFrame:
    """Ticked brand filter label of every page."""
    return extract.extract_brand_facet(_pages(spark, d))


def count_brand_facets_job(spark: SparkSession, d: str) -> DataFrame:
    """Brand filter option count of every page."""
    return extract.count_brand_facets(_pages(spark, d))


def flag_last_page_job(spark: SparkSession, d: str) -> DataFrame:
    """Complete (End) or incomplete (Continue) flag of every page."""
    return extract.flag_last_page(_pages(spark, d))


def assemble_listings_job(spark: SparkSession, d: str) -> DataFrame:
    """Raw listing records of every card of every page."""
    return extract.assemble_listings(_pages(spark, d))


def capture_quality_report_job(spark: SparkSession, d: str) -> DataFrame:
    """Completeness and missing-field counts of every page."""
    return extract.capture_quality_report(_pages(spark, d))


def sponsored_card_share_job(spark: SparkSession, d: str) -> DataFrame:
    """Share of each keyword's cards taken by SKUs shown under most keywords."""
    return extract.sponsored_card_share(_pages(spark, d))


def dedupe_page_captures_job(spark: SparkSession, d: str) -> DataFrame:
    """Pages stored more than once, with the capture each one keeps."""
    return extract.dedupe_page_captures(_pages(spark, d))


def capture_coverage_job(spark: SparkSession, d: str) -> DataFrame:
    """Brands that each keyword offers, with how often and how completely they were captured."""
    return captures.capture_coverage(_pages(spark, d))


def availability_gaps_job(spark: SparkSession, d: str, misses: int = captures.MISSES) -> DataFrame:
    """Times when a product was missing from ``misses`` or more captures of its brand in a row."""
    return captures.availability_gaps(_listings(spark, d), misses)


# ------------------------------------------------------------------ history

def _history(spark: SparkSession, d: str) -> DataFrame:
    return _t(spark, d, "sku_history")


def price_change_events_job(spark: SparkSession, d: str) -> DataFrame:
    """Stored observations whose price differs from the SKU's previous one."""
    return history.price_change_events(_history(spark, d))


def price_validity_intervals_job(spark: SparkSession, d: str) -> DataFrame:
    """Periods during which each SKU kept one price, from history."""
    return history.price_validity_intervals(_history(spark, d))


def rebuild_current_from_history_job(spark: SparkSession, d: str) -> DataFrame:
    """Current price and rating per SKU recomputed from the whole history."""
    return history.rebuild_current_from_history(_history(spark, d))


def catalog_as_of_job(spark: SparkSession, d: str,
                      as_of: _dt.datetime | str | Column | None = None) -> DataFrame:
    """Each SKU's price and review count at ``as_of``; by default the time of
    the stored price table's latest update, which audits that table."""
    if as_of is None:
        as_of = _t(spark, d, "sku_prices").select(F.max("updated")).scalar()
    return history.catalog_as_of(_history(spark, d), as_of)


def new_skus_per_month_job(spark: SparkSession, d: str) -> DataFrame:
    """SKUs first seen per keyword and month."""
    return history.new_skus_per_month(_history(spark, d), _t(spark, d, "sku_catalog"),
                                      _listings(spark, d))


def stale_skus_job(spark: SparkSession, d: str, as_of: _dt.datetime | str | Column | None = None,
                   days: int = 30) -> DataFrame:
    """Stored SKUs not observed in the ``days`` before ``as_of``; by default
    the 30 days before the latest observation in history and listings."""
    listings = _listings(spark, d)
    if as_of is None:
        as_of = history.latest_observation_time(_history(spark, d), listings)
    return history.stale_skus(_t(spark, d, "sku_catalog"), _history(spark, d), listings, as_of, days)


def conflicting_price_observations_job(spark: SparkSession, d: str) -> DataFrame:
    """SKUs listed at more than one price in one snapshot."""
    return history.conflicting_price_observations(_listings(spark, d))


def sku_keyword_conflicts_job(spark: SparkSession, d: str) -> DataFrame:
    """SKUs seen under more than one keyword."""
    return history.sku_keyword_conflicts(_listings(spark, d), _t(spark, d, "sku_catalog"))


def price_volatility_by_keyword_job(spark: SparkSession, d: str) -> DataFrame:
    """Share of SKUs whose price changed, and the mean change, per keyword and month."""
    return history.price_volatility_by_keyword(_history(spark, d), _t(spark, d, "sku_catalog"))


def keyword_price_index_job(spark: SparkSession, d: str) -> DataFrame:
    """Monthly median observed price per keyword and its index to the first month."""
    return history.keyword_price_index(_history(spark, d), _t(spark, d, "sku_catalog"))


def rating_trend_job(spark: SparkSession, d: str) -> DataFrame:
    """First and latest review count per SKU and the growth between them."""
    return history.rating_trend(_history(spark, d))


def catalog_integrity_check_job(spark: SparkSession, d: str) -> DataFrame:
    """Violation counts of the stored catalog's key and reference checks."""
    return integrity.catalog_integrity_check(
        _t(spark, d, "brand_catalog"), _t(spark, d, "sku_catalog"), _t(spark, d, "sku_prices"),
        _t(spark, d, "sku_ratings"), _history(spark, d))


def promotion_periods_job(spark: SparkSession, d: str, max_days: int = promotions.MAX_DAYS) -> DataFrame:
    """Temporary price cuts in history, from the fall to the return."""
    return promotions.promotion_periods(_history(spark, d), max_days)


def promotion_effect_job(spark: SparkSession, d: str, max_days: int = promotions.MAX_DAYS) -> DataFrame:
    """Reviews gained during each price cut and in an equally long time before."""
    return share_history.promotion_effect(_history(spark, d), max_days)


def market_share_history_job(spark: SparkSession, d: str) -> DataFrame:
    """The market share report of every past month, rebuilt from history."""
    return share_history.market_share_history(_history(spark, d), _t(spark, d, "sku_catalog"))


# ---------------------------------------------------------------- products

def sku_versions_job(spark: SparkSession, d: str) -> DataFrame:
    """Write every name and pack size that a product has had, with the time each
    was valid, as a new table below the scratch folder; returns that table."""
    return saved(titles.sku_versions(_t(spark, d, "sku_catalog"), _listings(spark, d)), "sku_versions")


def product_families_job(spark: SparkSession, d: str, similarity: float = titles.SIMILARITY) -> DataFrame:
    """Stored SKUs that are one product in several sizes or under several ids."""
    return titles.product_families(_t(spark, d, "sku_catalog"), similarity)


def misfiled_products_job(spark: SparkSession, d: str) -> DataFrame:
    """Stored SKUs with the keyword that their title fits best."""
    return titles.misfiled_products(_t(spark, d, "sku_catalog"))


# -------------------------------------------------------- prices and loads

def unit_price_ranking_job(spark: SparkSession, d: str) -> DataFrame:
    """Stored prices per kilogram or litre, ranked within their keyword."""
    return price_checks.unit_price_ranking(_t(spark, d, "sku_catalog"), _t(spark, d, "sku_prices"))


def suspect_prices_job(spark: SparkSession, d: str, factor: float = price_checks.SUSPECT_FACTOR) -> DataFrame:
    """Valid listings priced far from the SKU's usual price."""
    return price_checks.suspect_prices(_raw(spark, d), _history(spark, d), factor)


def load_price_alerts_job(spark: SparkSession, d: str, percent: float = load_audit.ALERT_PERCENT) -> DataFrame:
    """SKUs whose stored price a delivery batch moves by more than ``percent``."""
    return load_audit.load_price_alerts(_raw(spark, d), _t(spark, d, "sku_prices"), percent)


def load_report_job(spark: SparkSession, d: str) -> DataFrame:
    """What loading each delivery batch does to the stored catalog."""
    return load_audit.load_report(_raw(spark, d), _t(spark, d, "brand_catalog"), _t(spark, d, "sku_catalog"),
                                  _t(spark, d, "sku_prices"), _t(spark, d, "sku_ratings"))


# ------------------------------------------------------- stored catalog jobs

def repair_catalog_job(spark: SparkSession, d: str, target: str | None = None) -> DataFrame:
    """Write the catalog with every brand and SKU once to the table folder
    ``target`` (a new one below the scratch folder by default); returns one row
    per SKU of the written tables."""
    target = target or fresh_dir(spark, "repaired_catalog")
    for name, rows in repair.repaired_tables(read_catalog(spark, d).tables()).items():
        rows.write.parquet(table_path(target, name))
    return repair.repair_summary(_t(spark, d, "sku_catalog"), read_catalog(spark, target).tables())


def _new_store(spark: SparkSession, d: str) -> CatalogStore:
    """A fresh store folder whose base is the folder's stored catalog."""
    return CatalogStore(spark, fresh_dir(spark, "catalog"), base=read_catalog(spark, d))


def stored_view(store: CatalogStore) -> DataFrame:
    """One row per SKU of the committed catalog, written once and read back.

    ``sku_id`` and ``SKU_ID`` differ only in case.  The result belongs to a
    session of its own that tells them apart, so it can be written as it is.
    """
    view = store.read().view()
    path = fresh_dir(store.spark, "catalog_view")
    view.toDF(*[f"c{k}" for k in range(len(view.columns))]).write.parquet(path)
    session = store.spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    return session.read.parquet(path).toDF(*view.columns)


def load_catalog_job(spark: SparkSession, d: str) -> DataFrame:
    """Fold every raw listing record, batch by batch in batch_id order, into a
    copy of the stored catalog; returns one row per SKU after the load."""
    store = _new_store(spark, d)
    store.load_raw(_raw(spark, d))
    return stored_view(store)


# Delivery batch id under which extracted page records are loaded.
PAGES_BATCH = 0


def pages_to_catalog_job(spark: SparkSession, d: str) -> DataFrame:
    """Extract records from every stored page and load them as one batch into
    a copy of the stored catalog; returns one row per SKU after the load."""
    store = _new_store(spark, d)
    pages = _pages(spark, d).select("page_id", "KeyWord", "brand_index", "fetched_at", "html")
    parsed = extract.parse_pages(pages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        records = extract.assemble_parsed(parsed).drop("page_id", "position")
        store.load_raw(records.withColumn("batch_id", F.lit(PAGES_BATCH).cast("bigint")),
                       side_tables={"page_flags": extract.capture_quality_parsed(parsed)})
    finally:
        parsed.unpersist()
    return stored_view(store)


def replay_batch_idempotent_job(spark: SparkSession, d: str) -> DataFrame:
    """Load the raw listings into a copy of the catalog, load the same batch
    again, and report each table's row count after both loads."""
    store = _new_store(spark, d)
    raw = _raw(spark, d)
    store.load_raw(raw)
    first = store.row_counts()
    store.load_raw(raw)
    second = store.row_counts()
    rows = [(name, first[name], second[name]) for name in first]
    return spark.createDataFrame(rows, "table_name string, rows_first bigint, rows_second bigint")


def catalog_scan_job(spark: SparkSession, d: str) -> DataFrame:
    """The stored SKU table read with its declared types, in ranges of its ids."""
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return read_catalog_table(spark, table_path(d, "sku_catalog"), "sku_catalog", ranges)


def catalog_append_job(spark: SparkSession, d: str) -> DataFrame:
    """Append the brands of the raw listings that are not stored yet to a
    copy of the brand table; returns the table read back."""
    target = fresh_dir(spark, "brand_catalog")
    brand = _t(spark, d, "brand_catalog")
    append_table(brand, target)
    append_table(cat.new_brands(_listings(spark, d), brand).drop("batch_id"), target)
    return read_catalog_table(spark, target, "brand_catalog")


def stream_page_extraction_job(spark: SparkSession, d: str) -> DataFrame:
    """Stream the stored result pages through extraction into a record sink."""
    base = fresh_dir(spark, "page_stream")
    return catalog_stream.stream_page_extraction(
        spark, table_path(d, "result_pages"), f"{base}/records", f"{base}/checkpoint")
