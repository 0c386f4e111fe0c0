"""Typing and validating raw listing records.

A raw record carries twelve text fields.  Normalization parses price, review
count and snapshot time, derives the ``yyyy_MM`` label and copies the other
fields unchanged.  Validation names the first rule a record breaks, so every
raw record ends up either in the typed listings or in the rejected set, never
both.  Both are single narrow projections: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import (
    parse_price,
    parse_review_count,
    parse_snapshot_time,
    year_month,
)
from shelfwatch.schemas import LISTING_COLUMNS, RAW_FIELDS
from shelfwatch.sources.tables import spread

# Raw fields that must be present, in the order validation checks them.
REQUIRED_FIELDS = ("KeyWord", "SKU_ID", "Brand", "Product", "url", "img_url", "source")


def reject_reason(raw_cols: dict[str, Column] | None = None,
                  parsed: tuple[Column, Column, Column] | None = None) -> Column:
    """The first failed rule of a raw record, or NULL when it is valid.
    ``parsed`` has its price, review count and snapshot time if they are at hand.

    Order: ``null:<column>`` for a missing required field, then ``price``,
    ``ratings`` (present but not an integer) and ``create``.
    """
    c = raw_cols or {k: F.col(k) for k in RAW_FIELDS}
    price, ratings, created = parsed or (
        parse_price(c["Price"]), parse_review_count(c["Ratings"]), parse_snapshot_time(c["Create"]))
    reason = None
    checks = [(c[k].isNull(), f"null:{k}") for k in REQUIRED_FIELDS]
    checks += [
        (price.isNull(), "price"),
        (c["Ratings"].isNotNull() & ratings.isNull(), "ratings"),
        (created.isNull(), "create"),
    ]
    for cond, label in checks:
        reason = F.when(cond, F.lit(label)) if reason is None else reason.when(cond, F.lit(label))
    return reason


# Raw fields that typing replaces; ``keep_raw`` carries their text along.
PARSED_FIELDS = ("Price", "Ratings", "Create")


def type_records(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """All raw records with the 13 typed listing columns and ``reason``.

    Any extra columns of the input (such as ``batch_id``) are carried along.
    With ``keep_raw`` the text of the parsed fields is kept as ``raw_Price``,
    ``raw_Ratings`` and ``raw_Create``, so rejected records can be written
    from the same pass (see :func:`rejected_from_typed`).
    """
    extra = [c for c in raw.columns if c not in RAW_FIELDS]
    kept = [f"raw_{c}" for c in PARSED_FIELDS]
    # Two steps, so that each text is parsed once for its value and the rules.
    parsed = spread(raw).select(
        *extra, *[F.col(c).alias(k) for c, k in zip(PARSED_FIELDS, kept)],
        *[c for c in RAW_FIELDS if c not in PARSED_FIELDS],
        parse_price("Price").alias("Price"),
        parse_review_count("Ratings").alias("Ratings"),
        parse_snapshot_time("Create").alias("Created"),
    )
    raw_cols = {c: F.col(f"raw_{c}" if c in PARSED_FIELDS else c) for c in RAW_FIELDS}
    return parsed.select(
        *extra, *(kept if keep_raw else []),
        "KeyWord", "SKU_ID", "Brand", "Product", "Price", "Ratings", "Stars",
        year_month("Created").alias("YearMonth"), "Created",
        "url", "img_url", "BaseSize", "source",
        reject_reason(raw_cols, (F.col("Price"), F.col("Ratings"), F.col("Created"))).alias("reason"),
    )


def rejected_from_typed(typed: DataFrame) -> DataFrame:
    """The rejected records of ``type_records(raw, keep_raw=True)`` in the
    layout of :func:`validate_listings`."""
    extra = [c for c in typed.columns
             if c not in LISTING_COLUMNS and c != "reason" and not c.startswith("raw_")]
    text = {c: F.col(f"raw_{c}").alias(c) for c in PARSED_FIELDS}
    return (typed.filter(F.col("reason").isNotNull())
            .select(*extra, *[text.get(c, F.col(c)) for c in RAW_FIELDS], "reason"))


def valid_records(raw: DataFrame) -> DataFrame:
    """Typed listings that pass validation, with any extra input columns."""
    return type_records(raw).filter(F.col("reason").isNull()).drop("reason")


def normalize_listings(raw: DataFrame, on_reject: str = "drop") -> DataFrame:
    """Typed 13-column listings of the valid raw records; repeats stay.

    ``on_reject="drop"`` sets rejected records aside (read them with
    :func:`validate_listings`); ``on_reject="fail"`` makes the query fail on
    the first rejected record, naming its rule.
    """
    typed = type_records(raw)
    if on_reject == "fail":
        typed = typed.withColumn(
            "reason",
            F.when(F.col("reason").isNotNull(),
                   F.raise_error(F.concat(F.lit("rejected listing record: "), F.col("reason")))),
        )
    elif on_reject != "drop":
        raise ValueError(f"on_reject must be 'drop' or 'fail', not {on_reject!r}")
    return typed.filter(F.col("reason").isNull()).select(*LISTING_COLUMNS)


def validate_listings(raw: DataFrame) -> DataFrame:
    """Rejected raw records with all their raw columns and the first failed
    rule as ``reason``; repeats stay."""
    extra = [c for c in raw.columns if c not in RAW_FIELDS]
    return (raw.select(*extra, *RAW_FIELDS, reject_reason().alias("reason"))
            .filter(F.col("reason").isNotNull()))


def reject_reason_summary(raw: DataFrame) -> DataFrame:
    """Rejected record counts per delivery batch and reason."""
    return (validate_listings(raw).groupBy("batch_id", "reason")
            .agg(F.count(F.lit(1)).alias("rejected")))


def count_listings(listings: DataFrame) -> DataFrame:
    """Records per snapshot (a keyword at one capture time), repeats counted."""
    return listings.groupBy("KeyWord", "Created").agg(F.count(F.lit(1)).alias("listings"))


def distinct_brands(listings: DataFrame) -> DataFrame:
    """Distinct brand labels, compared as exact text."""
    return listings.select("Brand").distinct()


# Columns of the rows prepared for SKU, price and rating inserts.
INSERT_ROW_COLUMNS = (
    "SKU_ID", "KeyWord", "Brand", "Product", "Price", "Ratings", "Stars", "Created",
    "url", "img_url", "BaseSize", "source",
)


def distinct_insert_rows(listings: DataFrame) -> DataFrame:
    """Exact repeats removed from the rows prepared for inserts; NULL equals
    NULL.  A SKU may remain more than once when its values differ."""
    return listings.select(*INSERT_ROW_COLUMNS).distinct()


# ------------------------------------------------------------ DuckDB oracles
#
# The same rules stated in SQL over the table ``raw_listings``; tests compare
# the Spark jobs with them.

# Raw records with typed values and the first failed rule (NULL when valid).
TYPED_RECORDS_SQL = r"""
SELECT r.batch_id, r.KeyWord, r.SKU_ID, r.Brand, r.Product,
       TRY_CAST(NULLIF(regexp_replace(r.Price, '[^0-9]', '', 'g'), '') AS INTEGER) AS Price,
       CASE WHEN regexp_full_match(r.r_trim, '[+-]?[0-9]+') THEN TRY_CAST(r.r_trim AS INTEGER) END AS Ratings,
       r.Stars,
       strftime(r.c_ts, '%Y_%m') AS YearMonth,
       r.c_ts AS Created, r.url, r.img_url, r.BaseSize, r.source,
       r.Price AS raw_price, r.Ratings AS raw_ratings, r."Create" AS raw_create,
       CASE WHEN r.KeyWord IS NULL THEN 'null:KeyWord'
            WHEN r.SKU_ID IS NULL THEN 'null:SKU_ID'
            WHEN r.Brand IS NULL THEN 'null:Brand'
            WHEN r.Product IS NULL THEN 'null:Product'
            WHEN r.url IS NULL THEN 'null:url'
            WHEN r.img_url IS NULL THEN 'null:img_url'
            WHEN r.source IS NULL THEN 'null:source'
            WHEN TRY_CAST(NULLIF(regexp_replace(r.Price, '[^0-9]', '', 'g'), '') AS INTEGER) IS NULL THEN 'price'
            WHEN r.Ratings IS NOT NULL AND NOT coalesce(regexp_full_match(r.r_trim, '[+-]?[0-9]+')
                 AND TRY_CAST(r.r_trim AS INTEGER) IS NOT NULL, false) THEN 'ratings'
            WHEN r.c_ts IS NULL THEN 'create'
       END AS reason
FROM (
  SELECT *,
         regexp_replace(Ratings, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS r_trim,
         CASE WHEN regexp_full_match("Create", '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
              THEN try_strptime("Create", '%Y-%m-%d %H:%M:%S') END AS c_ts
  FROM raw_listings
) r
"""

_LISTING_SELECT = ("KeyWord, SKU_ID, Brand, Product, Price, Ratings, Stars, YearMonth, Created, "
                   "url, img_url, BaseSize, source")

# The valid typed listings (13 columns), as a CTE prefix named ``listings``.
LISTINGS_CTE_SQL = (f"WITH typed AS ({TYPED_RECORDS_SQL}), "
                    f"listings AS (SELECT {_LISTING_SELECT} FROM typed WHERE reason IS NULL)")

NORMALIZED_LISTINGS_SQL = f"{LISTINGS_CTE_SQL} SELECT * FROM listings"

REJECTED_RECORDS_SQL = f"""
WITH typed AS ({TYPED_RECORDS_SQL})
SELECT batch_id, KeyWord, Brand, SKU_ID, Product, raw_price AS Price, raw_ratings AS Ratings, Stars,
       raw_create AS "Create", url, img_url, BaseSize, source, reason
FROM typed WHERE reason IS NOT NULL
"""

REJECT_COUNTS_SQL = f"""
WITH typed AS ({TYPED_RECORDS_SQL})
SELECT batch_id, reason, count(*) AS rejected FROM typed WHERE reason IS NOT NULL GROUP BY 1, 2
"""

PRICE_DIGITS_SQL = """
SELECT Price AS raw, TRY_CAST(NULLIF(regexp_replace(Price, '[^0-9]', '', 'g'), '') AS INTEGER) AS price
FROM raw_listings
"""

REVIEW_COUNTS_SQL = r"""
SELECT raw, ratings, raw IS NOT NULL AND ratings IS NULL AS rejected
FROM (SELECT Ratings AS raw,
             CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS INTEGER) END AS ratings
      FROM (SELECT Ratings, regexp_replace(Ratings, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
            FROM raw_listings))
"""

SNAPSHOT_TIMES_SQL = r"""
SELECT "Create" AS raw,
       CASE WHEN regexp_full_match("Create", '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_strptime("Create", '%Y-%m-%d %H:%M:%S') END AS created
FROM raw_listings
"""

YEAR_MONTHS_SQL = f"{LISTINGS_CTE_SQL} SELECT Created, YearMonth FROM listings"

SNAPSHOT_COUNTS_SQL = f"{LISTINGS_CTE_SQL} SELECT KeyWord, Created, count(*) AS listings FROM listings GROUP BY 1, 2"

DISTINCT_BRANDS_SQL = f"{LISTINGS_CTE_SQL} SELECT DISTINCT Brand FROM listings"

DISTINCT_INSERT_ROWS_SQL = f"""{LISTINGS_CTE_SQL}
SELECT DISTINCT SKU_ID, KeyWord, Brand, Product, Price, Ratings, Stars, Created, url, img_url, BaseSize, source
FROM listings
"""

CAPTURE_TIMES_SQL = """
SELECT page_id, fetched_at, strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS "create" FROM result_pages
"""
