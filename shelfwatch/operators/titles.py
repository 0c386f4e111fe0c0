"""Products by their titles: versions of a name, families of alike titles, misfiled SKUs."""

from __future__ import annotations

from fractions import Fraction
from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.components import connected_components
from shelfwatch.operators.history import previous_in_order
from shelfwatch.operators.normalize import LISTINGS_CTE_SQL
from shelfwatch.operators.repair import brand_name

#: Share of common words from which two titles are alike.
SIMILARITY = 0.8
#: Added to the number of titles that hold a word, so that a rare word doesn't decide alone.
SMOOTHING = 0.1


def unicode_form(text: Column | str, form: str) -> Column:
    """``text`` in a Unicode normal form such as ``NFC``, which Spark has no function for."""
    @F.arrow_udf("string")
    def convert(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else normalize(form, t) for t in texts.to_pylist()], pa.string())
    return convert(text)


def title_words(title: Column | str) -> Column:
    """The distinct words of a title in order, without case and accents.

    Words are unbroken runs of letters and digits; a NULL title has none.
    """
    plain = F.lower(F.regexp_replace(unicode_form(title, "NFD"), r"\p{M}+", ""))
    words = F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_sort(F.array_distinct(F.coalesce(words, F.expr("cast(array() as array<string>)"))))


# ---------------------------------------------------------------- versions

def sku_versions(sku: DataFrame, listings: DataFrame) -> DataFrame:
    """Every name and pack size of a SKU with the time it was valid.

    Stored rows and listings are observations alike.  Texts are compared in
    composed form with single spaces.  If those of one time differ, the smallest
    counts, so arrival order changes nothing.
    """
    def clean(name: str) -> Column:
        return F.regexp_replace(brand_name(unicode_form(name, "NFC")), r"(?U)\s+", " ").alias(name)

    seen = (sku.select("SKU_ID", "Product", "BaseSize", "Created")
            .union(listings.select("SKU_ID", "Product", "BaseSize", "Created")).distinct()
            .select("SKU_ID", "Created", clean("Product"), clean("BaseSize"))
            .groupBy("SKU_ID", "Created").agg(F.min(F.struct("Product", "BaseSize")).alias("name")))
    before = previous_in_order(seen, "SKU_ID", ["Created"], ["name"], F.date_trunc("hour", "Created"))
    changes = before.filter(F.col("_prev").isNull() | ~F.col("_prev.name").eqNullSafe(F.col("name")))
    order = Window.partitionBy("SKU_ID").orderBy("Created")
    return changes.select("SKU_ID", F.row_number().over(order).alias("version"), "name.Product", "name.BaseSize",
                          F.col("Created").alias("valid_from"), F.lead("Created").over(order).alias("valid_to"))


# ---------------------------------------------------------------- families

def _first_rows(sku: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each SKU's stored row with the lowest id."""
    return (sku.groupBy("SKU_ID").agg(F.min(F.struct("id", *columns)).alias("_row"))
            .select("SKU_ID", *[f"_row.{c}" for c in columns]))


def alike_titles(titles: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs ``(a, b)`` of ``titles(id, brand, words)`` of one brand whose common
    words are at least ``similarity`` of all their words.

    Titles that are alike share one of their rarest words: as many as may be
    missing from the other title, and one more.  Only titles that meet in such a
    word, and whose lengths allow it, are compared.
    """
    share = Fraction(str(similarity))
    above, below = F.lit(share.numerator), F.lit(share.denominator)
    words = titles.select("id", "brand", F.explode("words").alias("word"))
    counts = words.groupBy("brand", "word").agg(F.count(F.lit(1)).alias("n"))
    needed = F.ceil(F.size("words") * above / below).cast("int")
    rarest = (words.join(counts, ["brand", "word"]).groupBy("id")
              .agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("sorted")))
    keyed = (titles.join(rarest, "id")
             .select("id", "brand", "words",
                     F.explode(F.slice("sorted", F.lit(1), F.size("words") - needed + 1)["word"]).alias("word")))
    a, b = keyed.alias("a"), keyed.alias("b")
    common = F.size(F.array_intersect("a.words", "b.words"))
    either = F.size("a.words") + F.size("b.words") - common
    short, long = F.least(F.size("a.words"), F.size("b.words")), F.greatest(F.size("a.words"), F.size("b.words"))
    return (a.join(b, (F.col("a.brand") == F.col("b.brand")) & (F.col("a.word") == F.col("b.word"))
                   & (F.col("a.id") < F.col("b.id")) & (short * below >= long * above))
            .filter(common * below >= either * above)
            .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct())


def product_families(sku: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Stored SKUs of one brand grouped by alike titles, directly or over others.

    SKUs with the same words are one title in the comparison.  The family is
    named by its smallest SKU_ID.  A title without words is like no other.
    """
    if not 0 < similarity <= 1:
        raise ValueError(f"similarity must be above 0 and at most 1, not {similarity}")
    skus = _first_rows(sku, "fk_brand_id", "Product", "BaseSize").withColumn("words", title_words("Product"))
    named = F.when((F.size("words") > 0) & F.col("fk_brand_id").isNotNull(), F.to_json("words")).otherwise(
        F.concat(F.lit("-"), "SKU_ID"))
    skus = skus.withColumn("_title", named)
    titles = (skus.groupBy("fk_brand_id", "_title").agg(F.min("SKU_ID").alias("id"), F.first("words").alias("words")))
    links = alike_titles(titles.filter("size(words) > 0").select("id", F.col("fk_brand_id").alias("brand"), "words"), similarity)
    linked = connected_components(links).withColumnsRenamed({"id": "_id", "component": "_smallest"})
    families = (titles.join(linked, F.col("id") == F.col("_id"), "left")
                .select(F.col("fk_brand_id").alias("_brand"), F.col("_title").alias("_words"),
                        F.coalesce("_smallest", "id").alias("family_id")))
    found = skus.join(families, F.col("fk_brand_id").eqNullSafe(F.col("_brand")) & (F.col("_title") == F.col("_words")))
    sizes = found.groupBy("family_id").agg(F.count(F.lit(1)).alias("family_size"))
    return found.join(sizes, "family_id").select("SKU_ID", "Product", "BaseSize", "family_id", "family_size")


# ---------------------------------------------------------------- keywords

def misfiled_products(sku: DataFrame) -> DataFrame:
    """The stored keyword that each row's title fits best, learned from other SKUs.

    A naive Bayes score over title words: each SKU teaches the words and keyword
    of its row with the lowest id, and its own part is taken out of all counts
    before its rows are scored.  Keywords that share no word with a title aren't
    considered; if none does, the one with most other SKUs is taken.
    """
    taught = _first_rows(sku, "KeyWord", "Product").select("SKU_ID", F.col("KeyWord").alias("own"),
                                                           title_words("Product").alias("own_words"))
    sizes = taught.groupBy(F.col("own").alias("keyword")).agg(F.count(F.lit(1)).alias("skus"))
    counts = (taught.select(F.col("own").alias("keyword"), F.explode("own_words").alias("word"))
              .groupBy("keyword", "word").agg(F.count(F.lit(1)).alias("holding")).join(sizes, "keyword"))
    rows = (sku.select("id", "SKU_ID", title_words("Product").alias("words")).join(taught, "SKU_ID")
            .select("id", "own", "own_words", F.size("words").alias("_words"), F.explode("words").alias("word")))
    is_own = F.col("keyword") == F.col("own")
    holding = F.col("holding") - (is_own & F.array_contains("own_words", F.col("word"))).cast("int")
    others = F.col("skus") - is_own.cast("int")
    # Words that a keyword lacks weigh the same for each of its titles: only the ones it has are joined.
    evidence = (rows.join(counts, "word").withColumn("_holding", holding).filter("_holding > 0")
                .groupBy("id", "keyword", others.alias("_others"), "_words")
                .agg(F.sum(F.log(1 + F.col("_holding") / SMOOTHING)).alias("_shared")))
    score = F.log("_others") - F.col("_words") * F.log(F.col("_others") + 2 * SMOOTHING) + F.col("_shared")
    # Rounded, since sums in another order may differ in the last digits; then the smallest keyword wins.
    best = (evidence.groupBy("id").agg(F.min(F.struct((-F.round(score, 9)).alias("score"), "keyword")).alias("best"))
            .select("id", F.col("best.keyword").alias("_best")))
    # Taking out one SKU can only bring the second largest keyword to the front.
    largest = (sizes.orderBy(F.desc("skus"), "keyword").limit(2)
               .select(F.array_sort(F.collect_list(F.struct((-F.col("skus")).alias("less"), "keyword")))).scalar())
    front = F.array_min(F.filter(F.transform("_largest", lambda k: F.struct(
        (k["less"] + (k["keyword"] == F.col("own")).cast("int")).alias("less"), k["keyword"].alias("keyword"))),
        lambda k: k["less"] < 0))["keyword"]
    found = (sku.select("id", "SKU_ID", "Product", "KeyWord").join(taught.select("SKU_ID", "own"), "SKU_ID")
             .join(best, "id", "left").withColumn("_largest", largest)
             .withColumn("predicted_keyword", F.coalesce("_best", front)))
    return found.select("id", "SKU_ID", "Product", "KeyWord", "predicted_keyword",
                        (F.col("predicted_keyword") != F.col("KeyWord")).alias("misfiled"))


# DuckDB oracle.
_CLEAN = (r"regexp_replace(regexp_replace(nfc_normalize({0}), '^[\s\p{{Z}}\x0b\x{{85}}]+|[\s\p{{Z}}\x0b\x{{85}}]+$', '', 'g'), "
          r"'[\s\p{{Z}}\x0b\x{{85}}]+', ' ', 'g')")
SKU_VERSIONS_SQL = f"""{LISTINGS_CTE_SQL},
o AS (SELECT SKU_ID, Created AS t, {_CLEAN.format("Product")} AS p, {_CLEAN.format("BaseSize")} AS b
      FROM (SELECT SKU_ID, Created, Product, BaseSize FROM sku_catalog UNION ALL SELECT SKU_ID, Created, Product, BaseSize FROM listings)),
w AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY SKU_ID, t ORDER BY p NULLS FIRST, b NULLS FIRST) = 1),
c AS (SELECT * FROM w WINDOW s AS (PARTITION BY SKU_ID ORDER BY t)
      QUALIFY row_number() OVER s = 1 OR lag(p) OVER s IS DISTINCT FROM p OR lag(b) OVER s IS DISTINCT FROM b)
SELECT SKU_ID, row_number() OVER s AS version, p AS Product, b AS BaseSize, t AS valid_from, lead(t) OVER s AS valid_to
FROM c WINDOW s AS (PARTITION BY SKU_ID ORDER BY t)
"""
