"""Price bands, revenue shares and approximate statistics."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from shelfwatch.operators import reports
from shelfwatch.operators.normalize import normalize_listings
from shelfwatch.schemas import LISTINGS
from shelfwatch.sources.tables import read_table

T = dt.datetime(2024, 1, 15, 8)


def _listings(spark, rows):
    full = [("Coffee", sku, "Alba", product, price, 1, "4/5", "2024_01", T, "u", "i", None, "scrapping")
            for sku, product, price in rows]
    return spark.createDataFrame(full, LISTINGS)


def _bands(df):
    return sorted({(r.Partition, r.PriceRange, r.TotalProductsInRange, r.AveragePriceInRange)
                   for r in df.collect()})


SIX = [(f"S{i}", f"P{i}", 100 * i) for i in range(1, 7)]


def test_default_bands_put_single_rows_in_tile_one(spark):
    assert _bands(reports.price_bands(_listings(spark, SIX))) == [(1, "100 - 600", 6, 350.0)]


def test_bands_tiled_by_keyword(spark):
    got = _bands(reports.price_bands_by_keyword(_listings(spark, SIX)))
    assert got == [(1, "100 - 200", 2, 150.0), (2, "300 - 400", 2, 350.0), (3, "500 - 500", 1, 500.0),
                   (4, "600 - 600", 1, 600.0)]


def test_equal_labels_pool_their_average(spark):
    rows = [("X1", "X", 100), ("X2", "X", 100), ("Y1", "Y", 400), ("Y2", "Y", 400), ("Z1", "Z", 100),
            ("Z2", "Z", 400)]
    assert _bands(reports.price_bands(_listings(spark, rows))) == [(1, "100 - 400", 3, 250.0),
                                                                  (2, "100 - 400", 3, 250.0)]


def test_quartile_remainder_goes_to_early_tiles(spark):
    rows = [(f"S{i}", "P", 10 * i) for i in range(7)]
    tiles = [r.Partition for r in reports.price_quartile(_listings(spark, rows)).orderBy("Price").collect()]
    assert tiles == [1, 1, 2, 2, 3, 3, 4]


def test_market_share_sums_to_100_per_keyword(spark):
    d = data_dir("sf0.01")
    share = reports.market_share(read_table(spark, d, "sku_catalog"), read_table(spark, d, "sku_ratings"),
                                 read_table(spark, d, "sku_prices"), T)
    sums = share.groupBy("KeyWord").agg(F.sum("Proportion").alias("s"), F.max("TotalRevenue").alias("t"))
    for r in sums.collect():
        if r.t:
            assert r.s == pytest.approx(100.0, abs=1e-9)
    assert share.select("Created").distinct().collect()[0][0] == T


def test_approx_quartiles_rank_error_within_one_percent(spark):
    d = data_dir("sf0.01")
    history, sku = read_table(spark, d, "sku_history"), read_table(spark, d, "sku_catalog")
    got = {r.KeyWord: (r.q1, r.q2, r.q3) for r in reports.approx_price_quartiles(history, sku).collect()}
    exact = (history.join(sku.select(F.col("id").alias("fk_sku_id"), "KeyWord"), "fk_sku_id")
             .groupBy("KeyWord").agg(F.sort_array(F.collect_list("historical_price")).alias("p")))
    for r in exact.collect():
        prices, n = r.p, len(r.p)
        q = got[r.KeyWord]
        assert q[0] <= q[1] <= q[2]
        for value, frac in zip(q, (0.25, 0.5, 0.75)):
            lo, hi = bisect_left(prices, value), bisect_right(prices, value)
            target = frac * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_distinct_skus_within_five_percent(spark):
    listings = normalize_listings(read_table(spark, data_dir("sf0.01"), "raw_listings"))
    approx = {(r.KeyWord, r.YearMonth): r.skus for r in reports.approx_distinct_skus(listings).collect()}
    exact = listings.groupBy("KeyWord", "YearMonth").agg(F.count_distinct("SKU_ID").alias("n")).collect()
    for r in exact:
        assert abs(approx[(r.KeyWord, r.YearMonth)] - r.n) <= max(1, 0.05 * r.n)


def test_lower_median(spark):
    df = spark.createDataFrame([("a", v) for v in (5, 1, 3, 9)] + [("b", v) for v in (2, 2, 7)],
                               "g string, v int")
    got = {r.g: r.m for r in reports.lower_median(df, ["g"], "v", "m").collect()}
    assert got == {"a": 3, "b": 2}
