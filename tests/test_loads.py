"""Catalog loads: ids, winners, late rows, repeats and batch order."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from compare import _norm
from shelfwatch.operators import reports
from shelfwatch.schemas import RAW_LISTINGS, SKU

T1, T2 = "2024-01-15 08:00:00", "2024-02-15 08:00:00"


def _raw(spark, rows):
    full = [(b, kw, brand, sku, prod, price, ratings, stars, create, f"https://s/{sku}", f"https://i/{sku}",
             "1 kg", "scrapping") for b, kw, brand, sku, prod, price, ratings, stars, create in rows]
    return spark.createDataFrame(full, RAW_LISTINGS)


TWO_BATCHES = [
    (1, "Coffee", "Alba", "A1", "Ground", "2,50 €", "10", "4.5/5", T1),
    (1, "Coffee", "Alba", "A1", "Ground", "2,50 €", "10", "4.5/5", T1),
    (1, "Coffee", "Alba", "A2", "Beans", "12,00 €", "7", "4/5", T1),
    (1, "Coffee", "Brio", "B1", "Pods", "3,75 €", "20", "3.9/5", T1),
    (2, "Cocoa", "Alba", "A2", "Beans", "12,00 €", None, "4/5", T2),
    (2, "Cocoa", "Brio", "B1", "Cocoa pods", "3,00 €", "25", "4/5", T2),
    (2, "Cocoa", "Cima", "C1", "Dark bar", "1,99 €", None, None, T2),
]


def _ts(s):
    return dt.datetime.fromisoformat(s)


def _check_two_batch_catalog(catalog):
    assert sorted(tuple(r) for r in catalog.brand.collect()) == [(1, "Alba"), (2, "Brio"), (3, "Cima")]
    skus = {r.SKU_ID: (r.id, r.fk_brand_id, r.KeyWord, r.Product) for r in catalog.sku.collect()}
    assert skus == {"A1": (1, 1, "Coffee", "Ground"), "A2": (2, 1, "Coffee", "Beans"),
                    "B1": (3, 2, "Coffee", "Pods"), "C1": (4, 3, "Cocoa", "Dark bar")}
    t1, t2 = _ts(T1), _ts(T2)
    prices = {r.SKU_ID: (r.id, r.Price, r.created, r.updated, r.fk_sku_id) for r in catalog.prices.collect()}
    assert prices == {"A1": (1, 250, t1, t1, 1), "A2": (2, 1200, t1, t2, 2), "B1": (3, 300, t1, t2, 3),
                      "C1": (4, 199, t2, t2, 4)}
    ratings = {r.SKU_ID: (r.Ratings, r.Stars, r.created, r.updated) for r in catalog.ratings.collect()}
    assert ratings == {"A1": (10, "4.5/5", t1, t1), "A2": (None, None, t1, t2), "B1": (25, "4/5", t1, t2),
                       "C1": (None, None, t2, t2)}
    hist = catalog.history.collect()
    assert len(hist) == 7 and sorted(r.id for r in hist) == list(range(1, 8))
    a2_late = [r for r in hist if r.SKU_ID == "A2" and r.created == t2]
    assert [(r.historical_ratings, r.historical_stars) for r in a2_late] == [(None, "4/5")]
    share = {r.SKU_ID: (r.RevenueIndex, r.TotalRevenue, r.Proportion, r.Ratings)
             for r in reports.market_share(catalog.sku, catalog.ratings, catalog.prices, T2).collect()}
    assert share == {"A1": (2500, 10000, 25.0, 10), "A2": (0, 10000, 0.0, 0), "B1": (7500, 10000, 75.0, 25),
                     "C1": (0, 0, None, 0)}


def test_revenue_index_is_64_bit(spark):
    sku = spark.createDataFrame([(1, 1, "S", "k", "p", "u", "i", None, "scrapping", _ts(T1))], SKU)
    ratings = spark.createDataFrame([(1, "S", 50000, "4/5", _ts(T1), _ts(T1), 1)],
                                    "id bigint, SKU_ID string, Ratings int, Stars string, created timestamp_ntz, "
                                    "updated timestamp_ntz, fk_sku_id bigint")
    prices = spark.createDataFrame([(1, "S", 50000, _ts(T1), _ts(T1), 1)],
                                   "id bigint, SKU_ID string, Price int, created timestamp_ntz, "
                                   "updated timestamp_ntz, fk_sku_id bigint")
    row = reports.market_share(sku, ratings, prices, T1).first()
    assert row.RevenueIndex == 2_500_000_000 and row.Proportion == 100.0


def _tables(catalog):
    return {n: Counter(tuple(_norm(v) for v in r) for r in t.collect()) for n, t in catalog.tables().items()}
