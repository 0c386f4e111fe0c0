"""Promotions, unit prices, sponsored cards, load reports and repair on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pages import render_page
from pyspark.sql import functions as F

from shelfwatch.operators import extract, price_checks, promotions, repair
from shelfwatch.schemas import CATALOG_TABLES, HISTORY

START = dt.datetime(2026, 3, 1, 6)


def _history(spark, prices):
    """One SKU's history from ``(day, price)``."""
    rows = [(k, "a", 1, price, None, None, START + dt.timedelta(days=day)) for k, (day, price) in enumerate(prices)]
    return spark.createDataFrame(rows, HISTORY)


def test_promotions_end_when_the_regular_price_is_back(spark):
    history = _history(spark, [
        (0, 100), (5, 80), (6, 60), (6, 50), (7, 70), (9, 100),   # the fall within the cut is part of it
        (10, 90), (40, 90), (40.5, 100),                          # too long by half a day
        (60, 70), (90, 100)])                                     # exactly 30 days, over a period's edge
    found = promotions.promotion_periods(history).orderBy("starts_at").collect()
    assert [((r.starts_at - START).days, (r.ends_at - START).days, r.regular_price, r.promo_price, r.observations)
            for r in found] == [(5, 9, 100, 60, 4), (60, 90, 100, 70, 1)]
    assert promotions.promotion_periods(history.limit(0)).count() == 0
    assert promotions.promotion_periods(history, 31).count() == 3


def test_pack_sizes(spark):
    texts = {"6 x 50 cl": ("L", 3.0), "375 g": ("kg", 0.375), "1,5 L": ("L", 1.5), "2 X 0.25KG": ("kg", 0.5), "20 sachets": (None, None),
             "0 g": (None, None), "-5 g": (None, None), "": (None, None), None: (None, None), "5 g net": (None, None), "750 mg": ("kg", 0.00075)}
    unit, amount, parts = price_checks.pack_quantity(F.col("size"))
    rows = spark.createDataFrame([(t,) for t in texts], "size string").select("size", unit.alias("u"), (amount / parts).alias("q"))
    assert {r["size"]: (r.u, r.q) for r in rows.collect()} == texts


def test_sponsored_cards_are_under_more_than_half_of_the_keywords(spark):
    def page(*skus):
        return render_page(None, [{"sku": s} for s in skus])

    rows = [("k1", page("s", "a", "h")), ("k1", page("s", "a", "h")), ("k2", page("s", "b", "h")), ("k3", page("s")), ("k4", None)]
    pages = spark.createDataFrame(rows, "KeyWord string, html string")
    found = {r.KeyWord: (r.cards, r.sponsored_cards, r.share) for r in extract.sponsored_card_share(pages).collect()}
    assert found == {"k1": (6, 2, 100 * 2 / 6), "k2": (3, 1, 100 / 3), "k3": (1, 1, 100.0), "k4": (0, 0, None)}


def test_repairing_twice_changes_nothing(spark):
    t = START
    rows = {
        "brand_catalog": [(1, "x"), (2, "x \n"), (3, "X")],
        "sku_catalog": [(7, 2, "a", "k", "p", "u", "i", None, "s", t), (8, 1, "a", "k2", "p", "u", "i", None, "s", t),
                        (9, 99, "b", "k", "p", "u", "i", None, "s", t)],
        "sku_prices": [(1, "a", 10, t, t, 7), (2, "a", 20, t, t + dt.timedelta(1), 8), (3, "z", 5, t, t, 55), (4, "z", 6, t, t, 55)],
        "sku_ratings": [(1, "a", None, None, t, t, 8)],
        "sku_history": [(1, "a", 7, 10, None, None, t), (2, "a", 8, 20, None, None, t), (3, "a", 8, 20, None, None, t)],
    }
    before = {n: spark.createDataFrame(r, CATALOG_TABLES[n]) for n, r in rows.items()}
    once = repair.repaired_tables(before)
    twice = repair.repaired_tables(once)
    for name in rows:
        assert sorted(map(str, once[name].collect())) == sorted(map(str, twice[name].collect()))
    assert [once[n].count() for n in rows] == [2, 2, 3, 1, 3]
    found = {r.id: (r.fk_brand_id, r.Brand, r.merged_rows, r.Price, r.history_rows)
             for r in repair.repair_summary(before["sku_catalog"], once).collect()}
    assert found == {7: (1, "x", 2, 20, 3), 9: (99, None, 1, None, 0)}
