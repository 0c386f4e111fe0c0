"""Batch-keyed catalog writes and the streaming loads."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from compare import _norm, data_dir
from shelfwatch.plans import jobs
from shelfwatch.schemas import RAW_LISTINGS
from shelfwatch.session import fresh_dir

# Made-up deliveries: three batches, with repeats, a late row and a NULL count.
ROWS = [
    (1, "Coffee", "Alba", "A1", "Ground", "2,50 €", "10", "4.5/5", "2024-01-15 08:00:00"),
    (1, "Coffee", "Alba", "A1", "Ground", "2,50 €", "10", "4.5/5", "2024-01-15 08:00:00"),
    (1, "Coffee", "Brio", "B1", "Pods", "3,75 €", "20", "3.9/5", "2024-01-15 08:00:00"),
    (1, "Coffee", "Brio", "B1", "Pods", "bad", "20", "3.9/5", "2024-01-15 08:00:00"),
    (2, "Cocoa", "Alba", "A2", "Beans", "12,00 €", None, "4/5", "2024-02-15 08:00:00"),
    (2, "Cocoa", "Cima", "C1", "Dark bar", "1,99 €", "3", None, "2024-02-15 08:00:00"),
    (3, "Coffee", "Alba", "A1", "Ground", "2,40 €", "12", "4.6/5", "2024-03-15 08:00:00"),
    (3, "Coffee", "Brio", "B1", "Pods", "9,99 €", "1", "1/5", "2024-01-01 08:00:00"),
]


def _raw(spark, rows):
    full = [(b, kw, brand, sku, prod, price, ratings, stars, create, f"https://s/{sku}", f"https://i/{sku}",
             None, "scrapping") for b, kw, brand, sku, prod, price, ratings, stars, create in rows]
    return spark.createDataFrame(full, RAW_LISTINGS)


def _rows(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def _deliver(spark, rows, landing, name):
    _raw(spark, rows).coalesce(1).write.parquet(os.path.join(landing, name))


def _values(catalog):
    """The catalog view without ids, which follow the order of loads."""
    view = catalog.view()
    return _rows(view.toDF(*[f"c{k}" for k in range(len(view.columns))]).drop("c0", "c2"))


def test_market_share_run_is_stored_once(spark):
    folder, table = data_dir("sf0.001"), fresh_dir(spark, "report")
    first = jobs.market_share_job(spark, folder, report_table=table).count()
    again = jobs.market_share_job(spark, folder, report_table=table)
    assert again.count() == first == again.select("SKU_ID", "Price").distinct().count()
