"""Helpers to compare a Spark result with DuckDB SQL or with plain rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("raw_listings", "result_pages", "brand_catalog", "sku_catalog", "sku_prices",
          "sku_ratings", "sku_history")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> Counter:
    """Multiset of normalized row tuples of a pandas frame."""
    out: Counter = Counter()
    for rec in df[columns].itertuples(index=False, name=None):
        out[tuple(_norm(v) for v in rec)] += 1
    return out


def spark_rows(sdf) -> tuple[list[str], Counter]:
    """Columns and row multiset of a Spark DataFrame (collected; test sizes)."""
    cols = sdf.columns
    rows: Counter = Counter()
    for r in sdf.collect():
        rows[tuple(_norm(v) for v in r)] += 1
    return cols, rows


def assert_same(sdf, sql: str, con: duckdb.DuckDBPyConnection, label: str = "") -> int:
    """Assert the Spark result equals the SQL result as a multiset of rows
    (column order taken from Spark, names matched case-sensitively)."""
    cols, got = spark_rows(sdf)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    missing = [c for c in cols if c not in names]
    assert not missing, f"{label}: SQL lacks columns {missing}"
    pick = [names.index(c) for c in cols]
    want: Counter = Counter()
    for rec in cur.fetchall():
        want[tuple(_norm(rec[i]) for i in pick)] += 1
    if got != want:
        extra = list((got - want).items())[:5]
        lost = list((want - got).items())[:5]
        raise AssertionError(f"{label}: {sum(got.values())} rows vs {sum(want.values())} expected\n"
                             f"only in Spark: {extra}\nonly in SQL: {lost}")
    return sum(got.values())
