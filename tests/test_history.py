"""Ordered history questions on skewed, made-up observations."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from compare import _norm

from shelfwatch.operators import history
from shelfwatch.schemas import HISTORY

START = dt.datetime(2025, 1, 1, 6, 0)


@pytest.fixture(scope="module")
def observations(spark):
    rng = random.Random(7)
    rows, next_id = [], 1
    # One SKU holds most rows, spread over 40 days, with runs of equal prices,
    # repeated times and NULL counts; a few small SKUs fill the rest.
    for sku, n, days in (("HOT", 3000, 40), ("A", 30, 5), ("B", 1, 1), ("C", 12, 12)):
        price = 100
        for _ in range(n):
            if rng.random() < 0.2:
                price = rng.choice([90, 100, 110, 120])
            t = START + dt.timedelta(days=rng.randrange(days), minutes=rng.choice([0, 0, 5, 30]))
            ratings = None if rng.random() < 0.1 else rng.randrange(50)
            rows.append((next_id, sku, 1, price, ratings, "4/5", t))
            next_id += 1
    rng.shuffle(rows)
    return spark.createDataFrame(rows, HISTORY).repartition(5), rows


def _ordered(rows):
    by_sku = defaultdict(list)
    for r in rows:
        by_sku[r[1]].append(r)
    for sku in by_sku:
        by_sku[sku].sort(key=lambda r: (r[6], r[0]))
    return by_sku


def test_price_changes_match_a_plain_scan(observations):
    df, rows = observations
    want = Counter()
    for sku, seq in _ordered(rows).items():
        for prev, cur in zip(seq, seq[1:]):
            if prev[3] != cur[3]:
                want[(sku, cur[6], prev[3], cur[3], _norm((cur[3] - prev[3]) / prev[3] * 100))] += 1
    got = Counter(tuple(_norm(v) for v in r) for r in history.price_change_events(df).collect())
    assert got == want


def test_price_intervals_match_a_plain_scan(observations):
    df, rows = observations
    want = Counter()
    for sku, seq in _ordered(rows).items():
        runs = []
        for r in seq:
            if runs and runs[-1][0] == r[3]:
                runs[-1][2] += 1
            else:
                runs.append([r[3], r[6], 1])
        for i, (price, start, n) in enumerate(runs):
            end = runs[i + 1][1] if i + 1 < len(runs) else None
            want[(sku, price, start, end, n)] += 1
    got = Counter(tuple(r) for r in history.price_validity_intervals(df).collect())
    assert got == want


def test_next_in_order(spark, observations):
    df, rows = observations
    nxt = history.previous_in_order(df.select("SKU_ID", "created", "id"), "SKU_ID", ["created", "id"], ["id"],
                                    history._hour("created"), descending=True)
    got = {r.id: (r._prev.id if r._prev else None) for r in nxt.collect()}
    for seq in _ordered(rows).values():
        for a, b in zip(seq, seq[1:] + [None]):
            assert got[a[0]] == (b[0] if b else None)


def test_latest_and_as_of(observations):
    df, rows = observations
    cut = START + dt.timedelta(days=3)
    got = {r.SKU_ID: (r.Price, r.Ratings, r.observed_at) for r in history.catalog_as_of(df, cut).collect()}
    for sku, seq in _ordered(rows).items():
        before = [r for r in seq if r[6] <= cut]
        if not before:
            assert sku not in got
            continue
        def newest(r):
            return (r[6], r[3], (r[4] is not None, r[4] or 0))

        best = max(before, key=newest)
        assert got[sku] == (best[3], best[4], best[6])
