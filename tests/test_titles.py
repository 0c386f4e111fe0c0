"""Product families, misfiled products, versions and captures on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import re
import unicodedata
from fractions import Fraction

import pytest
from pages import render_page

from shelfwatch.operators import captures, share_history, titles
from shelfwatch.schemas import CATALOG_TABLES

START = dt.datetime(2026, 3, 1, 6)


def _catalog(spark, rows):
    """A SKU table from ``(SKU_ID, brand, keyword, title)``."""
    full = [(k, brand, sku, keyword, title, "u", "i", None, "s", START) for k, (sku, brand, keyword, title) in enumerate(rows)]
    return spark.createDataFrame(full, CATALOG_TABLES["sku_catalog"])


def _plain_words(title):
    bare = "".join(c for c in unicodedata.normalize("NFD", title) if not unicodedata.combining(c))
    return frozenset(re.findall(r"[^\W_]+", bare.lower()))


@pytest.mark.parametrize("similarity", [0.8, 0.5])
def test_families_equal_those_of_all_pairs(spark, similarity):
    made = random.Random(3)
    names = ["thé", "THE", "vert", "bio", "noir", "l'eau", "6x", "crème", "doux", "œuf", "lait"]
    rows = [(f"s{k:03}", made.choice([1, 2]), "k", " ".join(made.sample(names, made.randrange(1, 8)))) for k in range(120)]
    rows += [("t1", 1, "k", "..."), ("t2", 1, "k", "..."), ("t3", 1, "k", ""), ("s000", 1, "k", "a later row of the SKU")]
    first = {}
    for sku, brand, _, title in rows:
        first.setdefault(sku, (brand, _plain_words(title)))
    family = {sku: sku for sku in first}
    for a in sorted(first):
        for b in sorted(first):
            (brand, x), (other, y) = first[a], first[b]
            if a < b and brand == other and x & y and Fraction(len(x & y), len(x | y)) >= Fraction(str(similarity)):
                low, high = sorted((family[a], family[b]))
                family = {s: low if f == high else f for s, f in family.items()}
    found = {r.SKU_ID: (r.family_id, r.family_size) for r in titles.product_families(_catalog(spark, rows), similarity).collect()}
    assert found == {s: (f, list(family.values()).count(f)) for s, f in family.items()}
    assert len(set(family.values())) < len(family)
    assert titles.product_families(_catalog(spark, []), similarity).count() == 0


def test_a_sku_does_not_teach_its_own_keyword(spark):
    kinds = {"tea": ["green tea", "black tea", "mint tea"], "milk": ["whole milk", "oat milk"], "rice": ["long rice", "round rice"]}
    rows = [(f"{k}{n}", 1, k, f"{title} {n % 4}") for k, some in kinds.items() for n, title in enumerate(some * 5)]
    rows += [("odd", 1, "milk", "Green TEA "), ("odd", 1, "milk", "black tea"), ("none", 1, "milk", "?")]

    def predicted(rows):
        return {r.id: r.predicted_keyword for r in titles.misfiled_products(_catalog(spark, rows)).collect()}

    before = predicted(rows)
    assert [before[k] for k in range(len(rows))] == [keyword for _, _, keyword, _ in rows[:-3]] + ["tea"] * 3
    for moved in ("odd", "none", "tea0", "rice3"):
        after = predicted([(s, b, "rice" if s == moved else k, t) for s, b, k, t in rows])
        own = [k for k, row in enumerate(rows) if row[0] == moved]
        assert [after[k] for k in own] == [before[k] for k in own]
    assert predicted([("a", 1, "tea", "x"), ("a", 1, "milk", "x")]) == {0: None, 1: None}
    assert predicted([("a", 1, "tea", "x"), ("b", 1, "milk", "y")]) == {0: "milk", 1: "tea"}


def test_versions_ignore_form_and_repeats_but_keep_returns(spark):
    def at(day):
        return START + dt.timedelta(day)
    sku = _catalog(spark, [("a", 1, "k", "Crème  bio")])
    seen = [("a", "Crème bio ", None, at(1)), ("a", "Crème", "1 kg", at(3)), ("a", "Crème", None, at(3)),
            ("a", "Crème bio", None, at(4)), ("a", "Crème bio", None, at(4)), ("a", "Crème", None, at(2))]
    listings = spark.createDataFrame(seen, "SKU_ID string, Product string, BaseSize string, Created timestamp_ntz")
    found = sorted(tuple(r) for r in titles.sku_versions(sku, listings).collect())
    assert found == [("a", 1, "Crème bio", None, at(0), at(2)), ("a", 2, "Crème", None, at(2), at(4)),
                     ("a", 3, "Crème bio", None, at(4), None)]


def test_coverage_counts_a_capture_once(spark):
    page, half = render_page(["A", " B ", "C"], []), render_page(["A", "B"], [], width=50)
    rows = [(1, "k", 1, START, page), (2, "k", 1, START, page), (3, "k", 1, START + dt.timedelta(1), half),
            (4, "k", 7, START + dt.timedelta(2), page), (5, "k", 0, START, None)]
    pages = spark.createDataFrame(rows, "page_id long, KeyWord string, brand_index int, fetched_at timestamp_ntz, html string")
    found = {r.Brand: tuple(r)[2:] for r in captures.capture_coverage(pages).collect()}
    last = START + dt.timedelta(2)
    assert found == {"A": (0, 0, None, last), "B": (2, 1, START, last), "C": (0, 0, None, last)}


def test_the_last_point_at_a_time(spark):
    points = [("a", START, 5), ("a", START, 7), ("a", START + dt.timedelta(3), None), ("a", START + dt.timedelta(5), 2)]
    asked = [("a", START - dt.timedelta(1), 0), ("a", START, 1), ("a", START + dt.timedelta(4), 2), ("a", START + dt.timedelta(9), 3),
             ("b", START, 4)]
    found = share_history.latest_at(spark.createDataFrame(points, "k string, at timestamp_ntz, n int"),
                                    spark.createDataFrame(asked, "k string, at timestamp_ntz, place int"), "k", "n")
    assert {r.place: r.n for r in found.collect()} == {0: None, 1: 7, 2: 7, 3: 2, 4: None}
