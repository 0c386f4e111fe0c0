"""Parsing rules for raw listing text and the rating-block patterns."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwatch.functions import (
    edge_trim,
    parse_price,
    parse_review_count,
    parse_snapshot_time,
    review_count_rejected,
    year_month,
)
from shelfwatch.operators.extract import review_count, stars

NBSP, NNBSP = "\u00a0", "\u202f"  # no-break and narrow no-break spaces


def _eval(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_price_keeps_every_ascii_digit(spark):
    cases = {"2,35 €": 235, "1 299,00 €": 129900, "12 €": 12, "2,5 €": 25, "-3,00 €": 300,
             "2 x 1,50 €": 2150, f"2,35{NBSP}€": 235, f"1{NNBSP}299,00{NBSP}€": 129900,
             "Indisponible": None, None: None, "99999999999": None, "2147483647": 2147483647}
    assert _eval(spark, list(cases), parse_price) == list(cases.values())


def test_review_count_trims_controls_and_rejects_non_integers(spark):
    cases = {"12": (12, False), "+5": (5, False), " 12 ": (12, False), "\t7\n": (7, False),
             "-2": (-2, False), "1.0": (None, True), "": (None, True), "12 avis": (None, True),
             "99999999999": (None, True), None: (None, False), f"{NBSP}12": (None, True)}
    got_values = _eval(spark, list(cases), parse_review_count)
    got_flags = _eval(spark, list(cases), review_count_rejected)
    assert list(zip(got_values, got_flags)) == list(cases.values())


def test_snapshot_time_is_exact_and_zone_less(spark):
    cases = {"2024-03-05 06:00:00": dt.datetime(2024, 3, 5, 6, 0),
             "2026-12-31 23:59:59": dt.datetime(2026, 12, 31, 23, 59, 59),
             "2024-03-05": None, "2024-3-5 6:00:00": None, "2024-02-30 06:00:00": None,
             "2024-02-29 06:00:00": dt.datetime(2024, 2, 29, 6, 0), "2025-02-29 06:00:00": None,
             "2024-03-05 24:00:00": None, "2024-03-05 06:00:60": None, "2024-03-05 06:00:00 ": None,
             "2024-03-05T06:00:00": None, None: None}
    got = _eval(spark, list(cases), parse_snapshot_time)
    assert got == list(cases.values())
    df = spark.createDataFrame([("2024-03-05 06:00:00",)], "v string")
    assert df.select(parse_snapshot_time("v")).schema.fields[0].dataType.simpleString() == "timestamp_ntz"


def test_snapshot_time_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        # 02:30 on this day does not exist in Paris; a zone-less time keeps it.
        got = _eval(spark, ["2026-03-29 02:30:00"], parse_snapshot_time)
        assert got == [dt.datetime(2026, 3, 29, 2, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_year_month(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 5, 6),)], "t timestamp_ntz")
    assert df.select(year_month("t")).first()[0] == "2024_03"


def test_edge_trim_keeps_no_break_spaces(spark):
    got = _eval(spark, [f"\n  Alba \t", f"{NBSP}Alba{NBSP}", "   ", None], edge_trim)
    assert got == ["Alba", f"{NBSP}Alba{NBSP}", "", None]


@pytest.mark.parametrize("text,expected", [
    ("(128)", "128"), ("4,5 (12) (7)", "12"), ("(1 204)", None), ("12 avis", None), (None, None),
    ("(avis vérifiés)", None), ("()", None),
])
def test_review_count_pattern(spark, text, expected):
    assert _eval(spark, [text], review_count) == [expected]


@pytest.mark.parametrize("text,expected", [
    ("Note de 4.5 sur 5", "4.5/5"), ("Note moyenne de 4,2 sur 5", "4,2/5"),
    ("Note de 4 sur 5 de 12 avis", "12 avis"), ("Note de", ""), ("4 sur 5", None), (None, None),
    ("  Note moyenne de 3.8 sur 5  ", "3.8/5"),
])
def test_stars_pattern(spark, text, expected):
    assert _eval(spark, [text], stars) == [expected]
