"""The parsing expressions against plain-Python statements of the same rules,
on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwatch.functions import parse_price, parse_review_count, parse_snapshot_time, review_count_rejected

INT_MAX = 2**31 - 1
PRICE_CHARS = st.sampled_from(list("0123456789 ,.-x€") + [" ", " ", "٣", "a"])
COUNT_CHARS = st.sampled_from(list("0123456789+-. ") + ["\t", "\n", " ", "٣", "x"])


def price_rule(text):
    if text is None:
        return None
    digits = "".join(ch for ch in text if "0" <= ch <= "9")
    return int(digits) if digits and int(digits) <= INT_MAX else None


def count_rule(text):
    if text is None:
        return None, False
    t = text
    while t and ord(t[0]) <= 0x20:
        t = t[1:]
    while t and ord(t[-1]) <= 0x20:
        t = t[:-1]
    if re.fullmatch(r"[+-]?[0-9]+", t, flags=re.ASCII) and -(2**31) <= int(t) <= INT_MAX:
        return int(t), False
    return None, True


def time_rule(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _eval(spark, values, *fns):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return df.select(*[fn(F.col("v")).alias(f"c{i}") for i, fn in enumerate(fns)]).collect()


SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(PRICE_CHARS, max_size=14)), min_size=1, max_size=40))
def test_price_rule(spark, values):
    got = [r.c0 for r in _eval(spark, values, parse_price)]
    assert got == [price_rule(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(COUNT_CHARS, max_size=12)), min_size=1, max_size=40))
def test_review_count_rule(spark, values):
    got = [(r.c0, r.c1) for r in _eval(spark, values, parse_review_count, review_count_rejected)]
    assert got == [count_rule(v) for v in values]


DATES = st.builds(
    lambda y, mo, d, h, mi, s: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
    st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
    st.integers(0, 61), st.integers(0, 61))


@SETTINGS
@given(st.lists(st.one_of(st.none(), DATES, st.text(max_size=20)), min_size=1, max_size=40))
def test_snapshot_time_rule(spark, values):
    got = [r.c0 for r in _eval(spark, values, parse_snapshot_time)]
    assert got == [time_rule(v) for v in values]
