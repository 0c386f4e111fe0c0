"""Quality rules, periodic runs and whitened embeddings against plain versions, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import periodic_runs, text_quality, whitening

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _measures(text):
    words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
    runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    times = Counter(runs)
    repeated = {k + j for k, run in enumerate(runs) if times[run] > 1 for j in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_quality_measures_equal_plain_ones(spark, documents):
    made = random.Random(2)
    texts = [None, "", " \n\t ", "one", "\x0bfive words\x0cstand in\rline\n", "a b c d e " * 4, "é #|<> ü\n\né #|<> ü\n \n \n"]
    texts += ["".join(made.choice(["a", "b", "c", "long", "ß$"]) + made.choice("  \n\t") for _ in range(made.randrange(60)))
              for _ in range(60)]
    rows = [(k if k % 9 else None, t) for k, t in enumerate(texts)] + [(1, "")]
    docs = documents(rows).withColumn("words", F.lit(1)).withColumn("ratio", F.lit("x"))
    found = text_quality.judged_quality(docs, spark.createDataFrame([], "doc_id long")).collect()
    assert Counter((r.doc_id, *r[1:6], r.base_failed) for r in found) == Counter((k, *_measures(t)) for k, t in rows)
    assert all(r.kept == (not r.base_failed) for r in found)


def test_texts_unlike_the_trusted_ones_are_dropped(documents, spark):
    made = random.Random(4)
    prose = lambda: " ".join(made.choice("the of and to in river mill bread house walks sees finds old new small".split()) for _ in range(80))
    junk = lambda: " ".join(w + "%%" for w in prose().split())
    rows = [(k, prose() if k % 4 else junk()) for k in range(200)]
    trusted = spark.createDataFrame([(k,) for k in range(100) if k % 4], "doc_id long")
    found = text_quality.judged_quality(documents(rows), trusted).collect()
    assert {r.doc_id for r in found if not r.kept and not r.base_failed} == {k for k, _ in rows if k % 4 == 0}
    assert text_quality.judged_quality(documents([]), trusted).count() == 0


def test_slot_ratios_compare_trusted_and_all_shares(documents, spark):
    docs = documents([(1, "a b a"), (2, "c c"), (3, None)])
    ratios = text_quality.slot_ratios(docs, spark.createDataFrame([(1,), (1,), (None,)], "doc_id long"))
    grams = {1: [("a",), ("b",), ("a",), ("a", "b"), ("b", "a"), ("a",)], 2: [("c",), ("c",), ("c", "c"), ("c",)]}
    every = [g for part in grams.values() for g in part]
    prior = text_quality.PRIOR * text_quality.SLOTS
    for gram in set(every):
        share = every.count(gram) / len(every)
        want = np.log((grams[1].count(gram) + prior * share) / (len(grams[1]) + prior) / share)
        at = spark.range(1).select(text_quality.slot(F.xxhash64(*map(F.lit, gram)))).first()[0]
        assert ratios[at] == pytest.approx(want)


def _runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            smaller = any(words[start + k:start + length] == words[start:start + length - k] for k in range(1, period))
            if at > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            at += at == start
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_those_of_a_plain_search(documents):
    made = random.Random(6)
    texts = [None, "", "one", "la " * 5, "la " * 6, "a b " * 4 + "a", "x " + "é ö ü " * 5 + "é y"]
    for _ in range(300):
        words = []
        for _ in range(made.randrange(6)):
            words += (made.choices("abc", k=made.randrange(1, 6)) * 9)[:made.randrange(1, 40)]
        texts.append(made.choice([" ", "\n", " \t"]).join(words))
    rows = [(k if k % 11 else None, t) for k, t in enumerate(texts)] + [(7, "la " * 6)]
    found = periodic_runs.collapsed_runs(documents(rows).withColumn("runs", F.lit(0))).collect()
    want = []
    for k, text in rows:
        words = WORD.findall(text or "")
        runs = _runs(words)
        again = {at for start, length, period in runs for at in range(start + period, start + length)}
        want.append((k, tuple(runs), " ".join(w for at, w in enumerate(words) if at not in again)))
    assert Counter((r.doc_id, tuple(map(tuple, r.runs)), r.text) for r in found) == Counter(want)
    assert periodic_runs.run_summary(documents([])).count() == 0


def test_the_run_with_most_periods_is_named(documents):
    found = periodic_runs.run_summary(documents([(1, "a b " * 4 + "c " * 7 + "d " * 7), (2, "no run")])).collect()
    assert [tuple(r[:6]) for r in sorted(found)] == [(1, 3, 8, 7, 1, 7000), (2, 0, None, None, None, None)]


def test_singular_values_and_directions_of_awkward_matrices():
    made = np.random.default_rng(3)
    plain = made.standard_normal((30, 12))
    for a in (plain, np.eye(9) * 3, plain[:, :1] @ np.ones((1, 7)), np.round(plain), plain * 10.0 ** np.arange(-9, 3), np.zeros((4, 3)),
              plain[:5], np.ones((1, 1))):
        want = np.zeros(a.shape[1])
        exact = np.linalg.svd(a, compute_uv=False)
        want[:len(exact)] = exact
        diagonal, above, _ = whitening.bidiagonal(a)
        assert whitening.singular_values(diagonal, above) == pytest.approx(want, abs=1e-13 * want.max() + 1e-300)
        values, directions = whitening.leading_directions(a, 4)
        assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-13)
        assert np.allclose(a.T @ (a @ directions), directions * values ** 2, atol=1e-12 * want.max() ** 2)


def test_whitened_components_equal_a_plain_decomposition(spark):
    made = np.random.default_rng(5)
    vectors = (made.standard_normal((80, 6)) * [3, 2.5, 2, 1, 0.5, 0.1]).round(3).tolist()
    rows = [(k, v) for k, v in enumerate(vectors)] + [(0, vectors[3]), (None, vectors[4]), (4, vectors[4])]
    odd = [(90, None), (91, [1.0, None] + [0.0] * 4), (92, [float("nan")] * 6), (93, [float("inf")] + [0.0] * 5)]
    table = spark.createDataFrame([(k, v, 1) for k, v in rows + odd], "vec_id long, embedding array<double>, n int")
    found = whitening.whitened_components(table).toPandas()
    assert len(found) == 4 * len(rows)
    x = np.floor(256 * np.array([v for _, v in rows])).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    variance, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    for k in range(4):
        mine = found[found.component == k + 1]
        want = (x - sums / n) @ directions[:, -1 - k] / np.sqrt(variance[-1 - k])
        got = mine.whitened.to_numpy()
        assert min(np.abs(np.sort(got) - np.sort(sign * want)).max() for sign in (1, -1)) < 1e-10
        assert sorted(mine.deviation) == sorted(((n * x - sums) ** 2).sum(1).tolist())
        assert mine.explained.iloc[0] == pytest.approx(variance[-1 - k] / variance.sum())
    assert set(found.n) == {n} and found.identity_error.iloc[0] < 1e-12


def test_whitening_without_variation_or_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [1.0, 2.0, 0.0])], "vec_id long, embedding array<float>")
    found = whitening.whitened_components(table).collect()
    assert len(found) == 9 and {(r.n, r.deviation, r.whitened, r.explained) for r in found} == {(1, 0, None, 0.0)}
    assert whitening.whitened_components(table.filter("vec_id > 5")).count() == 0
