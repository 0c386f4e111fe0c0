"""Near duplicates and repeated spans against plain Python versions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shelfwatch.llm import lattice, repeated_spans, simhash
from shelfwatch.llm.cells import dealt_cells, groups
from shelfwatch.operators.components import connected_components


def _components(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_components_of_a_chain_a_hub_and_odd_links(spark):
    links = [(k, k + 1) for k in range(1, 60)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3), (5, 4), (5, 4)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 1 for k in range(2, 61)}, **{k: 100 for k in range(101, 140)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_every_pair_of_a_crowd_meets_once(spark):
    rows = spark.range(40).selectExpr("id", "id % 2 as key")

    def pairs(batches):
        import pyarrow as pa
        for group in groups(batches):
            ids, part, across = group["id"].to_pylist(), group["part"].to_pylist(), group["across"][0].as_py()
            met = [(a, b) for i, a in enumerate(ids) for j, b in enumerate(ids) if a < b and (part[i] != part[j] or not across)]
            yield pa.RecordBatch.from_arrays([pa.array([m[k] for m in met], pa.int64()) for k in (0, 1)], ["a", "b"])
    met = sorted(map(tuple, dealt_cells(rows, "id", 6).mapInArrow(pairs, "a long, b long").collect()))
    assert met == [(a, b) for a in range(40) for b in range(a + 1, 40) if (a - b) % 2 == 0]


def test_near_duplicates_equal_brute_force(spark, documents):
    made = random.Random(4)
    words = [f"w{k}" for k in range(300)]
    base = [" ".join(made.choices(words, k=200)) for _ in range(12)]
    texts = [t for t in base for _ in range(3)] + [t.replace(" ", "  ", 1).upper() for t in base]
    texts += [" ".join([*t.split()[:-1], "changed"]) for t in base] + [None, "", " \n", "one", "ONE", "one two"]
    rows = list(enumerate(texts))
    made.shuffle(rows)
    prints = {i: simhash.fingerprint((t or "").encode()) for i, t in rows}
    assert prints[len(texts) - 6] == 0
    want = _components(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2])
    found = {r.doc_id: (r.fp % 2**64, r.component_id) for r in simhash.near_duplicates(documents(rows)).collect()}
    assert found == {i: (prints[i], want[i]) for i in prints}
    assert simhash.near_duplicates(documents([])).count() == 0


def test_fingerprint_follows_spark_xxhash(spark):
    text = "a b c d"
    hashes = spark.sql("select xxhash64('a b c') h union all select xxhash64('b c d')").collect()
    both = hashes[0].h & hashes[1].h
    assert simhash.fingerprint(text.encode()) == both % 2**64


def test_near_vectors_equal_brute_force(spark):
    made = np.random.default_rng(2)
    base = made.standard_normal((60, 16))
    vectors = np.vstack([base, base + 0.05 * made.standard_normal(base.shape), base[:10], 3 * base[:5]])
    rows = [(k, [float(x) for x in v], k % 60 % 3) for k, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] + [1.0] * 15, 1),
           (904, rows[0][1], None), (905, [1.0, 2.0], 1), (906, [], 1)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = [(a, b) for a in range(len(rows)) for b in range(a + 1, len(rows))
             if rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.98]
    want = _components([r[0] for r in rows + odd], links)
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in lattice.near_vectors(table).collect()}
    assert {i: r.component_id for i, r in found.items()} == want
    assert {i: r.n_links for i, r in found.items()} == {i: sum(i in link for link in links) for i in want}


def test_vectors_with_repeated_and_missing_ids(spark):
    rows = [(1, [1.0, 0.0, 0.0], 1), (1, [0.0, 1.0, 0.0], 1), (2, [2.0, 0.0, 0.0], 1), (3, [0.0, 0.0, 1.0], 1),
            (3, [0.0, 0.0, 1.0], 1), (None, [1.0, 0.0, 0.0], 1)]
    found = lattice.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id) for r in found) == [
        (0, 0, None), (1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 3), (3, 1, 3)]


def test_lattice_points_are_nearest():
    points = np.random.default_rng(3).standard_normal((200, 8)) * 2
    home = lattice.nearest_points(points)
    around = home[:, None] + lattice.shortest_vectors()[None]
    assert len(lattice.shortest_vectors()) == 240
    assert (((points - home) ** 2).sum(1) <= ((points[:, None] - around) ** 2).sum(2).min(1) + 1e-9).all()


@pytest.mark.parametrize("held", [2_000_000, 50])
def test_repeated_spans_equal_brute_force(spark, documents, monkeypatch, held):
    monkeypatch.setattr(repeated_spans, "HELD", held)
    made = random.Random(9)
    passages = [[f"p{k}x{j}" for j in range(size)] for k, size in enumerate((12, 13, 14, 40, 60))]
    texts = []
    for k in range(40):
        words = [made.choice("abcdefgh") + str(made.randrange(400)) for _ in range(made.randrange(60))]
        for passage in made.sample(passages, 2):
            at = made.randrange(len(words) + 1)
            words[at:at] = passage
        texts.append(made.choice([" ", "\n", " \t "]).join(words))
    texts += [texts[3], texts[3], "la " * 50, "la " * 20, None, "", "short text", "über alles " * 14]
    rows = list(zip(made.sample(range(1000), len(texts)), texts))
    first, want = {}, {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        keep = [True] * len(words)
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k:k + 13]), i) < i:
                keep[k:k + 13] = [False] * 13
        want[i] = (b" ".join(w for w, stays in zip(words, keep) if stays).decode(), len(words), len(words) - sum(keep))
    found = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in repeated_spans.without_repeats(documents(rows)).collect()}
    assert found == want


def test_windows_with_equal_hashes_and_different_words_stay(spark, documents):
    # Made-up words: "a" and "b" in the Thue-Morse order and swapped, equal for any polynomial hash modulo 2^64.
    one = "".join("ab"[k.bit_count() % 2] for k in range(2048))
    other = one.translate(str.maketrans("ab", "ba"))
    powers = repeated_spans.Powers()
    assert repeated_spans.word_hashes(one.encode(), powers) == repeated_spans.word_hashes(other.encode(), powers)
    rest = " ".join(f"word{k}" for k in range(12))
    docs = documents([(1, f"{one} {rest}"), (2, f"{other} {rest}"), (3, f"{one} {rest}")])
    found = {r.doc_id: r.n_removed for r in repeated_spans.without_repeats(docs).collect()}
    assert found == {1: 0, 2: 0, 3: 13}
