"""Every stage of the corpus pipeline on odd rows that the test builds."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = list(corpus_pipeline.COLUMNS)


@pytest.fixture(scope="module")
def odd(spark, documents, tmp_path_factory):
    """Documents and the folder of their ``benchmark``."""
    made = random.Random(12)
    say = lambda n: " ".join("".join(made.choices("aeiourst", k=made.randrange(2, 8))) for _ in range(n))
    item = f"{say(30)}? {say(8)}."
    # Made-up credentials.
    key, other = "password=hunter22", "secret: abcdefgh"
    base = [say(80) for _ in range(20)]
    rows = [(k, t, "aa") for k, t in enumerate(base)]
    rows += [(30, base[0], None), (31, f"{base[1]}  ", None), (2, base[2], "aa"), (40, f"{say(50)} {item} {say(50)}", None),
             (41, f"{say(60)} {key}", None), (41, f"{other} {say(60)}", None), (None, f"{say(60)} {key} {item}", None),
             (50, None, None), (51, "", None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    extra = documents(rows)
    for name in ("score", "spans", "component_id", "rows", "blob", "path", "leaked"):
        extra = extra.withColumn(name, F.lit("clash"))
    return extra, folder


def _ids(df):
    assert df.columns == COLUMNS
    return sorted(-1 if r.doc_id is None else r.doc_id for r in df.select("doc_id").collect())


def test_each_stage_on_odd_rows(spark, odd):
    docs, folder = odd
    every = list(range(20))
    assert _ids(corpus_pipeline.known_language(spark, docs, folder)) == sorted([*every, -1, 2, 30, 31, 40, 41, 41])
    assert _ids(corpus_pipeline.one_of_each(spark, docs, folder)) == sorted([*every, -1, 40, 41, 41, 50])
    assert _ids(corpus_pipeline.without_test_items(spark, docs, folder)) == sorted([*every, 2, 30, 31, 41, 41, 50, 51])
    clean = corpus_pipeline.without_secrets(spark, docs, folder)
    assert len(_ids(clean)) == docs.count()
    assert clean.filter("text like '%[secret]%'").count() == 3
    assert clean.filter("text like '%hunter22%' or text like '%abcdefgh%' or n_chars != length(text)").count() == 0


def test_stages_on_an_empty_table(spark, odd):
    docs, folder = odd
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
