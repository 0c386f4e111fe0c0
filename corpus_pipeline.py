"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, sf_dir)``, works on all that the stage before it
kept and, but for the last, returns the columns of ``documents``.  Null and empty
texts, missing ids, repeated rows and further columns are allowed everywhere.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import decontaminate, language, packing, secrets, simhash
from shelfwatch.llm.tables import corpus_table, saved
from shelfwatch.session import fresh_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones are written in; fills in a missing ``lang``."""
    found = language.identify_languages(docs, language.train_models(docs))
    return (found.filter(~F.col("rejected")).withColumn("lang", F.coalesce("lang", "lang_pred"))
            .select(*COLUMNS))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near duplicates, once if its row is
    repeated.  Documents without an id all stay."""
    named = docs.filter("doc_id is not null").select(*COLUMNS)
    groups = simhash.near_duplicates(named)
    firsts = saved(groups.filter("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows")), "firsts")
    single = named.join(firsts.filter("rows = 1"), "doc_id", "left_semi")
    repeated = named.join(firsts.filter("rows > 1"), "doc_id", "left_semi").distinct()
    return single.union(repeated).union(docs.filter("doc_id is null").select(*COLUMNS))


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``; they are told apart by their texts."""
    docs = docs.select(*COLUMNS)
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = saved(decontaminate.leaked_items(texts, corpus_table(spark, sf_dir, "benchmark")), "leaks")
    leaked = leaks.select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaked, F.xxhash64("text") == F.col("leaked"), "left_anti").select(*COLUMNS)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark."""
    docs = docs.select(*COLUMNS)
    versions = docs.select(F.col("doc_id").alias("path"), F.col("text").alias("content"))
    found = secrets.scan_versions(versions, fresh_dir(spark, "secret-ledger")).filter(F.size("spans") > 0)
    same = F.col("doc_id").eqNullSafe(F.col("path")) & (F.sha2("text", 256) == F.col("blob"))
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(secrets.redacted(F.col("text"), F.col("spans")))
    return (docs.join(found.distinct(), same, "left").withColumn("text", text)
            .withColumn("n_chars", F.when(F.col("spans").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))
            .select(*COLUMNS))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 2,048 tokens."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("decontamination", without_test_items),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written and read again by the next."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
