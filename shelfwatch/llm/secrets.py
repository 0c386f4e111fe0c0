"""Secret scans over every version of every file, each different content once.

Contents are addressed by their SHA-256.  A ledger in Parquet remembers which
content was scanned with which version of the rules and what was found, so a
later run scans only what is new and joins the findings back to all paths.
Everything is a DataFrame expression.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.tables import corpus_table, saved
from shelfwatch.session import fresh_dir

#: Kind of secret: pattern, the group that holds it, and the least length of that group.
RULES = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
SPAN = "struct<start:int,rank:int,end:int,kind:string>"
SPANS = f"array<{SPAN}>"
#: Values that a walk over a text gathers in one array; each one added copies the array.
PORTION = 256
LEDGER = f"blob string, spans {SPANS}, rules string"


def rules_version(rules: dict[str, tuple[str, int, int]]) -> str:
    """A name for a set of rules that changes when any of them does."""
    return hashlib.sha256(json.dumps(list(rules.items())).encode()).hexdigest()[:16]


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _portions(items: Column) -> Column:
    last = F.floor((F.size(items) - 1) / PORTION).cast("int")
    return F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                       lambda k: F.slice(items, k * PORTION + 1, F.lit(PORTION)))


def _walked(items: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column, Column]]) -> Column:
    """The values of type ``kind`` found on a walk over ``items``.

    ``step(at, item)`` gives the next position, whether a value is found and the
    value.  Each portion fills an array of its own, so time grows with the items
    and not with their square.
    """
    none = F.expr(f"cast(array() as array<{kind}>)")

    def over_item(done: Column, item: Column) -> Column:
        at, hit, value = step(done["at"], item)
        return F.struct(at.alias("at"),
                        F.when(hit, F.array_append(done["found"], value)).otherwise(done["found"]).alias("found"))

    def over_portion(done: Column, portion: Column) -> Column:
        begin = F.struct(F.element_at(done, -1)["at"].alias("at"), none.alias("found"))
        return F.array_append(done, F.aggregate(portion, begin, over_item))

    begin = F.array(F.struct(F.lit(0).alias("at"), none.alias("found")))
    return F.flatten(F.aggregate(_named(items, _portions), begin, over_portion, lambda done: done["found"]))


def _spans_of(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    # What lies between the matches, and the matches, add up to the text.
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    secrets = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else hits
    steps = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), F.transform(hits, F.length).alias("hit"),
                         F.transform(secrets, F.length).alias("secret"))

    def step(at: Column, x: Column) -> tuple[Column, Column, Column]:
        start = at + x["gap"]
        end = start + F.coalesce(x["hit"], F.lit(0))
        return end, x["secret"] >= least, F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))

    return F.when(text.rlike(pattern), _walked(steps, SPAN, step)).otherwise(F.expr(f"cast(array() as {SPANS})"))


def found_spans(text: Column, rules: dict[str, tuple[str, int, int]]) -> Column:
    """Spans of all matches in code points, by start and then by the rules' order."""
    return F.array_sort(F.concat(*[_spans_of(text, rank, kind, *rule) for rank, (kind, rule) in enumerate(rules.items())]))


def scan_versions(versions: DataFrame, ledger: str,
                  rules: dict[str, tuple[str, int, int]] = RULES) -> DataFrame:
    """``(path, blob, spans)`` for every row of ``versions(path, content)``.

    ``ledger`` is a Parquet folder that this appends to.  A null content is
    scanned as an empty one, and one with a null path like any other.  A path
    may have several contents.  Repeated rows stay; an empty table gives an
    empty result; other columns are ignored.
    """
    spark = versions.sparkSession
    version = rules_version(rules)
    content = F.coalesce("content", F.lit(""))
    paths = saved(versions.select("path", F.sha2(content, 256).alias("blob")), "blobs")
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER).parquet(ledger).filter(F.col("rules") == version)
    # One path for each unseen content: only its text is scanned.
    fresh = (paths.groupBy("blob").agg(F.min("path").alias("first")).join(known, "blob", "left_anti")
             .withColumnRenamed("blob", "unseen").hint("shuffle_hash"))
    texts = versions.select("path", content.alias("content"), F.sha2(content, 256).alias("blob"))
    unseen = texts.join(fresh, (F.col("blob") == F.col("unseen")) & F.col("path").eqNullSafe(F.col("first")))
    # A repeated row has the same path and content, and leaves one entry.
    (unseen.select("blob", found_spans(F.col("content"), rules).alias("spans"), F.lit(version).alias("rules"))
     .distinct().write.mode("append").parquet(ledger))
    scanned = spark.read.schema(LEDGER).parquet(ledger).filter(F.col("rules") == version)
    return paths.join(scanned.select("blob", "spans").filter(F.size("spans") > 0), "blob", "left").select(
        "path", "blob", F.coalesce("spans", F.expr(f"cast(array() as {SPANS})")).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans get one."""
    def step(at: Column, s: Column) -> tuple[Column, Column, Column]:
        return F.greatest(at, s["end"]), s["start"] >= at, F.struct(at.alias("start"), s["start"].alias("end"))

    def cut(pieces: Column) -> Column:
        # Finding a place in a string means counting from its start, so pieces are cut from a short part of the text.
        start = pieces[0]["start"]
        part = F.substring(text, start + 1, F.element_at(pieces, -1)["end"] - start)
        return _named(part, lambda part: F.array_join(F.transform(pieces, lambda p: F.substring(
            part, p["start"] - start + 1, p["end"] - p["start"])), mark))

    ends = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    close = F.struct(F.length(text).alias("start"), F.length(text).alias("end"))
    kept = _walked(F.array_append(ends, close), "struct<start:int,end:int>", step)
    return F.array_join(F.transform(_named(kept, _portions), cut), mark)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all ``documents``, counted and located, with a new ledger."""
    docs = corpus_table(spark, folder, "documents")
    found = scan_versions(docs.select(F.col("doc_id").alias("path"), F.col("text").alias("content")),
                          fresh_dir(spark, "secret-ledger"))
    kinds = F.transform("spans", lambda s: s["kind"])
    return found.select(
        F.col("path").alias("doc_id"),
        *[(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in RULES],
        F.sha2(written(F.col("spans")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
