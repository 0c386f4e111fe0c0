"""URL filters: listed rules first, then combinations of URL parts mined from labels.

FP-growth finds which parts of a URL together come with the label "block".
Rules are pruned by support and confidence and matched by an inverted index from
part to rule.  Everything is a DataFrame or Spark ML operation.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.tables import corpus_table

#: Host with its subdomains, start of the path, verdict.
LISTED = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
MIN_SUPPORT = 0.01
#: Well above the share of blocked pages among those with a listed rule, which is over a half.
MIN_CONFIDENCE = 0.9
BLOCK = "verdict:block"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_parts(url: Column) -> Column:
    """Different parts of a URL: host names, path folders and names of query values."""
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    named = lambda kind, parts: F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.concat(F.lit(kind), p))
    return F.array_distinct(F.concat(
        named("host:", F.split(url_host(url), r"\.")), named("path:", F.split(url_path(url), "/")),
        named("query:", F.transform(F.split(query, "&"), lambda p: F.substring_index(p, "=", 1)))))


def listed_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = LISTED) -> Column:
    """``(rule, verdict)`` of the longest listed rule that fits, or null."""
    fits = None
    for name, start, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        hit = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))
        fits = F.when(hit, found) if fits is None else fits.when(hit, found)
    return fits


def mined_rules(labelled: DataFrame, support: float = MIN_SUPPORT, confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``(rule_id, parts)``: parts of a URL that come with the label "block".

    ``labelled`` has ``parts`` and ``blocked``, which is true, false or, without
    a label, null; rows without one don't count.  At least ``confidence`` of the
    labelled rows with the parts are blocked.  Each rule holds for at least
    ``support`` of the labelled rows, so the number of rules doesn't grow with them.
    """
    items = labelled.filter("blocked is not null").select(F.when(F.col("blocked"), F.array_append("parts", F.lit(BLOCK))).otherwise(F.col("parts")).alias("items"))
    found = FPGrowth(minSupport=support, minConfidence=confidence).fit(items).associationRules
    return (found.filter(F.col("consequent")[0] == BLOCK)
            .select(F.xxhash64(F.array_sort("antecedent")).alias("rule_id"), F.col("antecedent").alias("parts")))


def matches(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The different ``parts`` of ``urls(parts)`` that hold all parts of a rule."""
    index = rules.select("rule_id", F.size("parts").alias("needs"), F.explode("parts").alias("part"))
    return (urls.select("parts").distinct().select("parts", F.explode("parts").alias("part"))
            .join(F.broadcast(index), "part")
            .groupBy("parts", "rule_id", "needs").count().filter(F.col("count") == F.col("needs"))
            .select("parts").distinct())


def judged_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = LISTED,
                support: float = MIN_SUPPORT, confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages(page_id, url)``.

    A listed rule decides where one fits.  Its verdicts are also the labels from
    which the mined rules come, and these judge the rest: "block" if any
    matches.  A null url has an empty host and path and is allowed.  Repeated
    rows stay; other columns are ignored.
    """
    url = F.col("url")
    read = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"),
                        F.coalesce(url_parts(url), F.array().cast("array<string>")).alias("parts"))
    read = read.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules))
    labelled = read.select("parts", (F.col("listed.verdict") == "block").alias("blocked"))
    blocked = (matches(read.filter("listed is null"), mined_rules(labelled, support, confidence))
               .withColumn("mined", F.lit("block")))
    return read.join(blocked, "parts", "left").select(
        "page_id", "host", "path", F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", "mined", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every one of ``pages`` by its address."""
    return judged_urls(corpus_table(spark, folder, "pages"))
