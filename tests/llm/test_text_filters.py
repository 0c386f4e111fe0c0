"""Page text, languages, toxicity, test items, secrets and URL rules on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import decontaminate, language, page_text, secrets, toxicity, url_rules
from shelfwatch.session import fresh_dir


def test_page_text_keeps_the_article_only(spark):
    long = "A paragraph about the harvest with enough words to be the main text of a page, as it should be."
    page = f"""<!DOCTYPE html><html><head><title>T</title><script>if (a < b) write("<p>no</p>")</script></head>
      <body class="with-sidebar"><nav><ul><li><a href="/">Home</a><li><a href="/x">News</a></ul></nav>
      <div class="cookie-notice">We use cookies on this site.</div><!-- <p>hidden</p> -->
      <article><h1>Caf&eacute; &amp;   bar</h1><p>{long}<br>Next <b>li</b>ne.<p>Short.<div class="ad">Buy this now</div>
      <p>Last &lt;words&gt;</article><section id="comments"><p>{long}</p></section>
      <form><label>Name</label></form><footer>&copy; site</footer></body></html>"""
    rows = [(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "plain < text")]
    found = {r.page_id: (r.text, r.n_chars) for r in page_text.extract_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = f"Café & bar\n{long} Next line.\nShort.\nLast <words>"
    assert found[1] == (want, len(want))
    assert found[2] == found[3] == ("", 0)


def test_page_text_without_an_end_of_head_and_with_an_empty_drawing(spark):
    long = "A paragraph about the harvest with enough words to be the main text of a page, as it should be."
    page = f"""<html><head class=share><meta charset=utf-8><title>T</title><style>p {{}}</style><script>let a = 1</script>
      <body><article><p>{long}</p><SVG class="icon share"/><p>{long}</p><svg><text>no</text></svg></article>"""
    pages = spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")
    assert page_text.extract_pages(pages).first().text == f"{long}\n{long}"


def _texts(made, letters, n, size=60):
    return [" ".join("".join(made.choices(letters, k=made.randrange(2, 8))) for _ in range(size)) for _ in range(n)]


def test_languages_are_told_apart_and_foreign_text_is_rejected(spark, documents):
    made = random.Random(1)
    rows = [(k, t, "aa") for k, t in enumerate(_texts(made, "aeiourst", 60))]
    rows += [(100 + k, t, "bb") for k, t in enumerate(_texts(made, "bdgklmnü", 60))]
    models = language.train_models(documents(rows))
    held = [(1, _texts(made, "aeiourst", 1)[0]), (2, _texts(made, "bdgklmnü", 1)[0]), (3, None), (4, "12 - !"), (5, "жзийк " * 40)]
    found = {r.doc_id: r for r in language.identify_languages(documents(held).select("doc_id", "text"), models).collect()}
    assert [found[k].lang_pred for k in range(1, 5)] == ["aa", "bb", "und", "und"]
    assert [found[k].rejected for k in range(1, 6)] == [False, False, True, True, True]
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language.identify_languages(documents(held), language.train_models(documents([]))).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def test_labels_of_one_language_leave_its_documents_in(spark, documents):
    made = random.Random(3)
    texts = _texts(made, "aeiourst", 160)
    labels = ["aa"] * 60 + ["aa-AA"] * 59 + ["xx"]
    models = language.train_models(documents([(k, t, lang) for k, (t, lang) in enumerate(zip(texts, labels))]))
    held = documents([*enumerate(texts[120:]), (99, "жзийк " * 40), (100, "bdgk lmnb kgdm " * 20)])
    found = language.identify_languages(held, models).filter("rejected").collect()
    assert sorted(r.doc_id for r in found) == [99, 100]


def test_rare_letter_groups_stay_in_models_of_large_languages(spark, documents):
    texts = documents([(1, "hello ", "en"), (2, "quartz", "en")])
    texts = texts.withColumn("text", F.when(F.col("doc_id") == 1, F.expr("repeat(text, 4000000)")).otherwise(F.col("text")))
    models = language.train_models(texts)
    assert set(language.letter_groups(["quartz"])[0]) <= set(models.groups[-1][0])


def test_chances_of_a_context_add_up_to_one(spark, documents):
    models = language.train_models(documents([(1, "abab abba baab", "x"), (2, "bbb", "y")]))
    for context in ("\2ab", "bba", "xyz"):
        before = sum(ord(sign) << 16 * k for k, sign in enumerate(reversed(context), 1))
        keys = np.arange(65_536, dtype=np.uint64) + np.uint64(before)
        assert models.chances(keys).sum(0) == pytest.approx([1, 1])


def test_toxicity_is_learned_folded_and_spared_by_exceptions(spark, documents):
    # Made-up insults among neutral words.
    made = random.Random(5)
    plain = _texts(made, "abcdefgh", 400, 30)
    rows = [(k, f"{t} snagglet {t}" if k < 150 else f"{t} snagglet bird" if k < 156 else t) for k, t in enumerate(plain)]
    labels = spark.createDataFrame([(k, int(k < 150)) for k in range(400)] + [(1, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(documents(rows), labels)
    asked = [(1, "such a snagglet here"), (2, "such a Sn4ggl3t here"), (3, "quiet words only"), (4, None), (5, "a snаgglet bird")]
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(documents(asked), model).collect()}
    assert score[1] >= 0.5 and score[2] == score[1]
    assert score[3] < 0.5 and score[4] == score[5] == pytest.approx(score[3])
    empty = toxicity.train_toxicity(documents([]), labels.limit(0))
    assert toxicity.score_toxicity(documents(asked), empty).filter("score < 0.5").count() == 5


def test_toxic_words_of_a_small_language_are_learned(spark, documents):
    # Made-up insults: one in most toxic documents, another in the few of a second language.
    made = random.Random(8)
    plain = _texts(made, "abcdefgh", 1500, 20) + _texts(made, "stuvwxyz", 60, 20)
    toxic = {*range(500), *range(1500, 1515)}
    rows = [(k, f"{t} {'snagglet' if k < 1500 else 'klompfur'}" if k in toxic else t) for k, t in enumerate(plain)]
    labels = spark.createDataFrame([(k, int(k in toxic)) for k in range(len(rows))], "doc_id long, toxic int")
    model = toxicity.train_toxicity(documents(rows), labels)
    asked = documents([(1, f"{plain[-1]} klompfur"), (2, plain[-1])])
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(asked, model).collect()}
    assert score[1] >= 0.5 > score[2]


def test_leaked_items_are_found_and_clean_documents_left(spark, documents):
    made = random.Random(6)
    words = ["the", "of", "and", "in", *(f"word{k}" for k in range(3000))]
    say = lambda n: " ".join(made.choices(words, weights=[300] * 4 + [1] * 3000, k=n))
    items = [(k, f"{say(25)}? {say(6)}.") for k in range(30)] + [(98, None), (99, "too short")] + [(50, f"{say(400)}. {say(5)}.")]
    docs = [(k, say(300)) for k in range(40)]
    docs += [(100 + k, f"{say(150)} {re.sub(' ', chr(10), t).upper()} {say(90)}") for k, t in items[:30]]
    docs += [(200, f"{say(30)} {items[-1][1]} {say(20)}"), (201, items[0][1].split("?")[0]), (202, None)]
    table = spark.createDataFrame(items, "item_id long, text string")
    want = {(100 + k, k) for k in range(30)} | {(200, 50)}
    for at_once in (2000, 12):
        found = decontaminate.leaked_items(documents(docs), table, at_once).select("doc_id", "item_id").collect()
        assert set(map(tuple, found)) == want
    assert decontaminate.leaked_items(documents(docs), table.limit(0)).count() == 0


def test_short_items_and_items_without_spaces_are_found(spark, documents):
    items = [(1, "今天天气很好，我们去公园散步。"), (2, "Blue whale!"), (3, "東京"), (4, "?")]
    docs = [(1, "他说：今天天气很好，我们去公园散步。然后回家。"), (2, "The blue\nwhale sings."), (3, "A blue old whale, 京東"), (4, "私は東京に住む")]
    found = decontaminate.leaked_items(documents(docs), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (2, 2), (4, 3)]


def test_short_questions_need_more_than_the_same_words(spark, documents):
    items = spark.createDataFrame([(1, "Why rain? Clouds carry water over hills and valleys.")], "item_id long, text string")
    docs = documents([(1, "Over valleys and hills, why, clouds carry rain water."), (2, "So: why rain? Clouds carry water over hills and valleys")])
    assert [r.doc_id for r in decontaminate.leaked_items(docs, items).collect()] == [2]


def test_secrets_are_scanned_once_and_joined_to_all_paths(spark):
    # Made-up credentials.
    key = "AKIA" + "Q7" * 8
    text = f"é token=token:abcdefgh {key} x password = \"hunter22\" {'0af9' * 6}"
    ledger = fresh_dir(spark, "ledger")
    versions = spark.createDataFrame([("a", text), ("b", text), ("c", None), ("d", "nothing")], "path string, content string")
    found = {r.path: r for r in secrets.scan_versions(versions, ledger).collect()}
    spans = [(s.kind, text[s.start:s.end]) for s in found["a"].spans]
    assert spans == [("access", key), ("assign", 'password = "hunter22'), ("hex", "0af9" * 6)]
    assert found["b"].spans == found["a"].spans and found["c"].spans == found["d"].spans == []
    assert spark.read.parquet(ledger).count() == 3
    more = versions.union(spark.createDataFrame([("e", key)], versions.schema))
    assert {r.path: len(r.spans) for r in secrets.scan_versions(more, ledger).collect()} == {"a": 3, "b": 3, "c": 0, "d": 0, "e": 1}
    assert spark.read.parquet(ledger).count() == 4
    clean = spark.createDataFrame([(text, found["a"].spans)], f"text string, spans {secrets.SPANS}")
    clean = clean.select(secrets.redacted(F.col("text"), F.col("spans"))).first()[0]
    assert clean == "é token=token:abcdefgh [secret] x [secret]\" [secret]"


def test_secrets_of_repeated_rows_nameless_paths_and_several_contents(spark):
    # Made-up credentials.
    first, second = "password=hunter22", f"{'0af9' * 6} and secret: abcdefg"
    rows = [("a", first), ("a", first), ("a", second), (None, f"x {first}"), (None, second), ("b", second)]
    versions = spark.createDataFrame(rows, "path string, content string")
    found = secrets.scan_versions(versions, fresh_dir(spark, "ledger")).collect()
    assert sorted((r.path or "", len(r.spans)) for r in found) == [("", 1), ("", 2), ("a", 1), ("a", 1), ("a", 2), ("b", 2)]


def test_urls_follow_the_longest_rule(spark):
    urls = ["http://WWW.Example.com/en/1", "https://blog.example.com/en/?q", "http://x.net/es/", "http://a.org/es/1#f",
            "http://shop.com", "http://shop.com/", "no scheme", None, "http://notexample.com/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [tuple(r)[1:4] for r in url_rules.judged_urls(pages, support=0.3).orderBy("page_id").collect()]
    assert found == [("www.example.com", "/en/1", "www.example.com/en/"), ("blog.example.com", "/en/", "example.com/en/"),
                     ("x.net", "/es/", "net/es/"), ("a.org", "/es/1", None), ("shop.com", "", None), ("shop.com", "/", "com/"),
                     ("", "", None), ("", "", None), ("notexample.com", "/en/", "com/")]


def test_mined_parts_block_pages_without_a_listed_rule(spark):
    pages = [(k, f"http://bets{k}.net/es/casino/{k}") for k in range(30)] + [(99, "http://other.org/es/casino/1")]
    pages += [(100 + k, f"http://fine{k}.org/de/{k}") for k in range(30)]
    found = {r.page_id: r.verdict for r in url_rules.judged_urls(spark.createDataFrame(pages, "page_id long, url string"), support=0.2).collect()}
    assert found[99] == "block" and found[100] == "allow"


def test_repeated_and_nameless_pages_are_judged_like_others(spark):
    pages = [(k, f"http://bets{k}.net/es/casino/{k}") for k in range(30)]
    pages += [(99, "http://other.org/es/casino/1")] * 2 + [(99, "http://other.org/de/"), (None, "http://else.org/es/casino/2")]
    found = url_rules.judged_urls(spark.createDataFrame(pages, "page_id long, url string"), support=0.2).filter("rule is null").collect()
    assert sorted((r.page_id or 0, r.path, r.verdict) for r in found) == [
        (0, "/es/casino/2", "block"), (99, "/de/", "allow"), (99, "/es/casino/1", "block"), (99, "/es/casino/1", "block")]



def test_signs_between_and_after_letters_are_folded():
    # Made-up insults, some with digits for letters.
    assert toxicity.folded("Gla55nik snaggl3 0rb room 10, 7 b@d wow$$$") == " glassnik snaggle orb room bad wow "


def test_toxicity_scores_every_row_and_learns_from_a_bounded_part(spark, documents):
    rows = [(k, f"{'grumbletoad' if k % 2 else 'meadow'} number {chr(97 + k // 26)}{chr(97 + k % 26)} walks home") for k in range(200)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)] + [(None, 1)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(documents(rows), labels, most=60)
    asked = documents([(None, "a grumbletoad"), (1, "meadow"), (1, "meadow"), (2, None)]).withColumn("score", F.lit("x"))
    found = toxicity.score_toxicity(asked, model).collect()
    assert sorted((r.doc_id or 0, r.score >= 0.5) for r in found) == [(0, True), (1, False), (1, False), (2, False)]


def test_pages_without_a_label_change_no_mined_rule(spark):
    rows = [(["host:shop", "path:es"], True)] * 6 + [(["host:shop", "path:en"], False)] * 6 + [(["path:es", "host:blog"], True)] * 2
    unknown = [(["host:shop", "path:es"], None)] * 50 + [([], None)]
    kind = "parts array<string>, blocked boolean"
    mined = [{frozenset(r.parts) for r in url_rules.mined_rules(spark.createDataFrame(part, kind)).collect()}
             for part in (rows, rows + unknown)]
    assert mined[0] == mined[1] and {"path:es"} in mined[0] and {"path:en"} not in mined[0]
    assert url_rules.judged_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def _plain_secrets(text):
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(secrets.RULES.items()):
        found += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text, re.A) if len(m[group]) >= least]
    return sorted(found)


def test_secrets_equal_those_of_a_plain_search(spark):
    # Made-up credentials between letters beyond 16 bits, some too short or overlapping.
    made = random.Random(5)
    parts = ["token=abcdef", "secret : 'a1b2'", 'API_KEY="Zz9/+=.-_x"', "AKIA" + "Q7" * 8, "AKIA12", "0123456789abcdef" * 2,
             "password=" + "ab12" * 7, "passwd:AKIA" + "B2" * 9, "ſecret=abcdefgh", "𝒳é", "\n", " ", "plain words"]
    texts = ["".join(made.choices(parts, k=made.randrange(900))) for _ in range(40)] + ["", "token=", "token=abcdef"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = rows.withColumn("spans", secrets.found_spans(F.col("text"), secrets.RULES)).withColumn(
        "clean", secrets.redacted(F.col("text"), F.col("spans"), "#")).collect()
    for row in found:
        want = _plain_secrets(row.text)
        assert [tuple(s) for s in row.spans] == want
        clean, at = [], 0
        for start, _, end, _ in want:
            if start >= at:
                clean += [row.text[at:start], "#"]
            at = max(at, end)
        assert row.clean == "".join(clean) + row.text[at:]


def test_a_text_with_very_many_secrets(spark):
    # Made-up credentials.
    count = 100_000
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(count)), lambda k: F.concat(F.lit("token=abcdef"), k)), " ")
    row = (spark.range(1).select(text.alias("text"))
           .withColumn("spans", secrets.found_spans(F.col("text"), secrets.RULES))
           .select(F.size("spans").alias("n"), secrets.redacted(F.col("text"), F.col("spans"), "#").alias("clean")).first())
    assert row.n == count
    assert row.clean == " ".join("#" * count)


def _page_texts(spark, pages):
    rows = [(k, "http://a.example/", html) for k, html in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [r.text for r in page_text.extract_pages(table).sort("page_id").collect()]


def test_attributes_count_by_name_and_class_names_as_a_whole(spark):
    kept = ['<div style="overflow:hidden">', '<div aria-hidden="false">', '<div data-id="comment">',
            '<p title="my id: search">', '<section class="share-prices">', "<div class='article-ad-free'>"]
    dropped = ["<div hidden>", '<div class="wide share-bar">', "<div class=comment>", '<ul id="comments__list2">',
               '<div role="navigation">']
    pages = [f"<body><article><h1>Head</h1>{tag}some more words</article></body>" for tag in kept + dropped]
    assert _page_texts(spark, pages) == ["Head\nsome more words"] * len(kept) + ["Head"] * len(dropped)


def test_words_and_links_decide_where_structure_says_nothing(spark):
    def words(name, count):
        return " ".join(f"{name}{k}" for k in range(count))
    parts = ["<a href=1>Home</a>", "<a href=2>News</a>", "<a href=3>About us</a>", "A head line", words("a", 50), words("b", 9),
             words("c", 60) + " <a href=4>source</a>", "<a href=5>More news</a>", "<a href=6>Terms</a>", "Copyright"]
    flat = "".join(f"<div>{part}</div>" for part in parts)
    want = "\n".join(["A head line", words("a", 50), words("b", 9), words("c", 60) + " source"])
    around = f"<body><form action=search>{flat}<footer>Imprint</footer></form></body>"
    assert _page_texts(spark, [f"<body>{flat}</body>", around]) == [want, want]


def test_pages_repeated_missing_and_with_other_columns(spark):
    schema = "page_id long, url string, html string, text string, n_chars string"
    page = (1, "u", "<article>a &amp;\n b</article>", "other", "x")
    rows = [page, page, (None, None, None, None, None), (2, "v", "", "t", "y")]
    found = page_text.extract_pages(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.page_id or 0, r.text, r.n_chars) for r in found) == [(0, "", 0), (1, "a & b", 5), (1, "a & b", 5), (2, "", 0)]
    assert page_text.extract_pages(spark.createDataFrame([], schema)).count() == 0
