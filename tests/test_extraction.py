"""Card extraction from stored result pages."""

from __future__ import annotations

import datetime as dt
import random
import re
import weakref
from html import unescape

import pyarrow as pa
import pytest
from compare import data_dir
from pages import render_page
from pyspark.sql import functions as F

from shelfwatch.operators import extract, html_cards
from shelfwatch.operators.html_cards import page_fields
from shelfwatch.operators.normalize import normalize_listings
from shelfwatch.schemas import RESULT_PAGES
from shelfwatch.sources.tables import read_table

# A hand-written page in the retailer's layout (made up for the test).
FIXTURE_PAGE = """
<div aria-label="Marque"><div id="filters-checkbox-options-525">
  <div class="filters-checkbox__option"><span class="filters-checkbox__option__label">Alba</span></div>
  <div class="filters-checkbox__option"><span class="filters-checkbox__option__label">Brio</span></div>
</div></div>
<ul><li class="product-grid-item"><article id="A1">
  <div class="product-card-image"><img src="https://img.example.com/1.jpg"></div>
  <div class="main-layout__infos">
    <div class="main-layout__infos-product">
      <div class="ds-product-card__title ds-product-card__shimzone--large">
        <a href="/p/1"><h3> Ground &amp; roasted </h3></a>
      </div>
      <div class="main-layout__rating">
        <a><span>Note de 4.5 sur 5</span></a><div><p>(10)</p></div>
      </div>
    </div>
    <div class="ds-product-card-refonte__shimzone--small"><p>250 g</p></div>
  </div>
  <div class="product-price__amount product-price__amount--main"><p> 2,50 € </p></div>
</article></li></ul>
<div class="pagination__bar-bg"><div style="width: 100%;"></div></div>
"""


def _pages(spark, rows):
    return spark.createDataFrame(rows, RESULT_PAGES)


def test_fixture_page(spark):
    t = dt.datetime(2024, 1, 15, 8, 0, 0, 123456)
    pages = _pages(spark, [(1, "Coffee", 0, t, FIXTURE_PAGE)])
    rec = extract.assemble_listings(pages, base_url="https://shop.example.com").collect()
    assert [r.asDict() for r in rec] == [{
        "page_id": 1, "position": 0, "KeyWord": "Coffee", "Brand": "Alba", "SKU_ID": "A1",
        "Product": "Ground & roasted", "Price": "2,50 €", "Ratings": "10", "Stars": "4.5/5",
        "Create": "2024-01-15 08:00:00", "url": "https://shop.example.com/p/1",
        "img_url": "https://img.example.com/1.jpg", "BaseSize": "250 g", "source": "scrapping"}]
    assert extract.count_brand_facets(pages).first().brand_count == 2
    assert extract.count_brand_facets(pages, override=7).first().brand_count == 7
    assert extract.flag_last_page(pages).first().status == "End"


def _card(sku, **kw):
    base = {"sku": sku, "title": f"Name {sku}", "href": f"/p/{sku}", "price": "1,00 €",
            "rating": 3, "stars": "4 sur 5", "img": f"https://img/{sku}.jpg", "size": "1 kg"}
    base.update(kw)
    return base


def test_missing_fields_never_shift_other_cards():
    html = render_page(["A"], [_card("1"), _card("2", price=None, rating=None, size=None, href=None),
                               _card("3", stars=None), _card("4", title=None)])
    cards = page_fields(html)["cards"]
    assert [c["sku_id"] for c in cards] == ["1", "2", "3", "4"]
    assert [c["price_text"] for c in cards] == ["1,00 €", None, "1,00 €", "1,00 €"]
    assert [c["rating_text"] for c in cards] == ["(3)", None, "(3)", "(3)"]
    assert [c["size_text"] for c in cards] == ["1 kg", None, "1 kg", "1 kg"]
    assert [c["href"] for c in cards] == ["/p/1", None, "/p/3", "/p/4"][:3] + [None]
    assert [c["stars_text"] for c in cards][2] is None
    assert cards[3]["title"] is None


def test_dirty_markup():
    # Made-up markup with the irregularities seen in stored pages.
    html = (
        '<div aria-label="Marque"><span class="filters-checkbox__option__label"> Brio &amp; Co </span></div>'
        '<ul><li class="product-grid-item"><article id="X">'
        '<div class="ds-product-card__title ds-product-card__shimzone--large"><a href="/x">'
        '<h3><span>Thé vert</span> <em>nouveau</em></h3></a></div>'
        '<div class="product-price__amount product-price__amount--main"><p> 2,35 € </p><p>9,40 € / kg</p></div>'
        '</article></li>'
        '<li class="product-grid-item"><article id="Y">'
        '<div class="product-price__amount product-price__amount--main"><p> 1,99 € </div>'
        '<div class="main-layout__infos"><div class="ds-product-card-refonte__shimzone--small">'
        '<p>\n 500 g </p></div></div>'
        '</article></li></ul>'
        '<script>var x = \'<li class="product-grid-item"><article id="fake"></article></li>\';</script>'
        '<div class="pagination__bar-bg"><div style="width: 54%;"></div></div>')
    page = page_fields(html)
    assert page["brand_labels"] == [" Brio & Co "]
    assert page["complete"] is False
    assert page["brand_options"] == 0
    cards = page["cards"]
    assert [c["sku_id"] for c in cards] == ["X", "Y"]
    assert cards[0]["title"] == "Thé vert nouveau"
    assert cards[0]["price_text"] == " 2,35 € "
    assert cards[1]["price_text"] == " 1,99 € "
    assert cards[1]["size_text"] == "\n 500 g "


def test_size_needs_the_whole_class_name():
    html = ('<ul><li class="product-grid-item"><article id="Z"><div class="main-layout__infos-product">'
            '<div class="ds-product-card-refonte__shimzone--small"><p>1 L</p></div></div>'
            '</article></li></ul>')
    assert page_fields(html)["cards"][0]["size_text"] is None


@pytest.mark.parametrize("bar, complete", [
    ('<div style="width: 100%;"></div>', True),
    ('<section><div class="inner"><div style="width: 100%;"></div></div></section>', True),
    ('<div style="width: 99%;"></div>', False),
    ('</div><div style="width: 100%;">', False),
])
def test_a_full_bar_counts_at_any_depth(bar, complete):
    assert page_fields(f'<div class="pagination__bar-bg">{bar}</div>')["complete"] is complete


def test_a_batch_of_many_pages_is_read_in_portions():
    pages = [render_page(["A"], [_card(str(k))]) if k % 7 else None for k in range(333)]
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(333)), "html": pages})
    parts = list(html_cards.card_pass(iter([batch])))
    assert max(part.num_rows for part in parts) <= html_cards.PORTION < 333
    rows = [row for part in parts for row in part.to_pylist()]
    assert [r["page_id"] for r in rows] == list(range(333))
    assert [[c["sku_id"] for c in r["cards"]] for r in rows] == [[str(k)] if k % 7 else [] for k in range(333)]


def test_a_batch_is_released_before_the_next_is_read():
    read = []

    def batches():
        for k in range(3):
            made = [pa.RecordBatch.from_pydict({"page_id": [k], "html": [render_page(["A"], [_card(str(k))])]})]
            read.append(weakref.ref(made[0]))
            yield made.pop()
            assert read[k]() is None

    assert sum(part.num_rows for part in html_cards.card_pass(batches())) == len(read) == 3


def _tree(page):
    return [(n.tag, n.attrs, n.classes, page.text(n), len(page.descendants(n))) for n in (page.root, *page.elements)]


def _read_as_any_markup(html):
    reader = html_cards._AnyMarkup()
    reader.feed(html)
    reader.close()
    return reader.page.finish()


def test_regular_markup_gives_the_elements_of_html_parser():
    # Made-up markup: pieces in random order, so most elements are nested wrongly or left open.
    pieces = ["<p>", "</p>", "<div class='a b'>", "</div>", "<li class=item>", "</li>", "<ul>", "</ul>", "<h2>", "<h3 >", "</h2>",
              "<a href=\"/x?a=1&amp;b=2\" HREF='second'>", "</a>", "<br/>", "<img alt src=\"<i>\">", "<button>", "</button>",
              "<table>", "<td>", "</table>", "<span\n id=\"1\">", "</SPAN >", "<!-- <b> - -->", "<!DOCTYPE html>", " text ",
              "2,50&nbsp;&euro;", "&copy", "<script>var t = \"<p></p>\";</script>", "<style>p > a {}</style>", "<b/>", "</b>"]
    chosen = random.Random(11)
    for _ in range(2000):
        html = "".join(chosen.choices(pieces, k=25))
        regular = html_cards._parse_regular(html, {})
        assert regular is not None
        assert _tree(regular) == _tree(_read_as_any_markup(html)), html


def test_known_tags_are_not_matched_again(monkeypatch):
    tags = {}
    html = "<ul><li class='product-grid-item'><article id=\"7\"><p>2 &gt; 1</p></article></li></ul>"
    first = _tree(html_cards.parse(html, tags))
    monkeypatch.setattr(html_cards, "_MARKUP", None)
    assert _tree(html_cards.parse(html, tags)) == first


def test_tags_that_differ_in_quoted_values_are_not_matched_again(monkeypatch):
    page = '<ul><li class="product-grid-item"><article id="{0}" data-offer="{0}"><a href="/{0}">1 kg</a></article></li></ul>'
    known = {}
    html_cards.parse(page.format("7"), known)
    other = page.format("8 &quot;&amp;quot; 9")
    expected = _tree(_read_as_any_markup(other))
    monkeypatch.setattr(html_cards, "_MARKUP", None)
    assert _tree(html_cards.parse(other, known)) == expected


def test_known_tags_do_not_change_what_is_read():
    # Made-up markup: tags alike but for their values, some of which hold markup themselves.
    pieces = ["<div id=\"{}\">", "</div>", "<a href=\"/{}\" title=\"\">", "</a>", "<p class=\"c{}\">", "</p>", "<img alt=\"{} > <b>\">",
              "<img alt=\"{}\">", "<!-- {} <p> > -->", "<script id=\"{}\">if (a<b) t = \"</p>&lt;\";</script>", "{} &lt; 9", "<li>", "<h2>"]
    chosen, known = random.Random(12), {}
    for k in range(500):
        html = "".join(chosen.choices(pieces, k=20)).replace("{}", str(k % 40))
        regular = html_cards._parse_regular(html, known)
        assert regular is not None
        assert _tree(regular) == _tree(_read_as_any_markup(html)), html


def test_only_texts_with_references_are_decoded(monkeypatch):
    decoded = []
    monkeypatch.setattr(html_cards, "unescape", lambda text: decoded.append(text) or unescape(text))
    page = html_cards.parse('<p title="a &lt; b" lang=fr>2,50 &euro;</p><p>3 kg</p>')
    assert decoded == ["a &lt; b", "2,50 &euro;"]
    assert [page.text(n) for n in page.elements] == ["2,50 €", "3 kg"]
    assert page.elements[0].attrs == {"title": "a < b", "lang": "fr"}


@pytest.mark.parametrize("html", ["<p", "<p a='1'b>", "a < b", "<?x?><p>", "</ p>", "<script>1", "<!-->x<p>-->", "<a b=c/d>e"])
def test_irregular_markup_is_read_by_html_parser(html):
    assert html_cards._parse_regular(html, {}) is None
    assert _tree(html_cards.parse(html)) == _tree(_read_as_any_markup(html))


def test_stored_pages_are_regular(spark):
    pages = read_table(spark, data_dir("sf0.001"), "result_pages").filter("html is not null").select("html").collect()
    assert all(html_cards._parse_regular(p.html, {}) is not None for p in pages)


def test_pages_are_spread_over_several_tasks_for_each_core(spark):
    cores = spark.sparkContext.defaultParallelism
    when = dt.datetime(2026, 5, 1, 6)
    pages = _pages(spark, [(k, "riz", 0, when, render_page(["A"], [_card(str(k))])) for k in range(8 * cores)])
    parsed = extract.parse_pages(pages.repartition(cores + 1))
    sizes = parsed.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 2 * cores
    assert sum(r["count"] for r in sizes) == 8 * cores


def test_pages_without_cards_or_html(spark):
    pages = _pages(spark, [
        (1, "riz", 3, dt.datetime(2026, 5, 1, 6), render_page(["A", "B"], [])),
        (2, "riz", 0, dt.datetime(2026, 5, 1, 6), None),
        (3, "riz", 0, dt.datetime(2026, 5, 1, 6), render_page(None, [_card("9")], width=30)),
        (4, "riz", 0, dt.datetime(2026, 5, 1, 6), None),
    ])
    assert extract.assemble_listings(pages).count() == 1
    q = {r.page_id: r.asDict() for r in extract.capture_quality_report(pages).collect()}
    assert q[1]["brand"] == "Not Found" and q[1]["cards"] == 0 and q[1]["status"] == "End"
    assert q[2] == {"page_id": 2, "status": "Continue", "brand": "Not Found", "cards": 0,
                    "no_price": 0, "no_name": 0, "no_url": 0, "no_rating": 0, "no_size": 0}
    assert q[3]["status"] == "Continue" and q[3]["brand"] == "Not Found" and q[3]["cards"] == 1
    d = {r.page_id: (r.kept_page_id, r.duplicate) for r in extract.dedupe_page_captures(pages).collect()}
    assert d == {1: (1, False), 2: (2, False), 3: (3, False), 4: (2, True)}


STARS_SHAPE = re.compile(r"^[0-9][0-9.,]*/5$")
BASE = "https://www.shop.example.test"


def test_round_trip_of_listing_rows(spark):
    """Render valid listings of the test tables as pages, extract them and get
    the same values back."""
    listings = normalize_listings(read_table(spark, data_dir("sf0.001"), "raw_listings"))
    rows = (listings.select("KeyWord", "Brand", "Created", "SKU_ID", "Product", F.col("Price").alias("p"),
                            "Ratings", "Stars", "url", "img_url", "BaseSize").collect())
    groups: dict = {}
    for r in rows:
        groups.setdefault((r.KeyWord, r.Brand, r.Created), []).append(r)
    page_rows, expected = [], {}
    for pid, ((kw, brand, created), members) in enumerate(sorted(groups.items(), key=str)):
        cards = []
        for pos, r in enumerate(members):
            stars = r.Stars if r.Stars and STARS_SHAPE.match(r.Stars) else None
            href = r.url[len(BASE):] if r.url.startswith(BASE) else None
            cards.append({"sku": r.SKU_ID, "title": r.Product.strip(), "href": href,
                          "price": f"{r.p / 100:.2f} €".replace(".", ","), "rating": r.Ratings,
                          "stars": None if stars is None else stars.replace("/", " sur "),
                          "img": r.img_url, "size": r.BaseSize})
            expected[(pid, pos)] = (r.SKU_ID, r.Product.strip(), f"{r.p / 100:.2f} €".replace(".", ","),
                                    None if r.Ratings is None else str(r.Ratings), stars,
                                    r.url if href is not None else None, r.img_url, r.BaseSize,
                                    f"\n  {brand}\n")
        page_rows.append((pid, kw, 1, created, render_page(["Other", brand], cards)))
    got = extract.assemble_listings(_pages(spark, page_rows)).collect()
    assert len(got) == len(expected) == len(rows)
    for r in got:
        assert (r.SKU_ID, r.Product, r.Price, r.Ratings, r.Stars, r.url, r.img_url, r.BaseSize,
                r.Brand) == expected[(r.page_id, r.position)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_pages_extract_consistently(spark, scale):
    pages = read_table(spark, data_dir(scale), "result_pages")
    records = extract.assemble_listings(pages)
    quality = extract.capture_quality_report(pages)
    total = quality.agg(F.sum("cards")).first()[0]
    assert records.count() == total
    # Every card of a page is numbered 0..n-1 without gaps.
    gaps = (records.groupBy("page_id").agg(F.max("position").alias("m"), F.count(F.lit(1)).alias("n"))
            .filter(F.col("m") != F.col("n") - 1).count())
    assert gaps == 0
    nulls = pages.filter(F.col("html").isNull()).select("page_id")
    assert records.join(nulls, "page_id").count() == 0
