"""The card pass: raw text and attributes of product cards on a result page.

This is the one step that runs Python per row: a stored page is parsed (pages of
irregular markup with the standard library's ``html.parser``) into a small element tree, following
the HTML tree-building rules that matter for these pages (an unclosed ``p``
ends at its enclosing ``div`` or at the next block, ``li`` closes an open
``li``, void elements have no content, ``script`` and ``style`` bodies are
text and never markup).  The pass only selects; every trim, pattern and
default is applied afterwards as Spark column expressions.

It runs inside ``mapInArrow``, so pages cross into Python in Arrow batches
and come back as one row per page with an array of card structs.  A task holds
the trees and fields of a few pages at a time, however many it reads.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser
from itertools import accumulate
from sys import intern

import pyarrow as pa

VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split())
# Elements of the "special" category: an end tag for another element does
# not close past them, and they stop the search for an open li.
SPECIAL = frozenset("""
address applet area article aside base basefont bgsound blockquote body br button caption
center col colgroup dd details dir div dl dt embed fieldset figcaption figure footer form frame
frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe img input keygen li link listing
main marquee menu meta nav noembed noframes noscript object ol p param plaintext pre script
search section select source style summary table tbody td template textarea tfoot th thead
title tr track ul wbr xmp
""".split())
# Start tags that close an open p element.
CLOSES_P = frozenset("""
address article aside blockquote center details dialog dir div dl fieldset figcaption figure
footer header hgroup main menu nav ol p search section summary ul h1 h2 h3 h4 h5 h6 pre
listing form li dd dt plaintext table hr xmp
""".split())
SCOPE_LIMITS = frozenset("applet caption html table td th marquee object template".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BUTTON = frozenset({"button"})
LISTS = frozenset({"ol", "ul"})
# Start tags that can end elements other than a p.
ENDS_OTHERS = HEADINGS | {"a", "li"}
NO_CLASSES: frozenset[str] = frozenset()
NO_SELECTORS: list[str] = []

# Selectors of the page layout.
CARD_ITEM = "li.product-grid-item"
CARD = "article"
TITLE_BLOCK = "div.ds-product-card__title.ds-product-card__shimzone--large"
PRICE_BLOCK = "div.product-price__amount.product-price__amount--main"
INFOS_PRODUCT = "div.main-layout__infos-product"
INFOS = "div.main-layout__infos"
SIZE_BLOCK = "div.ds-product-card-refonte__shimzone--small"
IMAGE_BLOCK = "div.product-card-image"
RATING = "div.main-layout__rating"
BRAND_LABEL = "span.filters-checkbox__option__label"
BRAND_OPTION = "div.filters-checkbox__option"
PROGRESS_BAR = "div.pagination__bar-bg"
BRAND_FILTER = "div[aria-label='Marque']"
BRAND_OPTIONS = "div[id='filters-checkbox-options-525']"
FULL_BAR = "div[style='width: 100%;']"

# By tag: selectors with the classes, and those with the attribute, that they ask for.
BY_CLASSES: defaultdict[str, list[tuple[str, list[str]]]] = defaultdict(list)
for _selector in (CARD_ITEM, CARD, TITLE_BLOCK, PRICE_BLOCK, INFOS_PRODUCT, INFOS, SIZE_BLOCK, IMAGE_BLOCK, RATING,
                  BRAND_LABEL, BRAND_OPTION, PROGRESS_BAR):
    BY_CLASSES[_selector.split(".")[0]].append((_selector, _selector.split(".")[1:]))
BY_ATTRIBUTE = {"div": [(BRAND_FILTER, "aria-label", "Marque"), (BRAND_OPTIONS, "id", "filters-checkbox-options-525"),
                        (FULL_BAR, "style", "width: 100%;")]}


class Tag:
    """A start tag as written, with the selectors that its elements match."""

    __slots__ = ("name", "attrs", "classes", "selectors", "is_void", "ends_p", "ends_others")

    def __init__(self, name: str, attrs: dict[str, str | None]):
        named = attrs.get("class")
        self.name = name
        self.attrs = attrs
        self.classes = frozenset(named.split()) if named else NO_CLASSES
        self.selectors = NO_SELECTORS
        if name in BY_CLASSES:
            self.selectors = [s for s, classes in BY_CLASSES[name] if self.classes.issuperset(classes)]
            self.selectors += [s for s, key, value in BY_ATTRIBUTE.get(name, ()) if attrs.get(key) == value]
        self.is_void = name in VOID
        self.ends_p = name in CLOSES_P
        self.ends_others = name in ENDS_OTHERS


class Element:
    """An element of a page, by its place."""

    __slots__ = ("place", "tag", "attrs", "classes")

    def __init__(self, place: int, tag: Tag, attrs: dict[str, str | None]):
        self.place, self.tag, self.attrs, self.classes = place, tag.name, attrs, tag.classes


class Page:
    """The element tree of a page, kept as lists with an entry for each tag or text
    in document order.

    An element is known by its place in them; its descendants and its text
    follow it without a gap up to its end.  So a page has few objects of its
    own and is freed as soon as it is left.
    """

    def __init__(self) -> None:
        self.names: list[str | None] = []  # of the elements; None where no element starts
        self.tags: list[Tag | None] = []
        self.texts: list[str] = []  # what follows the tag
        self.parents: list[int] = []
        self.ends: list[int] = []
        self.place = 0  # the entry that is made next
        self.values: dict[int, tuple[tuple[str, ...], list[str]]] = {}  # names and values, as written, if not the tag's
        self.stack: list[int] = []  # the open elements
        self.open_names: list[str] = []
        self.open: defaultdict[str, int] = defaultdict(int)  # how many of each name
        self.selected: defaultdict[str, list[int]] = defaultdict(list)  # places of the elements that match
        self.add(Tag("#document", {}))

    # -- reading
    @property
    def root(self) -> Element:
        return Element(0, self.tags[0], {})

    @property
    def elements(self) -> list[Element]:
        return self.descendants(self.root)

    def descendants(self, node: Element) -> list[Element]:
        """Descendant elements in document order."""
        found = []
        for k in range(node.place + 1, self.ends[node.place]):
            tag = self.tags[k]
            if tag is not None:
                named = self.values[k][0] if k in self.values else tag.attrs
                found.append(Element(k, tag, {name: self.attribute_at(k, name) for name in named}))
        return found

    def text(self, node: Element) -> str:
        """Concatenated text of all descendants (DOM ``textContent``)."""
        return self.text_at(node.place)

    def text_at(self, place: int | None) -> str | None:
        return None if place is None else "".join(self.texts[place:self.ends[place]])

    def attribute_at(self, place: int | None, name: str) -> str | None:
        if place is None:
            return None
        if place in self.values:
            names, values = self.values[place]
            return _decoded(values[names.index(name)]) if name in names else None
        return self.tags[place].attrs.get(name)

    def all(self, scope: int | None, selector: str) -> list[int]:
        """Descendants of ``scope`` that match a selector."""
        if scope is None:
            return []
        places = self.selected[selector]
        return places[bisect_right(places, scope):bisect_left(places, self.ends[scope])]

    def first(self, scope: int | None, selector: str) -> int | None:
        """First descendant of ``scope`` that matches a selector."""
        if scope is None:
            return None
        places = self.selected[selector]
        k = bisect_right(places, scope)
        return places[k] if k < len(places) and places[k] < self.ends[scope] else None

    def first_named(self, scope: int | None, name: str, after: int = 0) -> int | None:
        """First descendant of ``scope`` of a name, or the first ``after`` a place."""
        if scope is None:
            return None
        try:
            return self.names.index(name, max(scope, after) + 1, self.ends[scope])
        except ValueError:
            return None

    def first_inside(self, scope: int | None, block: str, name: str, outer: str | None = None) -> int | None:
        """First descendant of ``scope`` matching ``block name`` or ``block outer
        name``; the block and the outer element may lie anywhere above the
        match, as in ``querySelector``."""
        place = self.first_named(scope, name) if self.selected[block] else None
        while place is not None:
            above = place
            if outer is not None:
                above = self.parents[place]
                while above > 0 and self.names[above] != outer:
                    above = self.parents[above]
            if self.is_inside(above, block):
                return place
            place = self.first_named(scope, name, place)
        return None

    def is_inside(self, place: int, selector: str) -> bool:
        while place > 0:
            place = self.parents[place]
            if selector in self.tags[place].selectors:
                return True
        return False

    # -- scope helpers
    def _in_scope(self, name: str, extra: frozenset[str] = frozenset()) -> bool:
        if not self.open[name]:
            return False
        for other in reversed(self.open_names):
            if other == name:
                return True
            if other in SCOPE_LIMITS or other in extra:
                return False
        return False

    def _pop(self) -> str:
        name = self.open_names.pop()
        self.ends[self.stack.pop()] = self.place
        self.open[name] -= 1
        return name

    def _pop_to(self, name: str) -> None:
        while len(self.stack) > 1:
            if self._pop() == name:
                return

    # -- building
    def add(self, tag: Tag | None, text: str = "") -> None:
        """Add an element below the innermost open one, or only text."""
        place = self.place
        self.place += 1
        self.parents.append(self.stack[-1] if self.stack else 0)
        self.ends.append(place)
        self.names.append(None if tag is None else tag.name)
        self.tags.append(tag)
        self.texts.append(text)
        if tag is not None:
            for selector in tag.selectors:
                self.selected[selector].append(place)
            if not tag.is_void:
                self.stack.append(place)
                self.open_names.append(tag.name)
                self.open[tag.name] += 1

    def end_before(self, name: str) -> None:
        """End the open elements that end where one of this name starts."""
        if name in CLOSES_P:
            if self.open["p"] and self._in_scope("p", BUTTON):
                self._pop_to("p")
            if name == "li":
                if self.open["li"]:
                    for other in reversed(self.open_names):
                        if other == "li":
                            self._pop_to("li")
                            break
                        if other in SPECIAL and other not in ("address", "div", "p"):
                            break
            elif name in HEADINGS and self.open_names[-1] in HEADINGS:
                self._pop()
        elif name == "a" and self.open["a"]:
            self._pop_to("a")

    def end_tag(self, name: str) -> bool:
        """End the elements that an end tag ends; whether it makes an empty element instead."""
        if self.open_names[-1] == name:
            self._pop()
        elif name == "p" and not self._in_scope("p", BUTTON):
            return True
        elif name == "li":
            if self._in_scope("li", LISTS):
                self._pop_to("li")
        elif name in HEADINGS:
            open_heading = next((n for n in reversed(self.open_names) if n in HEADINGS), None)
            if open_heading is not None and self._in_scope(open_heading):
                self._pop_to(open_heading)
        elif name in SPECIAL:
            # A block end tag closes everything opened inside it (an unclosed
            # p included) when the block is open in scope; otherwise it is ignored.
            if self._in_scope(name):
                self._pop_to(name)
        else:
            for other in reversed(self.open_names[1:]):
                if other == name:
                    self._pop_to(name)
                    break
                if other in SPECIAL or other in SCOPE_LIMITS:
                    break
        return False

    def finish(self) -> Page:
        """Close what is still open."""
        while self.stack:
            self._pop()
        return self


class _AnyMarkup(HTMLParser):
    """Reads a page of any markup, however irregular."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.page.end_before(tag)
        self.page.add(Tag(tag, dict(reversed(attrs))))  # of a repeated attribute the first counts

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # A self-closing slash on a non-void element is ignored, as browsers do.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.page.end_tag(tag):
            self.page.add(Tag(tag, {}))
            self.page.end_tag(tag)

    def handle_data(self, data: str) -> None:
        self.page.add(None, data)


# Regular markup, about all of a stored page, is cut by one pattern, which takes
# a fraction of the time of ``html.parser``.  Both give the same elements.
_ATTRIBUTE = r"""[ \t\n\r\f]+([a-zA-Z_:@][-\w:.@]*)(?:=("[^"]*"|'[^']*'|[^\s"'<>=`/]+(?=[ \t\n\r\f>])))?"""
_MARKUP = re.compile(
    r"</([a-zA-Z][a-zA-Z0-9-]*)[ \t\n\r\f]*>"
    rf"|(<[a-zA-Z][a-zA-Z0-9-]*(?:{_ATTRIBUTE})*[ \t\n\r\f]*/?>)"
    r"|<!--(?!-?>)[^-]*(?:-(?!-)[^-]*)*-->|<![dD][oO][cC][tT][yY][pP][eE][^>]*>", re.ASCII)
_ATTRIBUTES = re.compile(_ATTRIBUTE, re.ASCII)
_TAG_NAME = re.compile("[a-zA-Z0-9-]+")
# Elements whose content is text up to their end tag.
_RAW_END = {tag: re.compile(rf"</\s*{tag}", re.IGNORECASE) for tag in ("script", "style")}


def _decoded(text: str) -> str:
    """``text`` with its character references decoded."""
    # Quotes, of which data in attributes are full, are decoded much faster alone.
    text = text.replace("&quot;", '"')
    return unescape(text) if "&" in text else text


def _read_start_tag(markup: str, known: dict) -> Tag:
    """A regular start tag, given without angle brackets.  Keeps in ``known`` what it has
    between its quoted values, by which tags that differ only in these are read."""
    name = _TAG_NAME.match(markup)
    attrs: dict[str, str | None] = {}
    found = _ATTRIBUTES.findall(markup + ">", name.end())
    for key, value in found:
        if value:
            value = value[1:-1] if value[0] in "\"'" else value
            value = _decoded(value) if "&" in value else value
        else:  # a name alone
            value = None
        attrs.setdefault(key.lower(), value)
    tag = intern(name.group().lower())
    if found and tag not in _RAW_END and len(attrs) == len(found) and all(value[:1] == '"' for _, value in found):
        alike = None if tag in BY_ATTRIBUTE or "class" in attrs else Tag(tag, {})
        known[tuple(markup.split('"')[::2])] = (tag, tuple(attrs), alike)
    return Tag(tag, attrs)


def _parse_regular(html: str, known: dict) -> Page | None:
    """The tree of a page of regular markup, None for any other page.  Each
    ``<`` starts a piece of the page, which has one entry in the tree."""
    page = Page()
    pieces = html.split("<")
    for entries, nothing in ((page.names, None), (page.tags, None), (page.texts, ""), (page.parents, 0)):
        entries.extend([nothing] * (len(pieces) - 1))
    page.ends.extend(range(1, len(pieces)))
    names, tags, texts, parents, ends = page.names, page.tags, page.texts, page.parents, page.ends
    stack, open_names, is_open, selected = page.stack, page.open_names, page.open, page.selected
    texts[0] = _decoded(pieces[0])
    met, at = 1, len(pieces[0])  # the last piece with a tag not met before, and where it starts
    numbered = enumerate(pieces)
    next(numbered)
    for k, piece in numbered:
        # A known tag ends at the next ">"; the pattern is for those not met before.
        markup, closed, text = piece.partition(">")
        tag = known.get(markup) if closed else None
        raw_end = None
        if tag is None:
            parts = markup.split('"')
            named = known.get(tuple(parts[::2])) if closed and len(parts) & 1 else None
            if named is not None:
                name, keys, tag = named
                if tag is None:
                    tag = known[markup] = Tag(name, dict(zip(keys, map(_decoded, parts[1::2]))))
                else:
                    page.values[k] = keys, parts[1::2]
            else:
                at += sum(map(len, pieces[met:k])) + k - met
                met = k
                found = _MARKUP.match(html, at)
                if found is None:
                    return None
                end = found.end()
                markup = html[at + 1:end - 1]
                if found.lastindex == 1:
                    tag = known[markup] = intern(found.group(1).lower())
                elif found.lastindex is not None:  # neither a comment nor the document type
                    tag = _read_start_tag(markup, known)
                    raw_end = _RAW_END.get(tag.name)
                if raw_end is not None:
                    close = raw_end.search(html, end)
                    if close is None or markup[-1] == "/" or html[close.start():close.end() + 1] != f"</{tag.name}>":
                        return None
                    stop = close.start()
                else:
                    if tag is not None:
                        known[markup] = tag
                    stop = html.find("<", end)
                    stop = len(html) if stop < 0 else stop
                text = html[end:stop]
                for _ in range(html.count("<", at + 1, stop)):  # pieces within the tag or the raw text
                    next(numbered)
        if text:
            texts[k] = _decoded(text) if "&" in text and raw_end is None else text
        if tag.__class__ is str:
            if open_names[-1] is tag:
                # As Page.end_tag does, without a call: nearly all end tags come here.
                del open_names[-1]
                ends[stack.pop()] = k
                is_open[tag] -= 1
            else:
                page.place = k
                if page.end_tag(tag):
                    names[k], tags[k], parents[k] = tag, Tag(tag, {}), stack[-1]
        elif tag is not None:
            # As Page.add does.
            if tag.ends_others or tag.ends_p and is_open["p"]:
                page.place = k
                page.end_before(tag.name)
            names[k] = name = tag.name
            tags[k] = tag
            parents[k] = stack[-1]
            for selector in tag.selectors:
                selected[selector].append(k)
            if not tag.is_void:
                stack.append(k)
                open_names.append(name)
                is_open[name] += 1
    page.place = len(pieces)
    return page.finish()


def parse(html: str, known: dict | None = None) -> Page:
    """Parse a page into its element tree.  ``known`` keeps the tags read, which
    repeat from card to card and from page to page."""
    page = _parse_regular(html, {} if known is None else known)
    if page is None:
        reader = _AnyMarkup()
        reader.feed(html)
        reader.close()
        page = reader.page.finish()
    return page


def card_fields(page: Page, card: int) -> dict[str, object]:
    """Raw fields of one card, each selected within the card itself."""
    first, first_named, first_inside, text = page.first, page.first_named, page.first_inside, page.text_at
    title = first(card, TITLE_BLOCK)
    infos_product = first(card, INFOS_PRODUCT)
    return {
        "sku_id": page.attribute_at(card, "id"),
        "title": text(first_named(title, "h3")),
        "href": page.attribute_at(first_named(title, "a"), "href"),
        "price_text": text(first_named(first(card, PRICE_BLOCK), "p")),
        "rating_text": text(first_inside(infos_product, RATING, "p", "div")),
        "stars_text": text(first_inside(infos_product, RATING, "span", "a")),
        "img_src": page.attribute_at(first_inside(card, IMAGE_BLOCK, "img"), "src"),
        "size_text": text(first_named(first(first(card, INFOS), SIZE_BLOCK), "p")),
    }


def page_fields(html: str | None, known: dict | None = None) -> dict[str, object]:
    """Brand labels, brand option count, completeness and cards of a page."""
    if html is None:
        return {"brand_labels": [], "brand_options": 0, "complete": False, "cards": []}
    page = parse(html, known)
    cards = [n for n in page.all(0, CARD) if page.is_inside(n, CARD_ITEM)]
    return {
        "brand_labels": [page.text_at(n) for n in page.all(page.first(0, BRAND_FILTER), BRAND_LABEL)],
        "brand_options": len(page.all(page.first(0, BRAND_OPTIONS), BRAND_OPTION)),
        "complete": any(page.is_inside(n, PROGRESS_BAR) for n in page.all(0, FULL_BAR)),
        "cards": [dict(card_fields(page, c), position=i) for i, c in enumerate(cards)],
    }


CARD_TYPE = pa.struct([
    ("position", pa.int32()), ("sku_id", pa.string()), ("title", pa.string()),
    ("href", pa.string()), ("price_text", pa.string()), ("rating_text", pa.string()),
    ("stars_text", pa.string()), ("img_src", pa.string()), ("size_text", pa.string()),
])

PAGE_FIELDS_SCHEMA = (
    "brand_labels array<string>, brand_options int, complete boolean, "
    "cards array<struct<position:int, sku_id:string, title:string, href:string, "
    "price_text:string, rating_text:string, stars_text:string, img_src:string, "
    "size_text:string>>"
)


# So many pages are held as Python objects at once.
PORTION = 50


def card_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: pages in, page fields out.  Every input column
    except ``html`` passes through unchanged.  A batch can hold thousands of
    pages, so it is read and returned in portions."""
    for batch in batches:
        for start in range(0, batch.num_rows, PORTION):
            yield _portion_fields(batch.slice(start, PORTION))
        del batch  # else it would be held while the next one is read


def _portion_fields(batch: pa.RecordBatch) -> pa.RecordBatch:
    known: dict = {}
    pages = [page_fields(h.as_py(), known) for h in batch.column("html")]
    kept = [n for n in batch.schema.names if n != "html"]
    cards = [card for p in pages for card in p["cards"]]
    ends = [0, *accumulate(len(p["cards"]) for p in pages)]
    return pa.RecordBatch.from_arrays(
        [batch.column(n) for n in kept] + [
            pa.array([p["brand_labels"] for p in pages], pa.list_(pa.string())),
            pa.array([p["brand_options"] for p in pages], pa.int32()),
            pa.array([p["complete"] for p in pages], pa.bool_()),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                [pa.array([card[f.name] for card in cards], f.type) for f in CARD_TYPE], fields=list(CARD_TYPE))),
        ],
        names=kept + ["brand_labels", "brand_options", "complete", "cards"],
    )
