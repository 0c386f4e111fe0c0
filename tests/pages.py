"""Rendering result pages from card values, for extraction tests.

The markup follows the layout the extractor reads; all values are made up or
taken from the test tables.
"""

from __future__ import annotations

from html import escape


def render_card(card: dict) -> str:
    parts = [f'<li class="product-grid-item"><article id="{escape(card["sku"])}">']
    if card.get("img") is not None:
        parts.append(f'<div class="product-card-image"><img src="{escape(card["img"])}" alt=""></div>')
    parts.append('<div class="main-layout__infos"><div class="main-layout__infos-product">')
    title = escape(card["title"]) if card.get("title") is not None else None
    if title is not None:
        link = f'<a href="{escape(card["href"])}">' if card.get("href") is not None else "<a>"
        parts.append(f'<div class="ds-product-card__title ds-product-card__shimzone--large">'
                     f'{link}<h3> {title} </h3></a></div>')
    if card.get("rating") is not None or card.get("stars") is not None:
        parts.append('<div class="main-layout__rating">')
        if card.get("stars") is not None:
            parts.append(f'<a><span>Note moyenne de {escape(card["stars"])}</span></a>')
        if card.get("rating") is not None:
            parts.append(f'<div><p>({card["rating"]})</p></div>')
        parts.append("</div>")
    parts.append("</div>")
    if card.get("size") is not None:
        parts.append(f'<div class="ds-product-card-refonte__shimzone--small"><p>{escape(card["size"])}</p></div>')
    parts.append("</div>")
    if card.get("price") is not None:
        parts.append(f'<div class="product-price__amount product-price__amount--main"><p>{escape(card["price"])}</p></div>')
    parts.append("</article></li>")
    return "".join(parts)


def render_page(labels: list[str] | None, cards: list[dict], width: int = 100) -> str:
    facet = ""
    if labels is not None:
        options = "".join(
            f'<div class="filters-checkbox__option"><input type="checkbox">'
            f'<span class="filters-checkbox__option__label">\n  {escape(b)}\n</span></div>' for b in labels)
        facet = f'<div aria-label="Marque"><div id="filters-checkbox-options-525">{options}</div></div>'
    body = "".join(render_card(c) for c in cards)
    return (f'<!DOCTYPE html><html><head><script>var t = "<li class=\\"product-grid-item\\">'
            f'<article id=\\"0\\"></article></li>";</script></head><body>{facet}<main>'
            f'<ul class="product-grid">{body}</ul><div class="pagination__bar-bg">'
            f'<div style="width: {width}%;"></div></div></main></body></html>')
