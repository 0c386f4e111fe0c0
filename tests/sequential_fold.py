"""A plain-Python statement of the catalog load rules, applied one delivery
batch at a time, used to check the set-based Spark fold.

Rows are dicts; NULL is None.  This is deliberately naive: it loops over
batches and rows in order, exactly as the rules read.
"""

from __future__ import annotations

from collections import defaultdict


def _key(values):
    """Sort key with NULL lowest."""
    return tuple((v is not None, v) for v in values)


def fold_sequential(catalog: dict[str, list[dict]], listings: list[dict]) -> dict[str, list[dict]]:
    brand = [dict(r) for r in catalog["brand_catalog"]]
    sku = [dict(r) for r in catalog["sku_catalog"]]
    prices = [dict(r) for r in catalog["sku_prices"]]
    ratings = [dict(r) for r in catalog["sku_ratings"]]
    history = [dict(r) for r in catalog["sku_history"]]
    by_batch = defaultdict(list)
    for r in listings:
        by_batch[r["batch_id"]].append(r)
    for b in sorted(by_batch):
        rows = by_batch[b]
        # brands
        names = {r["Brand"] for r in brand}
        first = {}
        for r in rows:
            if r["Brand"] not in names:
                first[r["Brand"]] = min(first.get(r["Brand"], r["Created"]), r["Created"])
        top = max((r["id"] for r in brand), default=0)
        for i, name in enumerate(sorted(first, key=lambda n: (first[n], n)), 1):
            brand.append({"id": top + i, "Brand": name})
        brand_id = {}
        for r in brand:
            brand_id[r["Brand"]] = min(brand_id.get(r["Brand"], r["id"]), r["id"])
        # SKUs
        stored = {r["SKU_ID"] for r in sku}
        chosen = {}
        order = ("Created", "KeyWord", "Brand", "Product", "url", "img_url", "BaseSize", "source")
        for r in rows:
            if r["SKU_ID"] in stored:
                continue
            k = _key([r[c] for c in order])
            if r["SKU_ID"] not in chosen or k < chosen[r["SKU_ID"]][0]:
                chosen[r["SKU_ID"]] = (k, r)
        top = max((r["id"] for r in sku), default=0)
        fresh = sorted(chosen.values(), key=lambda kr: (kr[1]["Created"], kr[1]["SKU_ID"]))
        for i, (_, r) in enumerate(fresh, 1):
            sku.append({"id": top + i, "fk_brand_id": brand_id.get(r["Brand"]), "SKU_ID": r["SKU_ID"],
                        "KeyWord": r["KeyWord"], "Product": r["Product"], "url": r["url"],
                        "img_url": r["img_url"], "BaseSize": r["BaseSize"], "source": r["source"],
                        "Created": r["Created"]})
        sku_id = {}
        for r in sku:
            sku_id[r["SKU_ID"]] = min(sku_id.get(r["SKU_ID"], r["id"]), r["id"])
        # current tables
        winner, earliest = {}, {}
        for r in rows:
            k = _key([r["Created"], r["Price"], r["Ratings"], r["Stars"]])
            if r["SKU_ID"] not in winner or k > winner[r["SKU_ID"]][0]:
                winner[r["SKU_ID"]] = (k, r)
            earliest[r["SKU_ID"]] = min(earliest.get(r["SKU_ID"], r["Created"]), r["Created"])
        for table, values in ((prices, lambda w: {"Price": w["Price"]}),
                              (ratings, lambda w: {"Ratings": w["Ratings"],
                                                   "Stars": w["Stars"] if w["Ratings"] is not None else None})):
            known = set()
            for row in table:
                known.add(row["SKU_ID"])
                if row["SKU_ID"] in winner:
                    w = winner[row["SKU_ID"]][1]
                    if w["Created"] >= row["updated"]:
                        row.update(values(w))
                        row["updated"] = w["Created"]
            top = max((r["id"] for r in table), default=0)
            new = sorted((s for s in winner if s not in known), key=lambda s: (earliest[s], s))
            for i, s in enumerate(new, 1):
                w = winner[s][1]
                table.append({"id": top + i, "SKU_ID": s, **values(w), "created": earliest[s],
                              "updated": w["Created"], "fk_sku_id": sku_id[s]})
        # history
        top = max((r["id"] for r in history), default=0)
        hist = [{"SKU_ID": r["SKU_ID"], "fk_sku_id": sku_id[r["SKU_ID"]], "historical_price": r["Price"],
                 "historical_ratings": r["Ratings"], "historical_stars": r["Stars"], "created": r["Created"]}
                for r in rows]
        hcols = ("created", "SKU_ID", "fk_sku_id", "historical_price", "historical_ratings", "historical_stars")
        for i, h in enumerate(sorted(hist, key=lambda h: _key([h[c] for c in hcols])), 1):
            history.append({"id": top + i, **h})
    return {"brand_catalog": brand, "sku_catalog": sku, "sku_prices": prices, "sku_ratings": ratings,
            "sku_history": history}


def catalog_view(tables: dict[str, list[dict]]) -> list[tuple]:
    """One row per SKU_ID, as the Spark catalog view."""
    brand_name = {r["id"]: r["Brand"] for r in tables["brand_catalog"]}
    first = {}
    for r in tables["sku_catalog"]:
        if r["SKU_ID"] not in first or r["id"] < first[r["SKU_ID"]]["id"]:
            first[r["SKU_ID"]] = r

    def lowest(table):
        out = {}
        for r in table:
            if r["SKU_ID"] not in out or r["id"] < out[r["SKU_ID"]]["id"]:
                out[r["SKU_ID"]] = r
        return out

    price, rating = lowest(tables["sku_prices"]), lowest(tables["sku_ratings"])
    counts = defaultdict(int)
    for r in tables["sku_history"]:
        counts[r["SKU_ID"]] += 1
    out = []
    for s, r in first.items():
        p, q = price.get(s, {}), rating.get(s, {})
        out.append((r["id"], s, r["fk_brand_id"], brand_name.get(r["fk_brand_id"]), r["KeyWord"],
                    r["Product"], r["Created"], p.get("Price"), p.get("updated"), q.get("Ratings"),
                    q.get("Stars"), q.get("updated"), counts[s]))
    return out
