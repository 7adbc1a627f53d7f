"""A one-by-one model of the back office's request handlers, in plain Python.

It applies parsed and validated commands in seq order to in-memory tables, so
the set-based jobs can be compared with a sequential run on real data.

Batches of one kind decide more carefully: an id number that an edit took stays
taken, and a category stops at its first SKU clash. ``careful`` follows them.
"""

from __future__ import annotations

import re

PREFIX = {"Fabrics": "FAB", "Pants": "PNT", "Vests": "VST", "Jackets": "JCK", "Shirts": "SHT", "Ties": "TIE"}
CUSTOMER_FIELDS = ("name", "id_number", "phone", "email", "street", "city", "postal_code")


def trailing_number(sku):
    m = re.search(r"([0-9]+)$", sku or "")
    return int(m.group(1)) if m else 0


def replay(customers, products, orders, items, order_logs, product_logs, commands, careful=False):
    cust = {r["customer_id"]: dict(r) for r in customers}
    prod = {r["product_id"]: dict(r) for r in products}
    ords = {r["order_id"]: dict(r) for r in orders}
    lines = {r["order_item_id"]: dict(r) for r in items}
    olog = {r["log_id"]: dict(r) for r in order_logs}
    plog = {r["log_id"]: dict(r) for r in product_logs}
    hw = dict(c=max(cust, default=0), p=max(prod, default=0), o=max(ords, default=0), i=max(lines, default=0),
              ol=max(olog, default=0), pl=max(plog, default=0))
    stored_holders = {}
    for c in customers:
        stored_holders.setdefault(c["id_number"], set()).add(c["customer_id"])
    stored_skus = {p["sku"] for p in products if p["sku"] is not None}
    newest = {}
    for p in sorted(products, key=lambda r: r["product_id"]):
        if p["category"] is not None:
            newest[p["category"]] = p["sku"]
    claims, given, blocked, added_count = {}, set(), set(), {}
    reasons, replies = {}, {}

    def nid(k):
        hw[k] += 1
        return hw[k]

    def take(order_id, pid, q, ts):
        lid = nid("i")
        lines[lid] = dict(order_item_id=lid, order_id=order_id, product_id=pid, quantity=q)
        p = prod.get(pid)
        if p is not None:
            if p["quantity"] is not None:
                p["quantity"] -= q or 0
            p["last_ordered_timestamp"] = ts

    def reply(seq, **values):
        replies[seq] = values

    for c in sorted(commands, key=lambda r: r["seq"]):
        seq, ts, kind, reason = c["seq"], c["ts"], c["kind"], c["reject_reason"]
        if reason is not None:
            reasons[seq] = reason
            continue
        if kind == "place_order":
            idn = c["customer"]["id_number"]
            known = sorted(k for k, v in cust.items() if v["id_number"] == idn)
            if known:
                cid = known[0]
            elif c["customer"]["name"] is None:
                reasons[seq] = "missing_data"
                continue
            else:
                cid = nid("c")
                cust[cid] = dict(customer_id=cid, **{f: c["customer"][f] for f in CUSTOMER_FIELDS})
            oid = nid("o")
            reply(seq, order_id=oid, customer_id=cid)
            ords[oid] = dict(order_id=oid, customer_id=cid, date=c["date"], status=c["status"], total=c["total"],
                             creation_timestamp=ts, last_updated_timestamp=ts)
            for it in c["items"]:
                take(oid, it["product_id"], it["quantity"], ts)
                lid = nid("pl")
                plog[lid] = dict(log_id=lid, product_id=it["product_id"], action="Order Placement",
                                 quantity_change=None if it["quantity"] is None else -it["quantity"], timestamp=ts)
            lid = nid("ol")
            olog[lid] = dict(log_id=lid, order_id=oid, action="Order created", timestamp=ts)
        elif kind == "set_status":
            oid = c["target_id"]
            if oid not in ords:
                reasons[seq] = "order_not_found"
                continue
            reply(seq, order_id=oid)
            ords[oid].update(status=c["status"], last_updated_timestamp=ts)
            lid = nid("ol")
            olog[lid] = dict(log_id=lid, order_id=oid, action="Status changed to " + c["status"], timestamp=ts)
        elif kind == "edit_order":
            oid = c["target_id"]
            if oid not in ords:
                reasons[seq] = "order_not_found"
                continue
            owner = ords[oid]["customer_id"]
            idn = c["customer"]["id_number"]
            if careful:
                holders = stored_holders.get(idn, set())
                taken = holders != {owner} if holders else claims.get(idn, owner) != owner
                if not taken and not holders and owner in cust:
                    claims.setdefault(idn, owner)
            else:
                if owner in cust and c["customer"]["name"] is None:
                    reasons[seq] = "missing_data"
                    continue
                taken = owner in cust and any(v["id_number"] == idn and k != owner for k, v in cust.items())
            if taken:
                reasons[seq] = "duplicate_id_number"
                continue
            reply(seq, order_id=oid)
            if owner in cust:
                cust[owner].update({f: c["customer"][f] for f in CUSTOMER_FIELDS})
            ords[oid].update(date=c["date"], total=c["total"], last_updated_timestamp=ts)
            for k in [k for k, v in lines.items() if v["order_id"] == oid]:
                p = prod.get(lines[k]["product_id"])
                if p is not None and p["quantity"] is not None and lines[k]["quantity"] is not None:
                    p["quantity"] += lines[k]["quantity"]
                del lines[k]
            for it in c["items"]:
                take(oid, it["product_id"], it["quantity"], ts)
            lid = nid("ol")
            olog[lid] = dict(log_id=lid, order_id=oid, action="Order edited", timestamp=ts)
        elif kind == "add_product":
            cat = c["category"]
            same = [p for p in prod.values() if p["category"] == cat]
            if careful:
                number = trailing_number(newest.get(cat)) + added_count.get(cat, 0) + 1
            else:
                number = trailing_number(max(same, key=lambda p: p["product_id"])["sku"]) + 1 if same else 1
            sku = "%s%03d" % (PREFIX.get(cat, "GEN"), number)
            if cat in blocked or (sku in stored_skus or sku in given if careful else any(p["sku"] == sku for p in prod.values())):
                if careful:
                    blocked.add(cat)
                reasons[seq] = "duplicate_sku"
                continue
            added_count[cat] = added_count.get(cat, 0) + 1
            given.add(sku)
            pid = nid("p")
            reply(seq, product_id=pid, sku=sku)
            prod[pid] = dict(product_id=pid, sku=sku, name=c["name"], category=cat, price=c["price"],
                             quantity=c["quantity"], min_quantity=c["min_quantity"], creation_timestamp=ts,
                             last_updated_timestamp=None, last_ordered_timestamp=None)
        elif kind == "update_product":
            pid = c["target_id"]
            if pid not in prod:
                reasons[seq] = "product_not_found"
                continue
            old = prod[pid]["quantity"]
            if old is None:
                reasons[seq] = "missing_data"
                continue
            reply(seq, product_id=pid, quantity_change=c["quantity"] - old or None)
            prod[pid].update(name=c["name"], category=c["category"], price=c["price"], quantity=c["quantity"],
                             min_quantity=c["min_quantity"], last_updated_timestamp=ts)
            if c["quantity"] != old:
                lid = nid("pl")
                plog[lid] = dict(log_id=lid, product_id=pid, action="Manual Update",
                                 quantity_change=c["quantity"] - old, timestamp=ts)
        elif kind == "delete_product":
            reply(seq, product_id=c["target_id"])
            prod.pop(c["target_id"], None)
    return dict(reasons=reasons, replies=replies, customers=cust, products=prod, shop_orders=ords, order_items=lines,
                order_logs=olog, product_logs=plog)
