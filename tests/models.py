"""Step-by-step reference models of the order-dependent jobs, in plain Python.

Each model replays a feed one event at a time, the way the shop applies
clicks and admin actions, and is compared with the Spark jobs.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

ROLE_KINDS = ("grant_admin", "revoke_admin")


def read(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def once_per(rows: list[dict], key: str) -> list[dict]:
    seen, out = set(), []
    for row in rows:
        if row[key] not in seen:
            seen.add(row[key])
            out.append(row)
    return out


def replay_accounts(folder: str):
    """(profiles after, decisions per seq) of the account change feed."""
    return replay_account_rows(read(folder, "profiles"), read(folder, "order_status_log"),
                               read(folder, "account_changes"))


def replay_account_rows(stored: list[dict], log: list[dict], changes: list[dict]):
    profiles = {p["id"]: dict(p) for p in stored}
    admins = {p["id"] for p in stored if p["is_admin"]}
    referenced = {r["changed_by"] for r in log if r["changed_by"]}
    decisions = {}
    last_seen = {}
    for c in sorted(once_per(changes, "seq"), key=lambda r: r["seq"]):
        uid, kind = c["user_id"], c["kind"]
        reason = None
        if kind == "signup":
            if uid not in profiles:
                profiles[uid] = {"id": uid, "email": c["email"], "is_admin": False,
                                 "status": "active", "deleted_at": None, "created_at": c["ts"]}
        elif c["actor_id"] not in admins:
            reason = "forbidden"
        elif uid not in profiles:
            reason = "user not found"
        elif kind in ROLE_KINDS and c["actor_id"] == uid:
            reason = "own role"
        elif kind == "purge" and uid in referenced:
            reason = "referenced"
        else:
            p = profiles[uid]
            if kind == "set_email":
                p["email"] = c["email"]
            elif kind in ROLE_KINDS:
                p["is_admin"] = kind == "grant_admin"
            elif kind == "suspend":
                p["status"] = "suspended"
            elif kind == "activate":
                p["status"] = "active"
            elif kind == "soft_delete":
                p["deleted_at"], p["status"] = c["ts"], "suspended"
            elif kind == "restore":
                p["deleted_at"], p["status"] = None, "active"
            elif kind == "purge":
                last_seen[uid] = dict(profiles.pop(uid))
        decisions[c["seq"]] = (c, reason)
    replay_account_rows.last_seen = {**last_seen, **{k: dict(v) for k, v in profiles.items()}}
    return profiles, decisions


def fold_carts(folder: str):
    """cart_id -> {product_id: [name, price, image, quantity, created_seq]} and all cart ids."""
    return fold_cart_rows(read(folder, "cart_events"))


def fold_cart_rows(events: list[dict]):
    carts: dict = defaultdict(dict)
    seen = set()
    for e in sorted(once_per(events, "seq"), key=lambda r: r["seq"]):
        cart = e["cart_id"]
        seen.add(cart)
        lines = carts[cart]
        if e["kind"] == "clear":
            lines.clear()
        elif e["product_id"] is None:
            continue
        elif e["kind"] == "add":
            if e["product_id"] in lines:
                lines[e["product_id"]][3] += 1
            else:
                lines[e["product_id"]] = [e["name"], e["price"], e["image"], 1, e["seq"]]
        elif e["kind"] == "set_quantity":
            q = e["quantity"]
            if q is None or q <= 0:
                lines.pop(e["product_id"], None)
            elif e["product_id"] in lines:
                lines[e["product_id"]][3] = q
    return carts, seen


# Browser white space: Unicode space separators, tab, line breaks, U+2028, U+2029, U+FEFF.
WS = "\t\n\x0b\x0c\r\u2028\u2029\ufeff\x20\xa0\u1680\u202f\u205f\u3000" + "".join(
    chr(c) for c in range(0x2000, 0x200B))
EMAIL = re.compile(f"[^{WS}]+@[^{WS}]+\\.[^{WS}]+")


def cart_lines(cart_json):
    """[(position, product_id, name, price, image, quantity)] of a saved cart."""
    try:
        items = json.loads(cart_json) if cart_json is not None else None
    except ValueError:
        items = None
    if not isinstance(items, list):
        return []
    out = []
    for i, el in enumerate(items):
        if not isinstance(el, dict):
            continue

        def text(k):
            v = el.get(k)
            return v if isinstance(v, str) else None

        price = el.get("price")
        if isinstance(price, bool) or not isinstance(price, (int, float)):
            price = None
        else:
            price = Decimal(str(price)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        q = el.get("quantity")
        if isinstance(q, bool) or not isinstance(q, (int, float)) or q != int(q):
            q = None
        else:
            q = int(q)
        out.append((i, text("product_id"), text("name"), price, text("image"), q))
    return out


def checkout_errors(row) -> list[str]:
    errors = []
    if not (row["customer_name"] or "").strip(WS):
        errors.append("customer_name")
    if not EMAIL.fullmatch((row["email"] or "").strip(WS)):
        errors.append("email")
    if not (row["phone"] or "").strip(WS):
        errors.append("phone")
    if not (row["address"] or "").strip(WS):
        errors.append("address")
    if not cart_lines(row["cart_json"]):
        errors.append("cart")
    return errors


STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled", "refunded")


def replay_command_rows(orders: list[dict], admins: set, payments: set, commands: list[dict]):
    """(orders after, auto-payment order ids with seq, log seqs, refund seqs) of a command feed."""
    state = {o["id"]: dict(o) for o in orders}
    paid_once = set(payments)
    auto, log, refunds = {}, [], []
    for c in sorted(once_per(commands, "seq"), key=lambda r: r["seq"]):
        o = state.get(c["order_id"])
        if c["actor_id"] is None or c["actor_id"] not in admins:
            continue
        if c["kind"] == "status" and c["status"] not in STATUSES:
            continue
        if o is None:
            continue
        if c["kind"] in ("refund", "payout") and (c["amount"] is None or c["amount"] < 0):
            continue
        if c["kind"] == "status":
            o["status"] = c["status"]
            o["updated_at"] = c["ts"]
            log.append(c["seq"])
            if c["status"] == "delivered":
                o["payment_status"] = "paid"
                if o["id"] not in paid_once:
                    paid_once.add(o["id"])
                    auto[o["id"]] = c["seq"]
        elif c["kind"] == "refund":
            o["payment_status"] = "refunded"
            o["updated_at"] = c["ts"]
            refunds.append(c["seq"])
    return state, auto, log, refunds
