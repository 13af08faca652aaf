"""Sales and cart reports against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pytest

import models
from compare import assert_same_rows
from conftest import data_dir
from shopframe import jobs
from shopframe.operators import sales, saved_carts


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_fulfilment_quantiles_are_within_one_percent_of_their_rank(spark, folder):
    first = {}
    for row in models.read(folder, "order_status_log"):
        key = row["order_id"], row["status"]
        first[key] = min(first.get(key, row["created_at"]), row["created_at"])
    months = defaultdict(lambda: ([], [], []))
    for order in models.read(folder, "shop_orders"):
        month = months[order["created_at"].strftime("%Y-%m")]
        month[0].append(order["id"])
        for status, times in zip(("shipped", "delivered"), month[1:]):
            if (order["id"], status) in first:
                times.append((first[order["id"], status] - order["created_at"]) // dt.timedelta(seconds=1))
    found = {r["key"]: r for r in jobs.fulfilment_times(spark, folder).collect()}
    assert found.keys() == months.keys()
    for key, (orders, shipped, delivered) in months.items():
        row = found[key]
        assert (row.orders, row.shipped, row.delivered) == (len(orders), len(shipped), len(delivered))
        for times, values in ((sorted(shipped), (row.ship_p50, row.ship_p90)), (sorted(delivered), (row.deliver_p50, row.deliver_p90))):
            for q, value in zip((0.5, 0.9), values):
                near = [i + 1 for i, t in enumerate(times) if t == value]
                assert value is None and not times or min(abs(i - math.ceil(q * len(times))) for i in near) <= 0.01 * len(times)


def test_cart_conversion(spark, folder):
    carts, forms = {}, defaultdict(list)
    for e in models.read(folder, "cart_events"):
        at, filled = carts.get(e["cart_id"], (e["ts"], False))
        carts[e["cart_id"]] = min(at, e["ts"]), filled or (e["kind"] == "add" and e["product_id"] is not None)
    for c in models.once_per(models.read(folder, "checkouts"), "checkout_id"):
        lines = models.cart_lines(c["cart_json"])
        value = sum((x[3] * x[5] for x in lines if x[3] is not None and x[5] is not None), Decimal(0))
        forms[c["cart_id"]].append(None if models.checkout_errors(c) else value)
    weeks = defaultdict(lambda: [0, 0, 0, 0, Decimal(0)])
    for cart, (at, filled) in carts.items():
        day = at.date()
        week = weeks[str(day - dt.timedelta(days=day.weekday()))]
        valid = [v for v in forms[cart] if v is not None]
        for i, n in enumerate((1, filled, bool(forms[cart]), bool(valid), sum(valid))):
            week[i] += n
    assert_same_rows(jobs.cart_conversion(spark, folder).collect(), [(k, *w, w[3] / w[0]) for k, w in weeks.items()])


def test_saved_cart_drift(spark, folder):
    events = defaultdict(list)
    for e in models.read(folder, "cart_events"):
        events[e["cart_id"]].append(e)
    want = []
    for c in models.once_per(models.read(folder, "saved_carts"), "checkout_id"):
        saved = {}
        for _, product, _, price, _, quantity in models.cart_lines(c["cart_json"]):
            if product is not None:
                saved[product] = saved.get(product, (0, price))[0] + (quantity or 0), saved.get(product, (0, price))[1]
        clicks = [e for e in events[c["cart_id"]] if e["ts"] <= c["submitted_at"]]
        rebuilt = {p: (line[3], line[1]) for p, line in models.fold_cart_rows(clicks)[0].get(c["cart_id"], {}).items()}
        for product in saved.keys() | rebuilt.keys():
            if saved.get(product) != rebuilt.get(product):
                (a, p), (b, q) = saved.get(product, (None, None)), rebuilt.get(product, (None, None))
                want.append((c["checkout_id"], c["cart_id"], product, a, b, p, q))
    assert want
    assert_same_rows(jobs.saved_cart_drift(spark, folder).collect(), want)


def test_carts_at_several_moments(spark):
    """One cart with late clicks, asked for at three moments; made up for the test."""
    at = [dt.datetime(2026, 1, 1, 12, m) for m in range(6)]
    rows = [(1, at[0], 7, "add", "a", "A", Decimal("1.00"), "", None), (2, at[3], 7, "add", "b", "B", Decimal("2.00"), "", None),
            (3, at[1], 7, "add", "a", "A", Decimal("9.00"), "", None), (4, at[4], 7, "clear", None, None, None, None, None)]
    events = spark.createDataFrame(rows, "seq long, ts timestamp, cart_id long, kind string, product_id string, name string, "
                                         "price decimal(18,2), image string, quantity int")
    moments = spark.createDataFrame([("x", 7, at[1]), ("y", 7, at[3]), ("z", 7, at[5]), ("none", 8, at[5])], "moment_id string, cart_id long, at timestamp")
    found = {(r.moment_id, r.product_id, r.quantity) for r in saved_carts.carts_at(events, moments).collect()}
    assert found == {("x", "a", 2), ("y", "a", 2), ("y", "b", 1)}


def test_pairs_of_a_very_large_order(spark, monkeypatch):
    monkeypatch.setattr(sales, "PART_PRODUCTS", 7)
    baskets = spark.createDataFrame([("big", f"p{i:03}") for i in range(60)] + [("small", "p001"), ("small", "p002"), ("one", "p003")],
                                    "order_id string, product_id string")
    pairs = sales.product_pairs(baskets).collect()
    assert len(pairs) == 60 * 59 // 2 + 1 and all(r.a < r.b for r in pairs)
    assert len(set(pairs)) == 60 * 59 // 2


def test_reports_of_an_empty_store(spark, folder):
    from shopframe.operators import customers
    from shopframe.sources.store import Store

    s = Store(spark, folder)
    none = s.shop_orders.limit(0)
    assert customers.customer_value(none, s.ledger, s.profiles).count() == 0
    assert customers.customer_retention(none).count() == 0
    assert sales.also_bought(s.order_items, none, s.products).count() == 0
    assert sales.restock_plan(s.products, none, s.order_items).where("units_sold = 0 AND days_left IS NULL").count() == s.products.count()
    assert sales.cart_conversion(s.cart_events.limit(0), s.checkouts).count() == 0
