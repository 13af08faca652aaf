"""Order-dependent jobs against step-by-step models, on the regular and the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

import models
from compare import assert_same_rows
from conftest import data_dir
from shopframe.operators import carts
from shopframe.sources.store import Store

FOLDERS = ["sf0.01", "odd"]


def _naive(ts):
    if ts is None:
        return None
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_dir(request.param)


def test_fold_carts_and_totals(spark, folder):
    model, seen = models.fold_carts(folder)
    events = Store(spark, folder).cart_events
    want_lines = []
    want_totals = []
    for cart in seen:
        lines = model.get(cart, {})
        ordered = sorted(lines.items(), key=lambda kv: kv[1][4])
        for pos, (pid, (name, price, image, qty, _)) in enumerate(ordered, start=1):
            want_lines.append((cart, pid, name, price, image, qty, pos))
        units = sum(v[3] for v in lines.values())
        subtotal = sum((v[3] * v[1] for v in lines.values() if v[1] is not None), start=0)
        want_totals.append((cart, len(lines), units, subtotal))
    assert_same_rows(carts.cart_lines(events).collect(), want_lines)
    assert_same_rows(carts.cart_totals(events).collect(), want_totals)


def test_stale_carts(spark, folder):
    import datetime as dt

    model, seen = models.fold_carts(folder)
    events = models.read(folder, "cart_events")
    newest = max(e["ts"] for e in events)
    last = {}
    for e in events:
        last[e["cart_id"]] = max(last.get(e["cart_id"], e["ts"]), e["ts"])
    want = set()
    for cart, lines in model.items():
        if lines and (newest - last[cart]) > dt.timedelta(days=30):
            want.add(cart)
    got = carts.stale_carts(Store(spark, folder).cart_events).collect()
    assert {r.cart_id for r in got} == want


def _resolved(label, methods):
    enabled = {m["label"] for m in methods if m["enabled"]}
    if label in enabled:
        return label
    selectable = sorted((m["id"], m["label"]) for m in methods if m["enabled"] and m["id"] != "card")
    return selectable[0][1] if selectable else label
