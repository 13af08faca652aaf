"""Random small histories, many per run, against the step-by-step models.

The histories are made up for the test: a few keys, every kind of event,
repeated deliveries, missing products, unknown orders and users, and rows
delivered out of seq order.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import models
from compare import assert_same_rows
from shopframe.operators import carts, commands
from shopframe.sources.schemas import (CART_EVENTS, LEDGER, ORDER_COMMANDS,
                                       PROFILES, SHOP_ORDERS)

T0 = dt.datetime(2026, 1, 1)


def _shuffled_with_repeats(rng, rows):
    rows = rows + [dict(r) for r in rng.sample(rows, k=len(rows) // 6)] if rows else rows
    rng.shuffle(rows)
    return rows


def test_random_carts(spark):
    rng = random.Random(7)
    events, seq = [], 0
    for cart in range(400):
        for _ in range(rng.randint(1, 12)):
            seq += rng.randint(1, 3)
            kind = rng.choice(["add", "add", "add", "set_quantity", "set_quantity", "clear"])
            product = None if kind == "clear" or rng.random() < 0.05 else rng.choice(["p1", "p2", "p3"])
            qty = rng.choice([None, -1, 0, 1, 2, 5]) if kind == "set_quantity" else None
            price = Decimal(rng.choice(["1.50", "2.00", "9.99"])) if kind == "add" else None
            events.append({"seq": seq, "ts": T0 + dt.timedelta(seconds=seq), "cart_id": cart,
                           "kind": kind, "product_id": product,
                           "name": f"n-{product}-{seq}" if kind == "add" else None, "price": price,
                           "image": "" if kind == "add" else None, "quantity": qty})
    events = _shuffled_with_repeats(rng, events)
    df = spark.createDataFrame([tuple(e[f.name] for f in CART_EVENTS.fields) for e in events], CART_EVENTS)
    model, seen = models.fold_cart_rows(events)
    want = []
    for cart in seen:
        ordered = sorted(model.get(cart, {}).items(), key=lambda kv: kv[1][4])
        for pos, (pid, (name, price, image, qty, _)) in enumerate(ordered, start=1):
            want.append((cart, pid, name, price, image, qty, pos))
    assert_same_rows(carts.cart_lines(df).collect(), want)


def test_random_command_feeds(spark):
    rng = random.Random(11)
    orders, cmds, seq = [], [], 0
    for n in range(300):
        oid = f"o{n}"
        orders.append({"id": oid, "customer_name": "c", "email": "e@x.test", "phone": "1",
                       "address": "a", "payment_method": "Cash on delivery",
                       "status": rng.choice(models.STATUSES), "total": Decimal("50.00"), "token": "t" + oid,
                       "created_at": T0, "payment_status": rng.choice(["unpaid", "paid", "refunded"]),
                       "updated_at": T0})
        for _ in range(rng.randint(0, 8)):
            seq += rng.randint(1, 4)
            kind = rng.choice(["status", "status", "status", "refund", "payout"])
            cmds.append({"seq": seq, "ts": T0 + dt.timedelta(minutes=seq),
                         "actor_id": rng.choice(["admin", "admin", "admin", "user", None]),
                         "order_id": oid if rng.random() > 0.05 else "missing", "kind": kind,
                         "status": rng.choice([*models.STATUSES, "Delivered", ""]) if kind == "status" else None,
                         "amount": None if kind == "status" else rng.choice([None, Decimal("-1"), Decimal("0"),
                                                                            Decimal("20.00")]),
                         "note": None})
    payments = {o["id"] for o in orders if rng.random() < 0.3}
    cmds = _shuffled_with_repeats(rng, cmds)
    o_df = spark.createDataFrame([tuple(o[f.name] for f in SHOP_ORDERS.fields) for o in orders], SHOP_ORDERS)
    c_df = spark.createDataFrame([tuple(c[f.name] for f in ORDER_COMMANDS.fields) for c in cmds], ORDER_COMMANDS)
    p_df = spark.createDataFrame([("admin", None, True, T0, "active", None), ("user", None, False, T0, "active", None)],
                                 PROFILES)
    l_df = spark.createDataFrame([(f"pay-{o}", o, "payment", Decimal("50.00"), None, None, T0) for o in payments], LEDGER)
    state, auto, log, refunds = models.replay_command_rows(orders, {"admin"}, payments, cmds)
    v = commands.validate_commands(c_df, o_df, p_df)
    assert_same_rows(commands.replay_orders(o_df, v).collect(),
                     [(o["id"], o["status"], o["payment_status"], o["updated_at"]) for o in state.values()])
    assert_same_rows(commands.auto_payments(v, l_df).select("order_id", "seq").collect(), list(auto.items()))
    assert sorted(r.seq for r in commands.append_status_log(v).collect()) == sorted(log)
    assert sorted(r.seq for r in commands.record_refunds(v).collect()) == sorted(refunds)
