"""One key holding a third of all rows: results stay exact and the key is spread over tasks.

All rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import models
from compare import assert_same_rows
from shopframe.operators import carts
from shopframe.operators.paging import number_rows, number_within
from shopframe.operators.skew import split_hot_join
from shopframe.sources.schemas import CART_EVENTS

T0 = dt.datetime(2026, 1, 1)


@pytest.fixture()
def many_partitions(spark):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                           "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    for k, v in saved.items():
        spark.conf.set(k, v)


def _orders(spark, n=3000):
    rows = [(f"o{i:05d}", "hot@example.test" if i % 3 == 0 else f"u{i % 400}@example.test",
             T0 + dt.timedelta(minutes=i)) for i in range(n)]
    return spark.createDataFrame(rows, "id string, email string, created_at timestamp")


def test_hot_email_join_is_exact_and_spread(spark, many_partitions):
    orders = _orders(spark)
    owners = spark.createDataFrame([("p-hot", "hot@example.test"), ("p-hot-2", "hot@example.test")] +
                                   [(f"p{i}", f"u{i}@example.test") for i in range(400)],
                                   "pid string, pemail string")
    joined = split_hot_join(orders, owners, "email", "pemail", ["id"])
    plain = orders.join(owners, orders["email"] == owners["pemail"]).drop("pemail")
    assert_same_rows(joined.collect(), plain.collect())
    spread = (joined.where(F.col("email") == "hot@example.test")
              .select(F.spark_partition_id().alias("p")).distinct().count())
    assert spread > 1


def test_hot_group_numbering_is_exact_and_spread(spark, many_partitions):
    orders = _orders(spark)
    order = [F.col("created_at").desc(), F.col("id").asc()]
    got = number_within(orders, ["email"], order, "rank")
    want = orders.withColumn("rank", F.row_number().over(Window.partitionBy("email").orderBy(*order)))
    assert_same_rows(got.collect(), want.collect())
    sorted_parts = (number_rows(orders, [F.col("email").asc(), *order], "_g")
                    .where(F.col("email") == "hot@example.test")
                    .select(F.spark_partition_id().alias("p")).distinct().count())
    assert sorted_parts > 1


def test_hot_cart_fold_is_exact(spark, many_partitions):
    rng = random.Random(3)
    events, seq = [], 0
    for n in range(3000):
        seq += 1
        cart = 1 if n % 3 == 0 else rng.randint(2, 200)
        kind = rng.choice(["add", "add", "add", "set_quantity", "clear"] if cart != 1 else
                          ["add"] * 20 + ["set_quantity", "clear"])
        product = None if kind == "clear" else rng.choice(["p1", "p2", "p3", "p4"])
        events.append({"seq": seq, "ts": T0 + dt.timedelta(seconds=seq), "cart_id": cart, "kind": kind,
                       "product_id": product, "name": "n" if kind == "add" else None,
                       "price": Decimal("2.50") if kind == "add" else None, "image": "" if kind == "add" else None,
                       "quantity": rng.choice([0, 1, 3]) if kind == "set_quantity" else None})
    df = spark.createDataFrame([tuple(e[f.name] for f in CART_EVENTS.fields) for e in events], CART_EVENTS)
    model, seen = models.fold_cart_rows(events)
    want = []
    for cart in seen:
        ordered = sorted(model.get(cart, {}).items(), key=lambda kv: kv[1][4])
        for pos, (pid, (name, price, image, qty, _)) in enumerate(ordered, start=1):
            want.append((cart, pid, name, price, image, qty, pos))
    assert_same_rows(carts.cart_lines(df).collect(), want)


def test_replay_is_the_same_without_broadcasts(spark, small_dir, monkeypatch):
    from shopframe.operators import commands, skew
    from shopframe.sources.store import Store

    s = Store(spark, small_dir)
    broadcast = commands.replay_orders(
        s.shop_orders, commands.validate_commands(s.order_commands, s.shop_orders, s.profiles)).collect()
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    split = commands.replay_orders(
        s.shop_orders, commands.validate_commands(s.order_commands, s.shop_orders, s.profiles)).collect()
    assert_same_rows(split, broadcast)


@pytest.mark.parametrize("name", ["transaction_ledger", "export_transactions", "status_timeline"])
def test_lookups_are_the_same_without_broadcasts(spark, small_dir, monkeypatch, name):
    from shopframe import jobs
    from shopframe.operators import skew

    broadcast = getattr(jobs, name)(spark, small_dir).collect()
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(getattr(jobs, name)(spark, small_dir).collect(), broadcast)
