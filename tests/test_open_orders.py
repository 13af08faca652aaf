"""Prices in carts, the sales table and the queue for stock: against plain Python, and with very large groups."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import models
from compare import assert_same_rows
from conftest import data_dir
from shopframe.operators import open_orders, sales_facts
from shopframe.operators.paging import total_before
from shopframe.plans import sales as sales_plans
from shopframe.sources.store import Store


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_sales_table_is_not_published_when_its_sums_are_wrong(spark, folder, monkeypatch, tmp_path):
    def lossy(*tables):
        return sales_facts.sales_facts(*tables).where("category IS NOT NULL")

    monkeypatch.setattr(sales_plans, "sales_facts", lossy)
    with pytest.raises(RuntimeError, match="adds up to"):
        sales_plans.publish_sales_facts(spark, Store(spark, folder), str(tmp_path))
    assert not (tmp_path / "_PUBLISHED").exists()


def test_large_orders_are_spread_like_small_ones(spark):
    rng = random.Random(5)
    rows = [(order, f"{order}-{i:03}", rng.randrange(1, 400)) for order, n in (("a", 90), ("b", 3), ("c", 1)) for i in range(n)]
    items = spark.createDataFrame(rows, "order_id string, item_id string, weight int")
    sizes = items.groupBy("order_id").agg(F.count("*").alias("lines"), F.sum("weight").alias("weights"))
    lines = items.join(sizes, "order_id").selectExpr(
        "order_id", "item_id", "lines", "cast(weight as decimal(20,0)) weight", "cast(weights as decimal(20,0)) weights",
        "cast(100003 as decimal(18,0)) revenue", "cast(71 as decimal(18,0)) refunded")
    columns = ["order_id", "item_id", "revenue", "refunded"]
    by_window = sales_facts.spread_over_lines(lines, sizes).select(*columns).collect()
    by_sort = sales_facts.spread_over_lines(lines, sizes, large_order=2).select(*columns).collect()
    assert_same_rows(by_sort, by_window)
    for order in "abc":
        assert sum(r.revenue for r in by_window if r.order_id == order) == 100003
        assert sum(r.refunded for r in by_window if r.order_id == order) == 71


def test_running_totals_of_a_hot_group(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["hot", "hot", "hot", "b", None]), i, rng.randrange(9)) for i in range(3000)]
    found = total_before(spark.createDataFrame(rows, "k string, i int, v int").repartition(7), ["k"], [F.col("i")], "v", "before")
    sums, want = defaultdict(int), []
    for k, i, v in rows:
        want.append((k, i, v, sums[k]))
        sums[k] += v
    assert_same_rows(found.collect(), want)


def test_empty_tables(spark, folder):
    s = Store(spark, folder)
    none = s.shop_orders.limit(0)
    assert open_orders.order_backlog(none, s.order_status_log).count() == 0
    assert open_orders.allocate_stock(none, s.order_items, s.products).count() == 0
    assert sales_facts.sales_facts(none, s.order_items, s.ledger, s.products).count() == 0
    without_items = sales_facts.sales_facts(s.shop_orders, s.order_items.limit(0), s.ledger, s.products)
    assert without_items.where("item_id IS NULL AND quantity = 0").count() == s.shop_orders.count()
