"""Positions over large listings equal ``row_number()``, with adaptive execution merging partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopframe.operators import catalog, orders
from shopframe.operators.paging import newest_first, number_rows, number_within, page
from shopframe.sources.store import Store

from tests.conftest import data_dir

COPIES = 12


@pytest.fixture(scope="module")
def wide_spark(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes")}
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2m")
    yield spark
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="module")
def many(wide_spark):
    """The stored tables repeated until they hold over 200,000 orders; the copies' ids are made up for the test."""
    store = Store(wide_spark, data_dir("sf0.1"))
    copy = F.explode(F.sequence(F.lit(1), F.lit(COPIES))).alias("_copy")

    def repeat(table, *ids):
        rows = table.select("*", copy)
        return rows.withColumns({c: F.concat(c, F.lit("-"), F.col("_copy")) for c in ids}).drop("_copy")

    return {"orders": repeat(store.shop_orders, "id"), "items": repeat(store.order_items, "id", "order_id"),
            "log": repeat(store.order_status_log, "id", "order_id"), "profiles": store.profiles}


def differences(got, want):
    return got.exceptAll(want).count() + want.exceptAll(got).count()


def test_positions_of_all_rows(many):
    rows = many["orders"].select("id", "email", "created_at")
    assert rows.count() > 200_000
    want = rows.withColumn("position", F.row_number().over(Window.orderBy(*newest_first())).cast("long") - 1)
    assert differences(number_rows(rows, newest_first()), want) == 0
    within = Window.partitionBy("email").orderBy(*newest_first())
    want = rows.withColumn("position", F.row_number().over(within).cast("long"))
    assert differences(number_within(rows, ["email"], newest_first()), want) == 0
    far = page(rows, newest_first(), 150_000, 150_009)
    assert [r.position for r in far.orderBy("position").collect()] == list(range(150_000, 150_010))


def test_order_search_keeps_every_order_in_place(many):
    got = orders.search_orders(many["orders"], many["items"]).select("id", "position")
    want = many["orders"].select("id", (F.row_number().over(Window.orderBy(*newest_first())).cast("long") - 1).alias("position"))
    assert differences(got, want) == 0


def test_status_timeline_positions(many):
    got = orders.status_timeline(many["log"], many["profiles"], many["orders"]).groupBy("order_id").agg(
        F.min("position").alias("low"), F.max("position").alias("high"), F.count(F.lit(1)).alias("n"), F.countDistinct("position").alias("distinct"))
    assert got.where("low != 1 OR high != n OR distinct != n").count() == 0


def test_sales_ranks_are_complete(many):
    ranks = catalog.product_sales_ranking(many["items"], many["orders"]).agg(
        F.min("rank").alias("low"), F.max("rank").alias("high"), F.count(F.lit(1)).alias("n")).first()
    assert (ranks.low, ranks.high) == (1, ranks.n)
