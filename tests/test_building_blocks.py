"""Skew-safe building blocks equal their plain Spark counterparts."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same_rows
from shopframe.operators.paging import number_rows, number_within, page
from shopframe.operators.sequences import last_value_before, max_before, running_sum
from shopframe.operators.skew import hot_keys, lookup_join, salted_lookup, split_hot_join
from shopframe.sources.store import Store


def test_lookup_join_paths_agree(spark, small_dir):
    s = Store(spark, small_dir)
    cmds = s.order_commands.select("seq", "actor_id")
    flags = s.profiles.select(F.col("id").alias("pid"), "is_admin")
    plain = cmds.join(flags, cmds["actor_id"] == flags["pid"], "left").drop("pid").collect()
    broadcast = lookup_join(cmds, flags, "actor_id", "pid", ["seq"]).collect()
    salted = lookup_join(cmds, flags, "actor_id", "pid", ["seq"], max_broadcast_rows=0).collect()
    assert_same_rows(broadcast, plain)
    assert_same_rows(salted, plain)
    inner = salted_lookup(cmds, flags, "actor_id", "pid", ["seq"], how="inner", buckets=3).collect()
    assert_same_rows(inner, cmds.join(flags, cmds["actor_id"] == flags["pid"]).drop("pid").collect())


def test_numbering_equals_row_number(spark, small_dir):
    orders = Store(spark, small_dir).shop_orders.select("id", "email", "created_at")
    order = [F.col("created_at").desc(), F.col("id").asc()]
    want = orders.withColumn("position", F.row_number().over(Window.orderBy(*order)) - 1)
    assert_same_rows(number_rows(orders, order).collect(), want.collect())
    per_email = orders.withColumn(
        "position", F.row_number().over(Window.partitionBy("email").orderBy(*order)))
    assert_same_rows(number_within(orders, ["email"], order).collect(), per_email.collect())
    assert_same_rows(page(orders, order, 5, 9).collect(), want.where("position BETWEEN 5 AND 9").collect())
    assert page(orders, order, 3, 2).count() == 0
    import shopframe.operators.paging as paging

    limit, paging.TOP_K_LIMIT = paging.TOP_K_LIMIT, 7
    try:
        assert_same_rows(page(orders, order, 5, 9).collect(), want.where("position BETWEEN 5 AND 9").collect())
    finally:
        paging.TOP_K_LIMIT = limit


def test_running_values_equal_windows(spark, small_dir):
    events = Store(spark, small_dir).cart_events.dropDuplicates(["seq"]).select("seq", "cart_id", "ts", "quantity")
    before = Window.partitionBy("cart_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    for span in (7, 1 << 20):
        got = last_value_before(events, ["cart_id"], "seq", F.col("quantity"), "prev", span=span)
        want = events.withColumn("prev", F.last("quantity", ignorenulls=True).over(before))
        assert_same_rows(got.collect(), want.collect())
        got = max_before(events, ["cart_id"], "seq", F.col("ts"), "prev", span=span)
        want = events.withColumn("prev", F.max("ts").over(before))
        assert_same_rows(got.collect(), want.collect())
        upto = Window.partitionBy("cart_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
        got = running_sum(events, ["cart_id"], "seq", F.col("quantity"), "total", span=span)
        want = events.withColumn("total", F.sum("quantity").over(upto))
        assert_same_rows(got.collect(), want.collect())


def test_numbering_across_many_partitions(spark, small_dir):
    """Offsets between partitions are exercised only when the sort has several partitions."""
    orders = Store(spark, small_dir).shop_orders.select("id", "email", "created_at")
    order = [F.col("created_at").desc(), F.col("id").asc()]
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                           "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_rows(orders, order)
        assert orders.orderBy(*order).select(F.spark_partition_id().alias("p")).distinct().count() > 1
        want = orders.withColumn("position", F.row_number().over(Window.orderBy(*order)) - 1)
        assert_same_rows(numbered.collect(), want.collect())
        per_email = orders.withColumn(
            "position", F.row_number().over(Window.partitionBy("email").orderBy(*order)))
        assert_same_rows(number_within(orders, ["email"], order).collect(), per_email.collect())
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_split_hot_join_equals_plain_join(spark, small_dir):
    s = Store(spark, small_dir)
    orders = s.shop_orders.select("id", "email")
    owners = s.profiles.where(F.col("email").isNotNull()).select(F.col("id").alias("pid"),
                                                                  F.col("email").alias("pemail"))
    hot = {r._hot_key for r in hot_keys(orders, "email", share=0.01).collect()}
    assert hot and len(hot) <= 100
    plain = orders.join(owners, orders["email"] == owners["pemail"]).drop("pemail").collect()
    split = split_hot_join(orders, owners, "email", "pemail", ["id"], share=0.01).collect()
    assert_same_rows(split, plain)
    left = split_hot_join(orders, owners, "email", "pemail", ["id"], how="left", share=0.01).collect()
    assert_same_rows(left, orders.join(owners, orders["email"] == owners["pemail"], "left")
                     .drop("pemail").collect())
