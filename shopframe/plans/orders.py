"""Order jobs that change several store tables at once.

* ``replay_order_commands``: status changes, refunds, payouts and automatic
  payments from the admin command feed; publishes orders, status log, ledger,
  rejected commands and the customer e-mail outbox together.
* ``checkout_orders``: places the valid checkouts as orders and items,
  skipping checkouts already placed, and publishes both tables with the
  rejected checkouts.
* ``delete_orders``: removes orders with their items, log and ledger rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators import checkout, commands
from shopframe.plans.publish import publish, published
from shopframe.sources.schemas import ORDER_ITEMS, SHOP_ORDERS
from shopframe.sources.store import Store


def replay_tables(store: Store, validated: DataFrame, shop_name: str) -> dict[str, DataFrame]:
    """Orders, log and ledger after the validated commands, with the rejected ones and the outbox."""
    log_rows = commands.append_status_log(validated).select("id", "order_id", "status", "changed_by", "created_at")
    return {
        "shop_orders": commands.replay_orders_full(store.shop_orders, validated),
        "order_status_log": store.order_status_log.unionByName(log_rows, allowMissingColumns=True),
        "ledger": store.ledger.unionByName(commands.new_ledger_rows(validated, store.ledger), allowMissingColumns=True),
        "command_rejects": commands.rejected(validated),
        "outbox": commands.status_notifications(validated, shop_name),
    }


def replay_order_commands(spark: SparkSession, store: Store, out_dir: str,
                          shop_name: str = "Shop") -> str:
    """Replay the admin command feed and publish orders, log, ledger, rejects and outbox."""
    validated = commands.validate_commands(store.order_commands, store.shop_orders, store.profiles)
    # Several outputs read the validated commands; keep them instead of recomputing.
    validated = validated.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return publish(spark, replay_tables(store, validated, shop_name), out_dir)
    finally:
        validated.unpersist()


def replayed_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """id, status, payment_status and updated_at of the orders of a published replay."""
    return published(spark, out_dir, "shop_orders").select("id", "status", "payment_status",
                                                          "updated_at")


def checkout_tables(store: Store, checkouts: DataFrame) -> dict[str, DataFrame]:
    """Orders and items with those of the valid new checkouts, with the rejected checkouts and a receipt per new order."""
    orders, items, rejects = checkout.placed_orders(checkouts, store.payment_methods)
    existing = store.shop_orders.select(F.col("id").alias("_existing"))
    fresh = orders.join(existing, orders["id"] == existing["_existing"], "left_anti")
    fresh_items = items.join(fresh.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    order_cols = [f.name for f in SHOP_ORDERS.fields]
    item_cols = [f.name for f in ORDER_ITEMS.fields]
    return {
        "shop_orders": store.shop_orders.select(*order_cols).unionByName(fresh.select(*order_cols)),
        "order_items": store.order_items.select(*item_cols).unionByName(fresh_items.select(*item_cols)),
        "checkout_rejects": rejects,
        "receipts": fresh.select(F.col("id").alias("order_id"), "token", "item_count", "units",
                                 "total", "payment_method"),
    }


def checkout_orders(spark: SparkSession, store: Store, out_dir: str) -> str:
    """Place the valid new checkouts and publish orders, items, rejects and receipts."""
    return publish(spark, checkout_tables(store, store.checkouts), out_dir)


def place_orders(spark: SparkSession, store: Store, out_dir: str) -> DataFrame:
    """Publish the orders and items of the valid checkouts with the rejected ones; return the orders as written."""
    orders, items, rejects = checkout.placed_orders(store.checkouts, store.payment_methods)
    columns = orders.drop("item_count", "units").columns
    publish(spark, {"placed_orders": orders.select(*columns), "placed_items": items, "checkout_rejects": rejects}, out_dir)
    return published(spark, out_dir, "placed_orders")


def delete_orders(spark: SparkSession, store: Store, doomed: DataFrame, out_dir: str) -> str:
    """Publish the four order tables without the orders in ``doomed`` (column ``id``)."""
    ids = doomed.select(F.col("id").alias("order_id")).distinct()
    tables = {
        "shop_orders": store.shop_orders.join(ids.withColumnRenamed("order_id", "id"), "id", "left_anti"),
        "order_items": store.order_items.join(ids, "order_id", "left_anti"),
        "order_status_log": store.order_status_log.join(ids, "order_id", "left_anti"),
        "ledger": store.ledger.join(ids, "order_id", "left_anti"),
    }
    return publish(spark, tables, out_dir)


def table_counts(spark: SparkSession, before: Store, out_dir: str, names: list[str]) -> DataFrame:
    """rows_before, rows_after and removed per table of a published run."""
    parts = None
    for name in names:
        b = before.table(name).select(F.lit(name).alias("table_name"), F.lit(1).alias("_b"),
                                      F.lit(0).alias("_a"))
        a = published(spark, out_dir, name).select(F.lit(name).alias("table_name"),
                                                   F.lit(0).alias("_b"), F.lit(1).alias("_a"))
        part = b.unionByName(a)
        parts = part if parts is None else parts.unionByName(part)
    counted = parts.groupBy("table_name").agg(F.sum("_b").cast("long").alias("rows_before"),
                                              F.sum("_a").cast("long").alias("rows_after"))
    return counted.withColumn("removed", F.col("rows_before") - F.col("rows_after"))
